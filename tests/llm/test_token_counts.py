"""Tests that token counts from the shared trie match segmenting each word independently."""

from functools import cache
from itertools import pairwise, product

import pytest

from tallymark.llm.queries import (
    read_table,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from tallymark.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    UnigramModel,
    count_tokens,
    read_sentencepiece,
)
from tests.llm.corpora import (
    documents,
    generate_corpus_rows,
    with_colliding_columns,
    words,
)
from tests.support import to_multiset, collect_tuples

TINY_VOCAB = {
    WORD_START: -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "bb": -4.5,
    "aba": -3.0,
    f"{WORD_START}b": -3.5,
}


@pytest.fixture(scope="module")
def model():
    return read_sentencepiece(resolve_tokenizer_path("piece_bpe_32k.model"))


def count_tokens_brute_force(word, scores):
    def iter_segmentations():
        for split_mask in product([False, True], repeat=len(word) - 1):
            boundaries = [
                0,
                *(i for i, is_split in enumerate(split_mask, 1) if is_split),
                len(word),
            ]
            yield [word[start:stop] for start, stop in pairwise(boundaries)]

    valid_segmentations = (
        pieces for pieces in iter_segmentations() if set(pieces) <= set(scores)
    )
    return len(
        max(
            valid_segmentations,
            key=lambda pieces: (sum(map(scores.get, pieces)), -len(pieces)),
        )
    )


def compute_expected_token_counts(rows, model):
    unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
    max_piece_len = max(map(len, model.scores))

    @cache
    def count_word_tokens(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - max_piece_len, 0), end)
                if word[start:end] in model.scores
            ]
            candidates = [
                (best[start][0] + model.scores[word[start:end]], best[start][1] - 1)
                for start in starts
            ]
            if end - 1 not in starts:
                candidates.append(
                    (
                        best[-1][0] + unknown_score,
                        best[-1][1] - len(word[end - 1].encode()),
                    )
                )
            best.append(max(candidates))
        return -best[-1][1]

    return [
        (
            doc_id,
            len(words(text)),
            sum(count_word_tokens(WORD_START + word) for word in words(text)),
        )
        for doc_id, text in rows
    ]


def test_short_words_use_best_segmentation_and_ties_prefer_fewer_tokens(spark):
    rows = list(
        enumerate(
            "".join(letters)
            for length in range(1, 8)
            for letters in product("ab", repeat=length)
        )
    )
    expected = [
        (doc_id, 1, count_tokens_brute_force(WORD_START + word, TINY_VOCAB))
        for doc_id, word in rows
    ]
    assert to_multiset(
        count_tokens(documents(spark, rows), UnigramModel(TINY_VOCAB))
    ) == to_multiset(expected)


def test_handles_edge_cases_and_long_texts_with_pretrained_vocabulary(
    spark, model, small_blocks
):
    rows = [
        *generate_corpus_rows(),
        (200, " ".join(f"https://example.org/{i}" for i in range(600))),
    ]
    docs_df = with_colliding_columns(
        documents(spark, rows), "n_tokens", "n_words", "block"
    )
    assert to_multiset(count_tokens(docs_df, model)) == to_multiset(
        compute_expected_token_counts(rows, model)
    )


def test_sample_corpus_token_counts_match_reference(spark, small_dir, model):
    rows = collect_tuples(read_table(spark, small_dir).select("doc_id", "text"))
    assert to_multiset(unigram_token_counts(spark, small_dir)) == to_multiset(
        compute_expected_token_counts(rows, model)
    )


def test_unknown_characters_count_by_bytes_only_with_byte_fallback(spark):
    docs_df = documents(spark, [(1, "a€b")])
    assert collect_tuples(count_tokens(docs_df, UnigramModel(TINY_VOCAB))) == [
        (1, 1, 6)
    ]
    assert collect_tuples(
        count_tokens(docs_df, UnigramModel(TINY_VOCAB, byte_fallback=False))
    ) == [(1, 1, 4)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(count_tokens(documents(spark, []), UnigramModel(TINY_VOCAB)))
        == []
    )
