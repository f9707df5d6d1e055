"""Tests for sequence packing: tokenization into pieces, dominance reduction and best-fit decreasing."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymark import ConfigError, InputError
from tallymark.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from tallymark.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    reduce_by_dominance,
)
from tallymark.llm.queries import packed_sequences, read_table, resolve_tokenizer_path
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    generate_corpus_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, collect_tuples

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


def compute_min_sequences(lengths, capacity):
    @cache
    def min_bins(remaining, free_space):
        if not remaining:
            return len(free_space)
        options = [
            (*free_space[:i], free - remaining[0], *free_space[i + 1 :])
            for i, free in enumerate(free_space)
            if free >= remaining[0]
        ]
        return min(
            min_bins(remaining[1:], tuple(sorted(option)))
            for option in [*options, (*free_space, capacity - remaining[0])]
        )

    return min_bins(tuple(sorted(lengths, reverse=True)), ())


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def split_into_pieces(doc_id, text, tokenizer, capacity):
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
        piece_tokens = token_ids[start : start + capacity]
        yield doc_id, piece_idx, start, len(piece_tokens), struct.pack(
            f"<{len(piece_tokens)}I", *piece_tokens
        )


def contents(patterns):
    return [
        list(Counter(dict(runs)).elements())
        for num_sequences, runs in patterns
        for _ in range(num_sequences)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 24), max_size=10)
    | st.lists(st.integers(5, 13), max_size=10)
)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(lengths), 24)
    sequences = contents(fixed_patterns)
    remaining_lengths = list(Counter(remaining_counts).elements())
    assert sorted(sum(sequences, remaining_lengths)) == sorted(lengths)
    assert all(sum(sequence) <= 24 for sequence in sequences)
    assert len(sequences) + compute_min_sequences(
        remaining_lengths, 24
    ) == compute_min_sequences(lengths, 24)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    assert reduce_by_dominance({99: 5, 70: 3, 30: 3}, 100) == (
        [PackingPattern(5, ((99, 1),)), PackingPattern(3, ((70, 1), (30, 1)))],
        {},
    )
    assert reduce_by_dominance({45: 1, 30: 1, 20: 9}, 100)[0][0] == PackingPattern(
        1, ((45, 1), (30, 1), (20, 1))
    )
    assert reduce_by_dominance({10: 50, 7: 50}, 100) == ([], {7: 50, 10: 50})


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_piece_reference(lengths):
    sequences = contents(best_fit_decreasing(Counter(lengths), 30))
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert sorted(map(sum, sequences)) == reference_best_fit(lengths, 30)


def test_packing_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    fixed_patterns, remaining_counts = reduce_by_dominance(
        {length: rng.randint(1, 10**10 // length) for length in range(1, 513)}, 512
    )
    assert (
        len(fixed_patterns) + len(best_fit_decreasing(remaining_counts, 512)) < 4 * 512
    )


def test_pieces_match_full_text_tokenization(spark, tokenizer, small_blocks):
    rows = [*generate_corpus_rows(), (300, "a " * 63), (301, "a " * 64)]
    expected = [
        piece
        for doc_id, text in rows
        for piece in split_into_pieces(doc_id, text, tokenizer, 64)
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "length", "ids", "piece")
    assert to_multiset(
        tokenize_into_pieces(docs_df, tokenizer, end_id=1, capacity=64)
    ) == to_multiset(expected)


def test_assigns_all_pieces_without_gaps_or_overlaps(spark, either_route):
    rng = random.Random(2)
    rows = (
        [(doc_id, 0, rng.randint(1, 100)) for doc_id in range(400)]
        + [(7, 0, 3)] * 200
        + [(None, None, 100)]
    )
    pieces_df = with_colliding_columns(
        documents(spark, rows, PIECES_SCHEMA), "rank", "copies", "offset"
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, capacity=100)
    assert to_multiset(assigned_df.select("doc_id", "piece", "length")) == to_multiset(
        rows
    )
    assert_colliding_columns_unchanged(assigned_df, "rank", "copies")

    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_tuples(assigned_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= 100
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= len(
        reference_best_fit([length for _, _, length in rows], 100)
    )


def test_sequences_are_assembled_in_order(spark, tokenizer):
    pieces_df = tokenize_into_pieces(
        documents(spark, [(1, "a"), (2, "b c")]), tokenizer, end_id=1, capacity=5
    )
    expected_ids = struct.pack(
        "<5I", *tokenizer.encode("b c").ids, 1, *tokenizer.encode("a").ids, 1
    )
    assert collect_tuples(
        assemble_sequences(assign_pieces_to_sequences(pieces_df, capacity=5))
    ) == [(0, 5, expected_ids, [2, 1], [0, 3])]


def test_packs_sample_corpus_within_one_sequence_of_lower_bound(
    spark, small_dir, tokenizer
):
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, small_dir).select("doc_id", "text")
    ):
        expected += [
            (*piece[:-1], zlib.crc32(piece[-1]))
            for piece in split_into_pieces(doc_id, text, tokenizer, 4096)
        ]
    layout = collect_tuples(packed_sequences(spark, small_dir))
    assert to_multiset(row[:5] for row in layout) == to_multiset(expected)
    assert (
        len({row[5] for row in layout})
        <= math.ceil(sum(row[3] for row in layout) / 4096) + 1
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        collect_tuples(
            assign_pieces_to_sequences(
                tokenize_into_pieces(documents(spark, []), tokenizer, end_id=1)
            )
        )
        == []
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(InputError, match="3 pieces"):
        assign_pieces_to_sequences(
            documents(
                spark, [(1, 0, 0), (2, 0, 11), (3, 0, None), (4, 0, 10)], PIECES_SCHEMA
            ),
            capacity=10,
        )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ConfigError, match="white space"):
        tokenize_into_pieces(
            documents(spark, []),
            Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")),
            end_id=1,
        )
