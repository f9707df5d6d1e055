"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the text."""

import hashlib

import pytest
import tiktoken

from tallymark import ConfigError
from tallymark.llm.byte_bpe import ByteBpe, decode, encode, read_ranks
from tallymark.llm.queries import (
    byte_bpe_round_trip,
    read_table,
    resolve_tokenizer_path,
)
from tests.llm.corpora import documents, generate_corpus_rows, with_colliding_columns
from tests.support import to_multiset, collect_tuples, get_physical_plan, table


@pytest.fixture(scope="module")
def vocabulary():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, library, small_blocks
):
    rows = generate_corpus_rows()
    docs_df = with_colliding_columns(
        documents(spark, rows), "ids", "block", "origin", "words"
    )
    actual = [
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in collect_tuples(
            decode(encode(docs_df, vocabulary), vocabulary)
        )
    ]
    expected = [
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_sample_corpus_digests_match_tiktoken(spark, small_dir, library):
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, small_dir).select("doc_id", "text")
    ):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(byte_bpe_round_trip(spark, small_dir)) == to_multiset(expected)


def test_positions_use_bucketed_join(spark, vocabulary):
    plan = get_physical_plan(encode(documents(spark, [(1, "a b")]), vocabulary))
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 2


def test_handles_empty_table_and_null_text(spark, vocabulary):
    assert (
        collect_tuples(decode(encode(documents(spark, []), vocabulary), vocabulary))
        == []
    )
    assert collect_tuples(
        decode(encode(documents(spark, [(1, None)]), vocabulary), vocabulary)
    ) == [(1, [], b"")]


def test_unknown_and_null_ids_decode_to_replacement_character(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    rows = [([token_id, -1, None, 10**6, token_id], "old"), (None, "old")]
    encoded_df = table(spark, rows, "ids array<int>, decoded string")
    assert collect_tuples(decode(encoded_df, vocabulary).select("decoded")) == [
        ("a���a".encode(),),
        (b"",),
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ConfigError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The malformed text is synthetic test data.
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert collect_tuples(
        decode(encode(docs_df, vocabulary), vocabulary).select("decoded")
    ) == [("a\ufffdb".encode(),)]
