"""Tests that substring deduplication matches a brute-force dictionary lookup of every sliding window."""

import random

from tallymark.llm import substring_dedup
from tallymark.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    generate_corpus_rows,
    with_colliding_columns,
    words,
)
from tests.support import to_multiset, collect_tuples, nulls_last


def deduplicate_brute_force(rows, window_size):
    def build_windows(doc_words):
        return [
            tuple(doc_words[start : start + window_size])
            for start in range(len(doc_words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[:1])):
        for passage in build_windows(words(text)):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        doc_words = words(text)
        starts = [
            start
            for start, passage in enumerate(build_windows(doc_words))
            if first_doc_ids[passage] != doc_id
        ]
        removed_indices = {
            i for start in starts for i in range(start, start + window_size)
        }
        yield doc_id, tuple(
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ), len(removed_indices)


def assert_equals_brute_force(spark, rows, window_size):
    deduped_df = remove_repeated_passages(documents(spark, rows), window_size).select(
        "doc_id", "text", "n_removed"
    )
    actual = [
        (doc_id, tuple(words(text)), n_removed)
        for doc_id, text, n_removed in collect_tuples(deduped_df)
    ]
    assert to_multiset(actual) == to_multiset(
        deduplicate_brute_force(rows, window_size)
    )


def test_handles_repeated_passages_duplicates_and_edge_cases(
    spark, either_route, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 200_000)
    shared_passage = generate_text(80, "common")
    long_text = generate_text(60_000, 100)
    rows = generate_corpus_rows()
    rows += [
        (
            500 + n,
            f"{generate_text(n, -n)}\n{shared_passage}\t{generate_text(n % 7, n)}",
        )
        for n in range(60)
    ]
    for length in (49, 50, 51):
        passage = generate_text(length, f"passage {length}")
        rows += [
            (1000 + length, f"first {passage} one"),
            (2000 + length, f"second {passage} two"),
        ]
    rows += [
        (None, shared_passage),
        (3000, long_text[5_000:]),
        (3001, "again " * 500),
        (3002, "again " * 60),
    ]
    rows += [(3003, generate_text(70, "twin"))] * 2 + [
        (3003, f"{generate_text(70, 'twin')} {shared_passage}")
    ]
    assert_equals_brute_force(spark, rows, 50)


def test_matches_brute_force_when_every_minimiser_is_frequent(spark, at_scale):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(150)
    ]
    assert_equals_brute_force(spark, rows, 12)


def test_oversized_buckets_from_undetected_skew_are_processed_in_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 1_000)
    shared_passage = generate_text(70, "common")
    rows = [
        (
            doc_id,
            f"{generate_text(30, doc_id)} {shared_passage} {generate_text(9, doc_id % 5)}",
        )
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, rows, 50)


def test_reports_removed_spans_and_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc y\n\na b c"), (3, None)]
    docs_df = with_colliding_columns(
        documents(spark, rows), "spans", "text_key", "cut", "n_removed"
    )
    deduped_df = remove_repeated_passages(docs_df, window=3)
    assert sorted(
        collect_tuples(
            deduped_df.select("doc_id", "text", "removed_spans", "n_removed")
        )
    ) == [
        (1, "a b c", [], 0),
        (2, " x\ty\n\n", [{"start": 1, "stop": 4}, {"start": 5, "stop": 8}], 6),
        (3, None, [], 0),
    ]
    assert_colliding_columns_unchanged(deduped_df, "spans", "text_key", "cut")


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_repeated_passages(documents(spark, []))) == []
