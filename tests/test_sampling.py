"""Tests for stratified sampling of rejected rows."""

from collections import Counter, defaultdict

from tallymark.catalog import sql_definition
from tallymark.jobs.duplicates import detection_duplicate_flags, exception_review_sample
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import at, to_multiset, collect_tuples, query


def test_samples_up_to_five_rows_per_stratum(spark, odd_dir, either_route):
    strata = defaultdict(Counter)
    for location, *values, flag in query(
        odd_dir, sql_definition(detection_duplicate_flags)
    ):
        if flag != "Y":
            strata[location, flag][tuple(values)] += 1

    sample = collect_tuples(exception_review_sample(spark, odd_dir))
    assert {row[:2] for row in sample} == set(strata)
    for stratum, rows in strata.items():
        sampled = sorted(row[2:] for row in sample if row[:2] == stratum)
        assert [row[:2] for row in sampled] == [
            (i + 1, rows.total()) for i in range(min(5, rows.total()))
        ]
        assert Counter(row[2:] for row in sampled) <= rows


def test_sample_depends_on_seed_but_not_input_order(spark, odd_dir, tmp_path):
    reordered_dir = write_tables(
        tmp_path, detections=generate_edge_case_tables(seed=1)["detections"][::-1]
    )
    sample = to_multiset(exception_review_sample(spark, odd_dir))
    assert sample == to_multiset(exception_review_sample(spark, reordered_dir))
    assert sample != to_multiset(exception_review_sample(spark, odd_dir, seed=1))


def test_identical_rows_are_sampled_individually(spark, tmp_path):
    rows = []
    for location in range(400):
        rows += [(location, 1, location, "common", at(0))] * 17 + [
            (location, 1, location, "rare", at(1))
        ] * 4
    sample_df = exception_review_sample(spark, write_tables(tmp_path, detections=rows))
    rare_counts = Counter(
        location
        for location, *_ in collect_tuples(sample_df.filter("item_name = 'rare'"))
    )
    # Per location, 4 of 20 rejected rows are rare: a sample of 5 has one on average, and at least one 72% of the time.
    assert 340 < rare_counts.total() < 460
    assert 250 < len(rare_counts) < 325
