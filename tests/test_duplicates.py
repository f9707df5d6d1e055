"""Tests for deduplication rules and duplicate flags."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if

from tallymark import ConfigError, KeepRule, flag_duplicates, keep_valid
from tallymark.operators.duplicates import exceptions, deduplicate_with_count
from tests.support import (
    AT_SCALE_SETTINGS,
    to_multiset,
    configured,
    largest_partition_share,
    nulls_last,
    get_physical_plan,
    table,
)

FIRST = KeepRule(("key",), "first")
LAST = KeepRule(("key",), "last")

records = st.tuples(
    st.sampled_from([None, 1, 1, 1, 2]),
    st.sampled_from([None, "", "a", "B", "a,"]),
    st.sampled_from([None, 9, 10]),
)


def compute_expected_flags(rows, keep):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    for group in groups.values():
        valid_row, *duplicates = sorted(
            group, key=lambda row: nulls_last((row[2], row[1])), reverse=keep == "last"
        )
        yield (*valid_row, "Y")
        yield from ((*row, "X" if group.count(row) > 1 else "N") for row in duplicates)


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            LAST,
            {"a": "Y", "abb": "NXY", "aab": "XXY", "aaa": "XXY", "abbccd": "NXXXXY"},
        ),
        (FIRST, {"a": "Y", "abb": "YXX", "aab": "YXN", "aaaaaaaaab": "YXXXXXXXXN"}),
    ],
)
def test_duplicate_is_flagged_as_exact_when_any_other_row_is_identical(
    spark, either_route, rule, cases
):
    expected = [
        (values, *pair)
        for values, flags in cases.items()
        for pair in zip(values, flags)
    ]
    df = table(spark, [row[:2] for row in expected], "key string, value string")
    assert to_multiset(flag_duplicates(df, rule)) == to_multiset(expected)


@pytest.mark.parametrize("route", [{}, AT_SCALE_SETTINGS], ids=["small", "at_scale"])
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(records, min_size=8, max_size=40),
    keep=st.sampled_from(["first", "last"]),
)
def test_flags_and_deduplicated_rows_follow_keep_rule(spark, route, rows, keep):
    df = table(spark, rows, "key int, label string, time int")
    rule = KeepRule(("key",), keep, ("time",))
    expected = list(compute_expected_flags(rows, keep))
    key_counts = Counter(row[0] for row in rows)
    valid_rows = [row[:-1] for row in expected if row[-1] == "Y"]
    with configured(spark, route):
        assert to_multiset(flag_duplicates(df, rule)) == to_multiset(expected)
        assert to_multiset(keep_valid(df, rule)) == to_multiset(valid_rows)
        assert to_multiset(deduplicate_with_count(df, rule, "rows")) == to_multiset(
            (*row, key_counts[row[0]]) for row in valid_rows
        )


def test_text_order_sorts_numbers_lexicographically(spark, either_route):
    df = table(
        spark, [(1, number) for number in (9, 10, 676, 67)], "key int, number int"
    )

    def get_retained_number(rule):
        return flag_duplicates(df, rule).filter("valid_flag = 'Y'").first().number

    assert get_retained_number(LAST) == 676
    assert get_retained_number(KeepRule(("key",), "last", text_order=True)) == 9
    assert (
        get_retained_number(KeepRule(("key",), "first", ("number",), text_order=True))
        == 10
    )


def test_composite_keys_with_different_null_positions_are_distinct(spark, either_route):
    df = table(spark, [(None, 1, 5), (1, None, 6)] * 3, "a int, b int, value int")
    flagged_df = flag_duplicates(
        df, KeepRule(("a", "b")), kept=["value"], copy_number_as="copy"
    )
    assert to_multiset(flagged_df) == to_multiset(
        (*row, flag, row[2], copy_number)
        for row in [(None, 1, 5), (1, None, 6)]
        for copy_number, flag in enumerate("YXX", 1)
    )


def test_supports_key_only_schema_with_special_characters_in_column_name(
    spark, either_route
):
    df = table(spark, [(1,)] * 5 + [(2,)], "id int").toDF("a.`b`")
    flagged_df = flag_duplicates(df, KeepRule(("a.`b`",)))
    assert to_multiset(exceptions(flagged_df)) == {(1, "X"): 4}


@pytest.mark.parametrize("value", ["id", "0"], ids=["versions", "copies"])
def test_skewed_key_is_distributed_across_partitions(spark, value):
    df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, null, id) AS key", f"{value} AS value"
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_settings):
        flagged_df = flag_duplicates(df, FIRST)
        assert largest_partition_share(flagged_df) < 0.2
        assert flagged_df.agg(
            count("*"), count_if(col("valid_flag") == "Y")
        ).first() == (400_000, 200_001)


def test_keep_valid_partially_deduplicates_before_single_shuffle(spark):
    plan = get_physical_plan(
        keep_valid(spark.range(10).selectExpr("id % 3 AS key", "id"), FIRST)
    )
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("arguments", [((),), ("key",), (("key",), "newest")])
def test_invalid_rules_are_rejected(arguments):
    with pytest.raises(ConfigError):
        KeepRule(*arguments)
