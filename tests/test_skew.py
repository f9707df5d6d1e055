"""Tests for hot key detection and salting."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallymark import ConfigError, InputError
from tallymark.catalog import sql_definition
from tallymark.jobs.master_updates import counts_by_name_as_of
from tallymark.jobs.skew import salted_detection_scan, salted_location_counts
from tallymark.operators import skew
from tallymark.operators.skew import find_hot_keys, repeat_rows, with_group_aggregates
from tests.odd_tables import write_tables
from tests.support import (
    assert_equals_sql,
    at,
    to_multiset,
    configured,
    executed_plans,
    largest_partition_share,
    collect_tuples,
    query,
    table,
)


def collect_hot_key_values(df):
    key_cols = [col("key")]
    return {
        value
        for (value,) in collect_tuples(
            df.filter(find_hot_keys(df, key_cols).include(key_cols)).distinct()
        )
    }


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id % 3 = 0, null, if(id % 20 = 1, 1, id)) AS key"
    )
    assert collect_hot_key_values(df) == {None}
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert collect_hot_key_values(df) == {None, 1}
    with configured(spark, {"spark.tallymark.heavyKeyRows": "900000"}):
        assert collect_hot_key_values(df) == set()


def test_small_table_has_no_hot_keys(spark):
    assert collect_hot_key_values(spark.range(1_000).selectExpr("1 AS key")) == set()


@pytest.mark.parametrize("text", ["0", "-1", "many"])
def test_hot_key_threshold_must_be_a_positive_number(spark, text):
    with configured(spark, {"spark.tallymark.heavyKeyRows": text}), pytest.raises(
        ConfigError
    ):
        find_hot_keys(spark.range(1), [col("id")])


def test_group_aggregates_are_added_to_every_row(spark, either_route):
    df = table(
        spark,
        [(None, value) for value in range(6)] + [(1, 7), (1, None)],
        "key int, value int",
    )
    expected = [(None, value, 15, 6) for value in range(6)] + [
        (1, 7, 7, 2),
        (1, None, 7, 2),
    ]
    assert to_multiset(
        with_group_aggregates(
            df, ["key"], {"total": F.sum("value"), "rows": F.count("*")}
        )
    ) == to_multiset(expected)


def test_repeated_rows_are_numbered_consecutively_across_chunks(spark, at_scale):
    df = table(spark, [(times,) for times in (1, 4, 5, 13)], "times long")
    expected = [
        (times, number) for times in (1, 4, 5, 13) for number in range(1, times + 1)
    ]
    assert to_multiset(repeat_rows(df, "times", "number")) == to_multiset(expected)


def test_salted_scan_preserves_rows_and_adds_uniform_deterministic_salts(
    spark, small_dir
):
    salted_rows = collect_tuples(salted_detection_scan(spark, small_dir))
    assert to_multiset(row[:-1] for row in salted_rows) == to_multiset(
        query(small_dir, "FROM detections")
    )
    assert to_multiset(salted_detection_scan(spark, small_dir)) == to_multiset(
        salted_rows
    )

    [(hot_key, row_count)] = Counter(row[0] for row in salted_rows).most_common(1)
    salt_counts = Counter(row[-1] for row in salted_rows if row[0] == hot_key)
    assert sorted(salt_counts) == list(range(10))
    assert all(0.03 <= count / row_count <= 0.2 for count in salt_counts.values())


def test_salted_scan_distributes_identical_rows_and_colocates_each_salt(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, detections=[(None, 1, 1, "car", at(0))] * 3_000)
    salted_df = salted_detection_scan(spark, data_dir, salts=32)
    assert largest_partition_share(salted_df) < 0.2
    assert salted_df.select("salt", spark_partition_id()).distinct().count() == 32


@pytest.mark.parametrize("salts", [1, 37])
def test_salted_counts_do_not_depend_on_number_of_salts(spark, odd_dir, salts):
    counts_df = salted_location_counts(spark, odd_dir, salts)
    assert_equals_sql(counts_df, odd_dir, sql_definition(salted_location_counts))


def test_salting_rejects_invalid_parameters(spark, odd_dir):
    with pytest.raises(ConfigError, match="at least 1"):
        salted_detection_scan(spark, odd_dir, salts=0)
    with pytest.raises(InputError, match="no column town"):
        salted_detection_scan(spark, odd_dir, skewed="town")


def test_expensive_input_is_computed_once_for_hot_and_regular_keys(
    spark, odd_dir, at_scale
):
    with executed_plans(spark) as plans:
        counts = counts_by_name_as_of(spark, odd_dir).toArrow()
    assert (
        sum(plan.count("Exchange hashpartitioning(detection_oid") for plan in plans)
        == 1
    )
    assert_equals_sql(counts, odd_dir, sql_definition(counts_by_name_as_of))


def test_large_table_sample_size_depends_on_partition_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "_WORTH_COUNTING_BYTES", 0)
    with executed_plans(spark) as plans:
        assert collect_hot_key_values(
            spark.range(800_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
        ) == {-1}
    assert any("Sample 0.0, 0.001," in plan for plan in plans)
