"""Tests for KeyedTable upserts, lookups and compaction."""

import os
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallymark import ConfigError
from tallymark.operators.duplicates import KeepRule
from tallymark.sources import bucketed
from tallymark.sources.keyed_table import KeyedTable
from tests.support import (
    Stop,
    to_multiset,
    configured,
    list_data_files,
    get_physical_plan,
    stopping_before,
    table,
)

SCHEMA = "a int, b int, value int"


@pytest.fixture
def stored(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path / "it's a table")
    return KeyedTable(
        spark, relative_path, StructType.fromDDL(SCHEMA), ["a", "b"], max_change_sets=3
    )


def test_upserts_keep_latest_value_per_key_across_compactions(spark, stored):
    # Spark gives the keys (None, 1) and (1, None) the same hash.
    rng, keys, expected = (
        random.Random(0),
        [(a, b) for a in (None, 1, 2) for b in (None, 1, 2)],
        {},
    )
    assert stored.read().isEmpty()
    for step in range(5):
        changes = dict.fromkeys(rng.sample(keys, 4), step)
        stored.upsert(
            f"step-{step}", table(spark, [(*key, step) for key in changes], SCHEMA)
        )
        expected |= changes
        assert to_multiset(stored.read()) == to_multiset(
            (*key, value) for key, value in expected.items()
        )
    assert stored.labels() == [f"step-{step}" for step in range(5)]
    assert len(stored.superseded_folders()) == 3
    assert stored.written_by("step-0").count() == 4
    assert spark.catalog.listTables() == []


def test_hash_collisions_do_not_overwrite_distinct_keys(spark, stored, either_route):
    stored.replace(
        "first",
        table(
            spark,
            [(None, 1, 0), (1, None, 0), (None, None, 0), (2, 2, 0), (3, 3, 0)],
            SCHEMA,
        ),
    )
    stored.upsert("second", table(spark, [(None, 1, 1), (None, None, 1)], SCHEMA))
    assert to_multiset(stored.read()) == to_multiset(
        [(None, 1, 1), (1, None, 0), (None, None, 1), (2, 2, 0), (3, 3, 0)]
    )

    lookup_keys_df = table(
        spark, [(None, None), (2, 2), (2, 2), (9, 9)], "a bigint, b bigint"
    )
    assert to_multiset(stored.rows_for(lookup_keys_df)) == to_multiset(
        [(None, None, 1), (2, 2, 0)]
    )


def test_load_deduplicates_and_scales_bucket_count_with_row_count(
    spark, stored, either_route, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 50)
    valid_rows = [(None, 1, 0), (1, None, 0), *((a, 0, 0) for a in range(200))]
    source_df = table(
        spark,
        [*((None, 1, value) for value in range(20)), (5, 0, None), *valid_rows],
        SCHEMA,
    )
    stored.load("first", source_df, KeepRule(("a", "b")), lambda df: df)
    assert to_multiset(stored.read()) == to_multiset(valid_rows)
    assert len(stored.read().inputFiles()) == 8


def test_rewrite_includes_prior_upserts(spark, stored, either_route):
    stored.replace(
        "first", table(spark, [(None, 1, 0), (1, None, 0), (2, 2, 0)], SCHEMA)
    )
    stored.upsert("second", table(spark, [(None, 1, 1), (3, 3, 1)], SCHEMA))
    stored.upsert("third", table(spark, [(3, 3, 2)], SCHEMA))
    for _ in range(2):
        stored.rewrite("raised", lambda df: df.withColumn("value", col("value") + 10))
    stored.upsert("fourth", table(spark, [(2, 2, 4)], SCHEMA))
    assert to_multiset(stored.read()) == to_multiset(
        [(None, 1, 11), (1, None, 10), (2, 2, 4), (3, 3, 12)]
    )


def test_upsert_is_idempotent_per_label(spark, stored, tmp_path):
    stored.upsert("load", table(spark, [(1, 1, 1)], SCHEMA))
    files_before = list_data_files(tmp_path)
    stored.upsert("load", table(spark, [(1, 1, 2)], SCHEMA))
    assert list_data_files(tmp_path) == files_before
    with pytest.raises(ConfigError):
        stored.upsert("../elsewhere", table(spark, [], SCHEMA))


def test_snapshot_reads_are_isolated_from_uncommitted_and_later_writes(spark, stored):
    stored.replace("first", table(spark, [(1, 1, 1)], SCHEMA))
    snapshot_df = stored.read()
    with stopping_before("second"), pytest.raises(Stop):
        stored.upsert("second", table(spark, [(1, 1, 2), (5, 5, 2)], SCHEMA))
    assert to_multiset(stored.read()) == to_multiset([(1, 1, 1)])

    stored.upsert("second", table(spark, [(1, 1, 3)], SCHEMA))
    assert to_multiset(stored.read()) == to_multiset([(1, 1, 3)])
    assert to_multiset(snapshot_df) == to_multiset([(1, 1, 1)])


def test_bucketed_join_does_not_shuffle_base(spark, stored, at_scale):
    df = spark.range(100).select(
        *(col("id").alias(name) for name in stored.schema.names)
    )
    stored.replace("first", df)
    stored.upsert("second", df.filter("a < 50"))
    for result_df in (stored.read(), stored.rows_for(df)):
        plan_segments = (
            get_physical_plan(result_df)
            .split("SortMergeJoin", 1)[1]
            .split("Bucketed: true")
        )
        assert len(plan_segments) == 2 and "Exchange" not in plan_segments[0]


@pytest.fixture
def large(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(SCHEMA),
        ["a", "b"],
        large_change_bytes=100_000,
    )
    keyed_table.replace("base", create_range_df(spark, 200_000, 0))
    return keyed_table


def create_range_df(spark, row_count, value):
    return spark.range(row_count, numPartitions=1).selectExpr(
        "id AS a", "0 AS b", f"{value} AS value"
    )


def get_part_folders(keyed_table):
    return {path.split("/")[-2] for path in keyed_table.read().inputFiles()}


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, large):
    for step in range(1, 41):
        large.upsert(f"step-{step}", create_range_df(spark, 41 - step, step))
    assert len(get_part_folders(large)) <= 16 and "000000.base" in get_part_folders(
        large
    )
    assert to_multiset(large.read().filter("value > 0")) == to_multiset(
        (a, 0, 40 - a) for a in range(40)
    )


def test_large_upserts_are_bucketed_then_compacted_into_base(spark, large):
    large.upsert("some", create_range_df(spark, 20_000, 1))
    assert get_part_folders(large) == {"000000.base", "000002.merged"}
    large.upsert("more", create_range_df(spark, 60_000, 2).filter("a >= 10000"))
    assert get_part_folders(large) == {"000004.merged"}
    assert to_multiset(large.read().groupBy("value").count()) == to_multiset(
        [(0, 140_000), (1, 10_000), (2, 50_000)]
    )


@pytest.mark.parametrize(("keys", "most_rows_read"), [(1, 20_000), (1_000, 80_000)])
def test_small_lookup_avoids_full_scan_of_base(spark, large, keys, most_rows_read):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = large.rows_for(create_range_df(spark, keys, 0))
        assert len(result_df.collect()) == keys
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert keys <= scan.metrics().apply("numOutputRows").value() <= most_rows_read


def test_interrupted_write_stays_uncommitted_when_its_version_is_reused(spark, stored):
    with stopping_before("_commits/000000"), pytest.raises(Stop):
        stored.upsert("stopped", table(spark, [(1, 1, 1)], SCHEMA))
    stored.upsert("other", table(spark, [(2, 2, 2)], SCHEMA))
    assert (stored.has("stopped"), stored.has("other")) == (False, True)
