"""Tests for lookup joins against a master table."""

import pytest
from pyspark.sql.functions import lit

from tallymark import ConfigError, KeepRule, Master, clean_master
from tallymark.jobs.ods import ods_preview
from tallymark.operators.joins import fits_broadcast, join_null_safe, exclude_keys
from tests.support import (
    to_multiset,
    configured,
    executed_plans,
    largest_partition_share,
    get_physical_plan,
    table,
)


@pytest.fixture
def master(spark):
    master_df = table(
        spark,
        [(1, "one", 10), (2, None, 20), (None, "no id", 30)],
        "id long, name string, size int",
    )
    return Master(master_df, ["id"])


def test_lookup_preserves_all_rows_and_flags_unmatched(spark, either_route, master):
    df = table(spark, [(1,)] * 5 + [(2,)] + [(None,)] * 5 + [(9,)] * 5, "id long")
    assert to_multiset(master.lookup(df, matched_as="matched")) == {
        (1, "one", 10, True): 5,
        (2, None, 20, True): 1,
        (None, "no id", 30, True): 5,
        (9, "not found", None, False): 5,
    }


def test_conflicting_column_names_are_suffixed(spark, master):
    df = table(spark, [(1, "a", "b")], "id long, NAME string, name_joined string")
    joined_df = master.lookup(df, take=master.rows.columns)
    assert joined_df.columns == [
        "id",
        "NAME",
        "name_joined",
        "id_joined",
        "name_joined_joined",
        "size",
    ]
    assert to_multiset(joined_df) == {(1, "a", "b", 1, "one", 10): 1}


def test_join_keys_of_different_types_are_compared_as_strings(
    spark, either_route, master
):
    df = table(spark, [("1",)] * 4 + [("01",), ("1.0",), ("x",)], "code string")
    assert to_multiset(
        master.lookup(df, ["code"], take={"name": "label"}, missing=None)
    ) == {
        ("1", "one"): 4,
        ("01", None): 1,
        ("1.0", None): 1,
        ("x", None): 1,
    }


def test_duplicate_lookup_keys_do_not_cause_join_fanout(spark):
    master_df = table(
        spark,
        [(1, "k", "a"), (1, "k", "b"), (2, "k", "c")],
        "id int, code string, name string",
    )
    master_by_code = clean_master(master_df, KeepRule(("id",), "last"), ["code"])
    assert to_multiset(
        master_by_code.lookup(table(spark, [("k",)], "code string"))
    ) == {("k", 2, "c"): 1}


def test_lookup_rejects_mismatched_join_key_count(spark, master):
    with pytest.raises(ConfigError, match="cannot match"):
        master.lookup(spark.range(1).withColumn("other", lit(1)), ["id", "other"])


def test_broadcast_decision_uses_uncompressed_size_instead_of_file_size(
    spark, tmp_path
):
    path = str(tmp_path / "master")
    spark.range(2_000).withColumn("name", lit("x" * 1_000)).write.parquet(path)
    master_df = spark.read.parquet(path)
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        Master(master_df, ["id"]).lookup(df)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(master_df.select("id"))
        assert "Broadcast" not in get_physical_plan(
            Master(master_df, ["id"]).lookup(df)
        )


def test_identical_rows_of_skewed_key_are_distributed_when_master_is_large(
    spark, at_scale
):
    df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS id"
    )
    master = Master(spark.range(60_000).selectExpr("id", "id + 1 AS next"), ["id"])
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = master.lookup(df)
        assert largest_partition_share(joined_df) < 0.2
        assert joined_df.filter("next = id + 1").count() == 60_000


def test_join_helpers_match_null_keys(spark):
    left_df = table(spark, [(None, "a"), (1, "b"), (2, "c")], "key int, value string")
    right_df = table(spark, [(None,), (1,)], "key int")
    assert to_multiset(join_null_safe(left_df, right_df, ["key"])) == to_multiset(
        [(None, "a"), (1, "b")]
    )
    assert to_multiset(exclude_keys(left_df, right_df)) == to_multiset([(2, "c")])


def test_integer_keys_of_different_widths_are_not_cast_to_string(
    spark, either_route, master
):
    joined_df = master.lookup(
        table(spark, [(1,)] * 5 + [(9,)], "id int").repartition(2), take=["size"]
    )
    assert "as string" not in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == {(1, 10): 5, (9, None): 1}


def test_50mb_master_is_broadcast_unless_it_exceeds_configured_limit(spark):
    master_df = spark.range(50_000).selectExpr("id", "rpad(id, 1000, 'x') AS name")
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        Master(master_df, ["id"]).lookup(df)
    )
    with configured(spark, {"spark.tallymark.masterBroadcastLimit": "40m"}):
        plan = get_physical_plan(
            Master(master_df, ["id"]).lookup(
                spark.range(100_000).selectExpr("id % 2 AS id")
            )
        )
    assert "Broadcast" not in plan and "_row_salt" in plan


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_preview_scans_detections_once_with_either_join_strategy(
    spark, small_dir, limit
):
    with configured(
        spark, {"spark.tallymark.masterBroadcastLimit": limit}
    ), executed_plans(spark) as plans:
        ods_preview(spark, small_dir)
    assert sum("detection_oid" in plan for plan in plans) == 1 and not any(
        "Sample" in plan for plan in plans
    )
