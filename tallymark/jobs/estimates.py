"""Approximate aggregations of the raw data using fixed-size sketches, without deduplicating first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tallymark.functions.times import to_calendar_date, seconds_between
from tallymark.operators.frequent import find_frequent_groups
from tallymark.runtime.scratch import materialize
from tallymark.sources.parquet import read_output, overwrite_partitions, write_parquet
from tallymark.sources.tables import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTION_FEED,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION_ID,
    RECEIVED_AT,
    resolve_output_folder,
)

# A HyperLogLog (HLL) sketch has at most 2^13 registers, which gives a standard error of about 1.1%.
_SKETCH_BITS = 13

# A quantile's rank error is at most 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_location_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and estimate the number of distinct detection ids per location id."""
    estimate = hll_sketch_estimate(hll_sketch_agg(DETECTION_ID, _SKETCH_BITS))
    by_location = DETECTIONS.read(spark, data_dir).groupBy(LOCATION_ID)
    return by_location.agg(
        count("*").alias("row_count"), estimate.alias("approx_detections")
    )


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find (location id, item) pairs that make up more than ``share`` of the raw rows, without counting all pairs."""
    return find_frequent_groups(
        DETECTIONS.read(spark, data_dir), [LOCATION_ID, ITEM], share, "approx_count"
    )


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay quantiles per location, to decide how long a report should wait for late data."""
    feed = DETECTION_FEED.read(spark, data_dir).filter(col(DETECTED_AT).isNotNull())
    delay = seconds_between(col(DETECTED_AT), col(RECEIVED_AT)).cast("double")
    quantiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)
    )
    return feed.groupBy(LOCATION_ID).agg(
        count("*").alias("delivery_count"), *quantile_cols
    )


def approx_rolling_camera_reach(
    spark: SparkSession, data_dir: str, output: str | None = None, days: int = 7
) -> DataFrame:
    """Write a camera HLL sketch per item and day, and estimate distinct cameras per item over a rolling window."""
    folder = resolve_output_folder(spark, data_dir, output)
    return rolling_camera_reach(
        store_camera_sketches(DETECTIONS.read(spark, data_dir), folder, replace=True),
        days,
    )


def store_camera_sketches(
    detections: DataFrame, path: str, replace: bool = False
) -> DataFrame:
    """Merge ``detections`` into the stored camera sketches per item and day, and return all sketches.

    The merge is idempotent and rewrites only the affected day partitions. ``replace`` overwrites all sketches instead.
    """
    by_item_day = detections.dropna(subset=[CAMERA_ID, DETECTED_AT]).groupBy(
        ITEM, to_calendar_date(col(DETECTED_AT)).alias("day")
    )
    sketches = by_item_day.agg(hll_sketch_agg(CAMERA_ID, _SKETCH_BITS).alias("cameras"))
    if replace:
        return write_parquet(sketches.hint("rebalance", "day"), path, ["day"])

    sketches = materialize(sketches)
    existing_df = read_output(detections.sparkSession, path, sketches.schema)
    combined_df = existing_df.join(
        sketches.select("day").distinct(), "day", "left_semi"
    ).unionByName(sketches)
    merged_df = materialize(
        combined_df.groupBy(ITEM, "day").agg(hll_union_agg("cameras").alias("cameras"))
    )
    return overwrite_partitions(merged_df.hint("rebalance", "day"), path, ["day"])


def rolling_camera_reach(sketches: DataFrame, window_days: int) -> DataFrame:
    """For each item and day with a sketch, estimate distinct cameras over the ``window_days`` days ending that day."""
    exploded_df = sketches.withColumn("age", explode(lit(list(range(window_days)))))
    window_estimates = exploded_df.groupBy(
        ITEM, date_add("day", "age").alias("day")
    ).agg(
        hll_sketch_estimate(hll_union_agg("cameras")).alias("approx_cameras"),
        F.min("age").alias("newest"),
    )
    return window_estimates.filter(col("newest") == 0).drop("newest")


def estimate_camera_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct cameras per item over an inclusive date range, reading only the matching day partitions."""
    in_range_df = sketches.filter(col("day").between(start_date, end_date))
    return in_range_df.groupBy(ITEM).agg(
        hll_sketch_estimate(hll_union_agg("cameras")).alias("approx_cameras")
    )
