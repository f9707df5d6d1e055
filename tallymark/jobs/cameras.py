"""Jobs that detect camera faults that distort detection counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tallymark.functions.times import (
    timestamp_ntz_literal,
    to_calendar_date,
    seconds_between,
)
from tallymark.operators.duplicates import keep_valid
from tallymark.operators.relational import COUNT, count_by
from tallymark.operators.temporal import find_cross_source_matches, find_gaps
from tallymark.plans.network import (
    EARLIEST_DETECTION,
    SIGHTING_KEYS,
    load_camera_master,
    valid_detections,
)
from tallymark.runtime.scratch import materialize
from tallymark.sources.tables import (
    CAMERA_ID,
    CAMERA_MODEL,
    DETECTED_AT,
    DETECTION_FEED,
    DETECTIONS,
    ITEM,
    LOCATION_ID,
    RECEIVED_AT,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

# A timestamp more than this many days behind is attributed to a clock reset.
RESET_DAYS = 365


def camera_location_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cameras whose reported location differs from their registered location."""
    detections = DETECTIONS.read(spark, data_dir)
    cameras = load_camera_master(spark, data_dir)
    reported_df = (
        keep_valid(detections, EARLIEST_DETECTION)
        .dropna(subset=[CAMERA_ID])
        .groupBy(CAMERA_ID, col(LOCATION_ID).alias("reported_location_oid"))
        .agg(count("*").alias("detection_count"), F.max(DETECTED_AT).alias("last_seen"))
    )
    enriched_df = cameras.lookup(
        reported_df,
        take={LOCATION_ID: "registered_location_oid"},
        sample_from=detections,
    )
    return enriched_df.filter(
        col("reported_location_oid") != col("registered_location_oid")
    ).select(
        CAMERA_ID,
        "reported_location_oid",
        "registered_location_oid",
        "detection_count",
        "last_seen",
    )


def camera_outages(
    spark: SparkSession,
    data_dir: str,
    hours: int = 72,
    as_of: datetime | None = None,
    reset_days: int = RESET_DAYS,
) -> DataFrame:
    """Find gaps of more than ``hours`` in a camera's records, during which its location was undercounted.

    Every raw record up to ``as_of`` (default: the latest timestamp across all cameras) counts as activity. An outage
    ``is_open`` if it is ongoing at that time. Gaps longer than ``reset_days`` are included and flagged as a
    ``suspected_reset`` of the clock. ``records_per_active_day`` distinguishes faulty cameras from low-volume ones.
    """
    records = DETECTIONS.read(spark, data_dir).dropna(subset=[CAMERA_ID, DETECTED_AT])
    if as_of:
        records = records.filter(col(DETECTED_AT) <= timestamp_ntz_literal(as_of))
    rate = (count("*") / count_distinct(to_calendar_date(col(DETECTED_AT)))).alias(
        "records_per_active_day"
    )
    camera_stats = materialize(
        records.groupBy(CAMERA_ID).agg(F.max(DETECTED_AT).alias("last_seen"), rate)
    )

    cutoff = (
        timestamp_ntz_literal(as_of)
        if as_of
        else camera_stats.agg(F.max("last_seen")).scalar()
    )
    closed_gaps = find_gaps(
        records, [CAMERA_ID], DETECTED_AT, hours * _SECONDS_PER_HOUR
    ).withColumn("is_open", lit(False))
    gaps = closed_gaps.union(
        camera_stats.select(CAMERA_ID, "last_seen", cutoff, lit(True))
    )
    gap_seconds = seconds_between(col("silent_from"), col("silent_until"))
    return (
        gaps.filter(gap_seconds > hours * _SECONDS_PER_HOUR)
        .join(camera_stats, CAMERA_ID)
        .select(
            CAMERA_ID,
            "silent_from",
            "silent_until",
            (gap_seconds.cast("double") / _SECONDS_PER_HOUR).alias("silent_hours"),
            "is_open",
            (gap_seconds > reset_days * _SECONDS_PER_DAY).alias("suspected_reset"),
            "records_per_active_day",
        )
    )


def camera_clock_faults(
    spark: SparkSession,
    data_dir: str,
    tolerance_seconds: int = 5,
    reset_days: int = RESET_DAYS,
) -> DataFrame:
    """Find cameras with clock skew or resets, which misdate detections and affect which duplicate is kept.

    A delivery is ``ahead`` if its event time is more than ``tolerance_seconds`` after its arrival time, and ``reset``
    if it is more than ``reset_days`` before.
    """
    feed = DETECTION_FEED.read(spark, data_dir).dropna(subset=[CAMERA_ID, DETECTED_AT])
    seconds_ahead = seconds_between(col(RECEIVED_AT), col(DETECTED_AT))
    is_ahead = seconds_ahead > tolerance_seconds
    camera_stats = feed.groupBy(CAMERA_ID).agg(
        count("*").alias("delivery_count"),
        count_if(is_ahead).alias("ahead_count"),
        F.max(when(is_ahead, seconds_ahead)).cast("double").alias("max_seconds_ahead"),
        count_if(seconds_ahead < -reset_days * _SECONDS_PER_DAY).alias("reset_count"),
    )
    faulty_cameras = camera_stats.filter(col("ahead_count") + col("reset_count") > 0)
    return load_camera_master(spark, data_dir).lookup(
        faulty_cameras, take=[CAMERA_MODEL], sample_from=feed
    )


def camera_view_overlaps(
    spark: SparkSession, data_dir: str, seconds: int = 5
) -> DataFrame:
    """Find camera pairs at one location that detect the same item within ``seconds``, which risks double counting.

    ``echoed_count`` is the number of a camera's detections there that the other camera matched, each counted once.
    """
    camera_keys = [LOCATION_ID, CAMERA_ID]
    sighting_keys = [LOCATION_ID, *SIGHTING_KEYS]
    sightings = materialize(
        count_by(
            valid_detections(spark, data_dir).dropna(subset=sighting_keys),
            sighting_keys,
        )
    )
    matches = find_cross_source_matches(
        sightings,
        [LOCATION_ID, ITEM],
        CAMERA_ID,
        DETECTED_AT,
        seconds,
        "other_camera_oid",
    )
    pairs = matches.groupBy(*camera_keys, "other_camera_oid").agg(
        F.sum(COUNT).alias("echoed_count")
    )
    totals = sightings.groupBy(camera_keys).agg(F.sum(COUNT).alias("detection_count"))
    return pairs.join(totals, camera_keys).withColumn(
        "overlap_share", col("echoed_count") / col("detection_count")
    )
