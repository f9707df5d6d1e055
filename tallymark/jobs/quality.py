"""Data quality and referential integrity checks for detections and master data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from tallymark.errors import InputError
from tallymark.functions.text import normal_form
from tallymark.functions.times import timestamp_ntz_literal
from tallymark.operators.clusters import (
    CLUSTER_ID,
    CLUSTER_SIZE,
    cluster_by_shared_values,
)
from tallymark.operators.joins import join_null_safe, exclude_keys
from tallymark.operators.profile import profile_columns
from tallymark.operators.relational import COUNT, count_by
from tallymark.operators.skew import with_group_aggregates
from tallymark.plans.network import valid_detections, read_valid_locations
from tallymark.runtime.scratch import materialize
from tallymark.sources.parquet import read_parquet, find_schema_mismatches
from tallymark.sources.tables import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATION_ID,
    LOCATION_UPDATES,
    LOCATIONS,
)

DEFAULT_INACTIVITY_CUTOFF = datetime(2025, 3, 28)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of both raw inputs, then count nulls, distinct values and text anomalies per column."""
    inputs = [
        (table, read_parquet(spark, table.path(data_dir)))
        for table in (DETECTIONS, LOCATIONS)
    ]
    mismatches = [
        f"{table.name}.{message}"
        for table, df in inputs
        for message in find_schema_mismatches(df, table.schema)
    ]
    if mismatches:
        raise InputError("; ".join(mismatches))
    detection_profile_df, location_profile_df = (
        profile_columns(df.select(*table.columns)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, df in inputs
    )
    return detection_profile_df.unionByName(location_profile_df)


def unmatched_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location ids missing from the master (reported as ``not found``), so that it can be corrected."""
    location_stats_df = (
        valid_detections(spark, data_dir)
        .groupBy(LOCATION_ID)
        .agg(
            count("*").alias("detection_count"),
            count_distinct(CAMERA_ID).alias("camera_count"),
            F.min(DETECTED_AT).alias("first_seen"),
            F.max(DETECTED_AT).alias("last_seen"),
        )
    )
    return exclude_keys(
        location_stats_df,
        LOCATIONS.read(spark, data_dir).select(LOCATION_ID).distinct(),
    )


def silent_locations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_INACTIVITY_CUTOFF
) -> DataFrame:
    """Return locations with no detections since ``cutoff``, or none at all, which count reports cannot show."""
    last_seen = col("last_seen")
    return _summarize_location_activity(spark, data_dir).filter(
        last_seen.isNull() | (last_seen < timestamp_ntz_literal(cutoff))
    )


def location_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct locations that the report merges because they share a name, with their detection counts."""
    aggregates = {
        "id_count": count("*"),
        "name_detection_count": F.sum("detection_count"),
    }
    locations_df = with_group_aggregates(
        _summarize_location_activity(spark, data_dir),
        [LOCATION],
        aggregates,
        sample_from=LOCATIONS.read(spark, data_dir),
    )
    return locations_df.filter(col("id_count") > 1).select(
        LOCATION_ID, LOCATION, "id_count", "detection_count", "name_detection_count"
    )


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item labels counted separately due only to case or whitespace, with their most frequent spelling."""
    counts_df = count_by(
        valid_detections(spark, data_dir).dropna(subset=[ITEM]), [ITEM]
    )
    labels_df = materialize(counts_df.withColumn("normal_form", normal_form(col(ITEM))))
    aggregates = {
        "spellings": count("*"),
        "commonest": F.min(struct(-col(COUNT), ITEM)),
    }
    variants_df = with_group_aggregates(labels_df, ["normal_form"], aggregates).filter(
        col("spellings") > 1
    )
    return variants_df.select(
        ITEM, "normal_form", COUNT, col("commonest")[ITEM].alias("preferred_name")
    )


def location_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location id to a cluster of ids that have ever shared a name, directly or transitively."""
    updates_df = LOCATION_UPDATES.read(spark, data_dir).select(*LOCATIONS.columns)
    names_df = (
        LOCATIONS.read(spark, data_dir)
        .unionByName(updates_df)
        .dropna(subset=[LOCATION_ID])
    )
    clusters_df = cluster_by_shared_values(
        names_df.filter(col(LOCATION) != ""), LOCATION_ID, [LOCATION]
    )
    singleton_defaults = {
        CLUSTER_ID: coalesce(CLUSTER_ID, LOCATION_ID),
        CLUSTER_SIZE: coalesce(CLUSTER_SIZE, lit(1)),
    }
    return (
        names_df.select(LOCATION_ID)
        .distinct()
        .join(clusters_df, LOCATION_ID, "left")
        .withColumns(singleton_defaults)
    )


def _summarize_location_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid location with its valid detection count and latest detection time."""
    activity_df = (
        valid_detections(spark, data_dir)
        .groupBy(LOCATION_ID)
        .agg(count("*").alias("detection_count"), F.max(DETECTED_AT).alias("last_seen"))
    )
    return join_null_safe(
        read_valid_locations(spark, data_dir), activity_df, [LOCATION_ID], "left"
    ).fillna({"detection_count": 0})
