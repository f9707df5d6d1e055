"""Jobs that analyze the causes of duplicates and their impact on the report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tallymark.functions.ordering import ascending, descending
from tallymark.operators.clusters import cluster_by_shared_values
from tallymark.operators.duplicates import (
    CONFLICTING,
    FLAG,
    IDENTICAL,
    flag_duplicates,
    keep_valid,
)
from tallymark.operators.ranking import rank_rows
from tallymark.operators.relational import count_by, sum_by
from tallymark.operators.skew import route_by_skew
from tallymark.operators.temporal import sessionize
from tallymark.plans.network import (
    EARLIEST_DETECTION,
    LAST_DETECTION,
    LOCATION_ITEM_KEYS,
    SIGHTING_KEYS,
    clean_table,
)
from tallymark.sources.tables import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION_ID,
)


def duplicate_conflict_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version count and the differing columns for each detection id with conflicting rows."""

    def find_conflicts_in_duplicates(rows: DataFrame) -> DataFrame:
        """Drop the many single-row ids first. Rows are already partitioned by id, so this adds no shuffle."""
        with_row_count = rows.withColumn(
            "rows_of_id", count("*").over(Window.partitionBy(DETECTION_ID))
        )
        return _find_conflict_patterns(with_row_count.filter(col("rows_of_id") > 1))

    detections = DETECTIONS.read(spark, data_dir)
    return route_by_skew(
        detections,
        [DETECTION_ID],
        light=find_conflicts_in_duplicates,
        heavy=_find_conflict_patterns,
    )


def camera_duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cameras by their fraction of rejected rows, to find the devices that cause duplicates."""
    flagged_df = flag_duplicates(DETECTIONS.read(spark, data_dir), EARLIEST_DETECTION)
    camera_counts = flagged_df.groupBy(CAMERA_ID).agg(
        count("*").alias("row_count"),
        count_if(col(FLAG) == IDENTICAL).alias("x_rows"),
        count_if(col(FLAG) == CONFLICTING).alias("n_rows"),
    )
    rates = camera_counts.withColumn(
        "duplicate_rate", (col("x_rows") + col("n_rows")) / col("row_count")
    )
    return rank_rows(
        rates, [*descending("duplicate_rate", "row_count"), *ascending(CAMERA_ID)]
    )


def keep_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report counts that would change if deduplication kept each id's last record instead of its first."""
    table = clean_table(spark, data_dir)
    rules = {"first_count": EARLIEST_DETECTION, "last_count": LAST_DETECTION}
    retained_records = table.transactions.groupBy(DETECTION_ID).agg(
        *(
            rule.best(rule.record(DETECTIONS.columns)).alias(name)
            for name, rule in rules.items()
        )
    )
    rule_structs = (
        struct(lit(name).alias("rule"), f"{name}.{LOCATION_ID}", f"{name}.{ITEM}")
        for name in rules
    )
    counts_by_location_id = (
        retained_records.select(inline(array(*rule_structs)))
        .groupBy(LOCATION_ID, ITEM)
        .agg(*(count_if(col("rule") == name).alias(name) for name in rules))
    )
    counts_by_location_name = sum_by(
        table.enrich(counts_by_location_id), LOCATION_ITEM_KEYS, list(rules)
    )
    count_change = col("last_count") - col("first_count")
    return counts_by_location_name.withColumn("count_change", count_change).filter(
        count_change != 0
    )


def repeat_sighting_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: int = 30
) -> DataFrame:
    """Sessionize detections by camera and item, so that an object that stays in view is counted once."""
    detections = DETECTIONS.read(spark, data_dir)
    valid_df = keep_valid(detections, EARLIEST_DETECTION).dropna(subset=[CAMERA_ID])
    return sessionize(
        valid_df,
        [CAMERA_ID, ITEM],
        DETECTED_AT,
        gap_seconds,
        "detection_count",
        sample_from=detections,
    )


def duplicate_chain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detection ids that represent the same event, as connected components linked by shared sightings."""
    non_null_df = DETECTIONS.read(spark, data_dir).dropna(
        subset=[DETECTION_ID, *SIGHTING_KEYS]
    )
    return cluster_by_shared_values(non_null_df, DETECTION_ID, SIGHTING_KEYS)


def _find_conflict_patterns(rows: DataFrame) -> DataFrame:
    patterns = (
        count_by(rows, DETECTIONS.columns, "copies")
        .groupBy(DETECTION_ID)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            _has_multiple_values(LOCATION_ID).alias("location_differs"),
            _has_multiple_values(CAMERA_ID).alias("camera_differs"),
            _has_multiple_values(ITEM).alias("item_differs"),
            _has_multiple_values(DETECTED_AT).alias("time_differs"),
            F.min(DETECTED_AT).alias("first_time"),
            F.max(DETECTED_AT).alias("last_time"),
        )
    )
    return patterns.filter(col("version_count") > 1)


def _has_multiple_values(column_name: str) -> Column:
    """Check whether a column has more than one distinct value in a group, counting null as a value."""
    is_partially_null = (count(column_name) > 0) & (count(column_name) < count("*"))
    return is_partially_null | ~F.min(column_name).eqNullSafe(F.max(column_name))
