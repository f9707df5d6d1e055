"""Additional aggregations and rankings of the clean table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    grouping_id,
    lag,
    lit,
    unix_date,
    when,
)

from tallymark.functions.times import hour_start, time_bucket_index, week_start
from tallymark.operators.cooccurrence import compute_cooccurrence
from tallymark.operators.duplicates import keep_valid
from tallymark.operators.lookup import Master
from tallymark.operators.ranking import RANK, rank_rows, rank_rows_per_group
from tallymark.operators.relational import COUNT, count_by
from tallymark.plans.network import (
    EARLIEST_DETECTION,
    LOCATION_ITEM_KEYS,
    clean_table,
    count_daily_by_location,
    valid_detections,
)
from tallymark.plans.report import get_report_sort_order
from tallymark.plans.spec import ReportSpec
from tallymark.sources.tables import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATION_ID,
)

_DAYS_PER_WEEK = 7
_COOCCURRENCE_WINDOW_SECONDS = 60

# Aggregation levels of the location-item cube, indexed by grouping id.
_LEVELS = ["pair", "location", "item", "total"]


def location_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's full ranking: each location-item pair with its count and descending and ascending ranks."""
    ranked_df = rank_rows(
        clean_table(spark, data_dir).counts(LOCATION_ITEM_KEYS),
        get_report_sort_order(ReportSpec(LOCATION_ITEM_KEYS)),
    )
    # Ties are broken the same way in both directions, so both ranks can be derived from a single sort.
    tie_ranges = ranked_df.groupBy(COUNT).agg(
        F.min(RANK).alias("block_start"), F.max(RANK).alias("block_end")
    )
    ascending_rank = (ranked_df.count() - col("block_end")) + (
        col(RANK) - col("block_start") + 1
    )
    return (
        Master(tie_ranges, [COUNT])
        .lookup(ranked_df)
        .select(
            *LOCATION_ITEM_KEYS, COUNT, RANK, ascending_rank.alias("rank_ascending")
        )
    )


def weekly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all location-item pairs within each week and compute the week-over-week rank change."""
    week = col("week_start")
    counts = clean_table(spark, data_dir).counts(
        ["week_start", *LOCATION_ITEM_KEYS],
        {"week_start": week_start(col(DETECTED_AT))},
    )
    ranked_df = rank_rows_per_group(
        counts.filter(week.isNotNull()),
        ["week_start"],
        get_report_sort_order(ReportSpec(LOCATION_ITEM_KEYS)),
    )
    pair_window = Window.partitionBy(*LOCATION_ITEM_KEYS).orderBy(week)
    is_consecutive_week = datediff(week, lag(week).over(pair_window)) == _DAYS_PER_WEEK
    with_previous_rank = ranked_df.withColumn(
        "previous_rank", when(is_consecutive_week, lag(RANK).over(pair_window))
    )
    return with_previous_rank.withColumn(
        "rank_change", col("previous_rank") - col(RANK)
    )


def camera_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid detections and distinct items per location, camera and hour."""
    table = clean_table(spark, data_dir)
    with_hour = table.rows().withColumn("hour_start", hour_start(col(DETECTED_AT)))
    return with_hour.groupBy(LOCATION, CAMERA_ID, "hour_start").agg(
        F.count("*").alias(COUNT), count_distinct(ITEM).alias("item_count")
    )


def location_item_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid detections and distinct cameras per location-item pair, per location, per item and overall."""
    table = clean_table(spark, data_dir)
    base_counts = table.enrich(count_by(table.valid, [LOCATION_ID, ITEM, CAMERA_ID]))
    subtotals = base_counts.cube(*LOCATION_ITEM_KEYS).agg(
        lit(_LEVELS)[grouping_id().cast("int")].alias("level"),
        F.sum(COUNT).alias(COUNT),
        count_distinct(CAMERA_ID).alias("camera_count"),
    )
    return subtotals.select("level", *LOCATION_ITEM_KEYS, COUNT, "camera_count")


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for items detected by the same camera in the same calendar minute."""
    detections = DETECTIONS.read(spark, data_dir)
    minute = time_bucket_index(col(DETECTED_AT), _COOCCURRENCE_WINDOW_SECONDS)
    valid_df, raw_df = (
        df.dropna(subset=[CAMERA_ID, DETECTED_AT]).withColumn("minute", minute)
        for df in (keep_valid(detections, EARLIEST_DETECTION), detections)
    )
    pairs = compute_cooccurrence(
        valid_df, [CAMERA_ID, "minute"], ITEM, sample_from=raw_df
    )
    return pairs.toDF("item_a", "item_b", "scene_count", "lift")


def location_volume_spikes(
    spark: SparkSession,
    data_dir: str,
    factor: float = 3.0,
    min_count: int = 20,
    min_active_days: int = 3,
) -> DataFrame:
    """Find days when a location's detection count exceeds ``factor`` times its trailing mean.

    The mean covers only the active days among the previous seven.
    """
    daily_counts = count_daily_by_location(valid_detections(spark, data_dir))
    prior_week = (
        Window.partitionBy(LOCATION_ID)
        .orderBy(unix_date("day"))
        .rangeBetween(-_DAYS_PER_WEEK, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "previous_count": F.sum(COUNT).over(prior_week),
            "active_days": F.count("*").over(prior_week).cast("int"),
        }
    )
    count = col(COUNT)
    active_days = col("active_days")
    has_enough_data = (count >= min_count) & (active_days >= min_active_days)
    return with_baseline.filter(
        has_enough_data & (count * active_days > factor * col("previous_count"))
    )
