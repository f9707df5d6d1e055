"""Jobs that detect key skew and mitigate it with salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from tallymark.functions.ordering import ascending, descending
from tallymark.operators.ranking import RANK, get_top_n_per_group
from tallymark.operators.relational import COUNT, count_by
from tallymark.operators.salting import DEFAULT_SALTS, salted_count_by
from tallymark.plans.network import clean_table
from tallymark.plans.spec import DEFAULT_LIMIT
from tallymark.sources.parquet import read_parquet_salted
from tallymark.sources.tables import (
    CAMERA_ID,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATION_ID,
)


def key_skew_profile(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (LOCATION_ID, CAMERA_ID, DETECTION_ID),
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the most frequent values of each key column in the raw detections, to show where salting would help."""
    key_values_df = DETECTIONS.read(spark, data_dir).unpivot(
        [], list(keys), "key_column", "key_value"
    )
    counts_df = count_by(key_values_df, ["key_column", "key_value"], "row_count")
    hot_keys_df = get_top_n_per_group(
        counts_df,
        ["key_column"],
        [*descending("row_count"), *ascending("key_value")],
        limit,
    )
    row_count = col("row_count")
    column_stats_df = counts_df.groupBy("key_column").agg(
        F.sum(row_count).alias("total"), avg(row_count).alias("mean")
    )
    return hot_keys_df.join(broadcast(column_stats_df), "key_column").select(
        "key_column",
        RANK,
        "key_value",
        row_count,
        (row_count / col("total")).alias("share"),
        (row_count / col("mean")).alias("skew_factor"),
    )


def salted_detection_scan(
    spark: SparkSession,
    data_dir: str,
    skewed: str = LOCATION_ID,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Read the raw detections with a salt column, partitioned so that hot keys are spread across tasks."""
    return read_parquet_salted(spark, DETECTIONS.path(data_dir), skewed, salts)


def salted_location_counts(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Count valid detections and distinct items per location id using a salted aggregation."""
    table = clean_table(spark, data_dir)
    counts_df = salted_count_by(
        table.valid, [LOCATION_ID], [DETECTION_ID], salts, distinct={"item_count": ITEM}
    )
    return table.enrich(counts_df).select(LOCATION_ID, LOCATION, COUNT, "item_count")
