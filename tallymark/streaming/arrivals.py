"""Volume and latency monitoring for the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, TimestampNTZType

from tallymark.functions.times import hour_start
from tallymark.plans.stored import StoredTotals, format_batch_label
from tallymark.sources.tables import (
    DETECTED_AT,
    LOCATION_ID,
    RECEIVED_AT,
    resolve_output_folder,
)
from tallymark.streaming.hourly import MAX_DELAY_HOURS, is_late
from tallymark.streaming.job import MicroBatchJob

# Put the hour first for data skipping: stored tables are sorted by key, and lookups touch only a few hours.
_GROUP_KEY_TYPES = {"arrival_hour": TimestampNTZType(), LOCATION_ID: LongType()}
_MEASURES = ["delivery_count", "late_count", "untimed_count"]


class ArrivalStream(MicroBatchJob):
    """Counts all deliveries, late ones and those with no event time, per location and arrival hour.

    Each micro-batch is added to stored totals, so files are counted no matter how late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
    ):
        super().__init__(spark, data_dir, output, landing)
        self._counts = StoredTotals(
            spark, f"{output}/arrivals", _GROUP_KEY_TYPES, _MEASURES
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        conditions = (lit(True), is_late(MAX_DELAY_HOURS), col(DETECTED_AT).isNull())
        increments = (
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in zip(_MEASURES, conditions)
        )
        arrival_hour = hour_start(col(RECEIVED_AT)).alias("arrival_hour")
        self._counts.add(
            format_batch_label(batch_id),
            batch_df.select(arrival_hour, LOCATION_ID, *increments),
        )

    def result(self) -> DataFrame:
        return self._counts.read().select(LOCATION_ID, "arrival_hour", *_MEASURES)


def stream_arrival_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into counts per location and hour of arrival, to see where it stalls or catches up."""
    return ArrivalStream(
        spark, data_dir, resolve_output_folder(spark, data_dir, output)
    ).backfill()
