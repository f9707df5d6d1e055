"""Streaming counts per location and event-time hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.types import LongType, TimestampNTZType

from tallymark.functions.times import hour_start
from tallymark.operators.joins import exclude_keys
from tallymark.plans.stored import StoredTotals, format_batch_label
from tallymark.sources.keyed_table import KeyedTable
from tallymark.sources.parquet import read_output, write_parquet
from tallymark.sources.tables import (
    DETECTED_AT,
    DETECTION_ID,
    LOCATION_ID,
    RECEIVED_AT,
    resolve_output_folder,
    build_schema,
)
from tallymark.streaming.job import MicroBatchJob

MAX_DELAY_HOURS = 24

_HOUR_START = "hour_start"
_MEASURES = ["delivery_count", "detection_count"]

# The hour comes first, because stored tables are sorted by their keys and only recent hours are looked up.
_GROUP_KEY_TYPES = {_HOUR_START: TimestampNTZType(), LOCATION_ID: LongType()}


def is_late(max_delay_hours: int) -> Column:
    """Return whether a delivery arrived more than ``max_delay_hours`` after its event time, or null if it has none."""
    return col(DETECTED_AT) < col(RECEIVED_AT) - make_dt_interval(
        hours=lit(max_delay_hours)
    )


class HourlyCountStream(MicroBatchJob):
    """Counts deliveries and distinct detections per location and hour.

    Deliveries that are late or have no event time are quarantined. Lateness is based on each delivery's arrival time
    rather than a watermark, so the counts are unaffected by micro-batch boundaries or by a camera whose clock runs
    fast. The ids counted in each hour are stored, and a micro-batch reads only those for the hours it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
        max_delay_hours: int = MAX_DELAY_HOURS,
    ):
        super().__init__(spark, data_dir, output, landing)
        ids_schema = build_schema({**_GROUP_KEY_TYPES, DETECTION_ID: LongType()})
        self._counted_ids = KeyedTable(
            spark, f"{output}/counted_ids", ids_schema, ids_schema.names
        )
        self._counts = StoredTotals(
            spark, f"{output}/counts", _GROUP_KEY_TYPES, _MEASURES
        )
        self._quarantine = f"{output}/quarantine"
        self._max_delay_hours = max_delay_hours

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        label = format_batch_label(batch_id)
        if self._counts.table.has(label):
            return
        should_quarantine = col(DETECTED_AT).isNull() | is_late(self._max_delay_hours)
        write_parquet(
            batch_df.filter(should_quarantine), f"{self._quarantine}/label={label}"
        )

        on_time_df = batch_df.filter(~should_quarantine).withColumn(
            _HOUR_START, hour_start(col(DETECTED_AT))
        )
        ids_df = on_time_df.dropna(subset=[DETECTION_ID]).select(
            *self._counted_ids.keys
        )
        existing_ids_df = self._counted_ids.rows_for(ids_df)
        self._counted_ids.upsert(
            label, exclude_keys(ids_df.distinct(), existing_ids_df)
        )

        deliveries_df = on_time_df.select(
            *_GROUP_KEY_TYPES,
            lit(1).alias("delivery_count"),
            lit(0).alias("detection_count"),
        )
        detections_df = self._counted_ids.written_by(label).select(
            *_GROUP_KEY_TYPES, lit(0), lit(1)
        )
        self._counts.add(label, deliveries_df.union(detections_df))

    def result(self) -> DataFrame:
        return self._counts.read().select(LOCATION_ID, _HOUR_START, *_MEASURES)

    def quarantined(self) -> DataFrame:
        """Return the quarantined deliveries."""
        return read_output(self.spark, self._quarantine, self.source.schema)


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_delay_hours: int = MAX_DELAY_HOURS,
) -> DataFrame:
    """Stream the feed into counts per location and hour, quarantining late deliveries, and return the counts."""
    output = resolve_output_folder(spark, data_dir, output)
    return HourlyCountStream(
        spark, data_dir, output, max_delay_hours=max_delay_hours
    ).backfill()
