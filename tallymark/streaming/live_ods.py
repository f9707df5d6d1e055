"""Streaming upserts from the detection feed into a deduplicated ODS table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from tallymark.operators.duplicates import deduplicate_with_count
from tallymark.plans.network import EARLIEST_DETECTION, load_location_master
from tallymark.sources.keyed_table import KeyedTable
from tallymark.sources.tables import (
    DETECTION_ID,
    DETECTIONS,
    LOCATION,
    resolve_output_folder,
    build_schema,
)
from tallymark.streaming.job import StreamJob, upsert_into


class OdsStream(StreamJob):
    """Maintains one row per detection, enriched with its location name and ``delivery_count``.

    The state store holds the earliest record for each id. An even earlier record can arrive at any time and replace
    it, so state never expires.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
    ):
        super().__init__(spark, data_dir, output, landing)
        schema = build_schema(
            {**DETECTIONS.types, LOCATION: StringType(), "delivery_count": LongType()}
        )
        self._table = KeyedTable(spark, f"{output}/ods", schema, [DETECTION_ID])
        self._locations = load_location_master(spark, data_dir).snapshot()

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deduplicated_df = deduplicate_with_count(
            stream_df.select(*DETECTIONS.columns), EARLIEST_DETECTION, "delivery_count"
        )
        return upsert_into(
            self._table,
            self._locations.lookup(deduplicated_df, sample_from=self._landed()),
        )


def stream_ods_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into an ODS table of deduplicated detections with location names, and return the table."""
    return OdsStream(
        spark, data_dir, resolve_output_folder(spark, data_dir, output)
    ).backfill()
