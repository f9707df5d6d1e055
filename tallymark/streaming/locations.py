"""Streaming upserts of location updates into the location master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallymark.operators.duplicates import deduplicate_with_count
from tallymark.plans.network import LATEST_UPDATE, read_valid_locations
from tallymark.plans.stored import StoredLocations
from tallymark.sources.tables import (
    LOCATION,
    LOCATION_ID,
    LOCATION_UPDATES,
    UPDATE_ID,
    UPDATED_AT,
    resolve_output_folder,
)
from tallymark.streaming.job import StreamJob, upsert_into


class LocationStream(StreamJob):
    """Initialises the master table from ``locations`` and applies updates, which may be out of order or duplicated.

    Updates without a timestamp are ignored. The state store holds the latest update for each id, so a late-arriving
    older update never overwrites it.
    """

    source = LOCATION_UPDATES
    arrival_column = UPDATE_ID

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
    ):
        super().__init__(spark, data_dir, output, landing)
        self._master = StoredLocations(spark, output)
        self._master.load(read_valid_locations(spark, data_dir))

    def result(self) -> DataFrame:
        return self._master.table.read().select(
            LOCATION_ID, LOCATION, col(UPDATE_ID).alias("last_update_id")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_df = deduplicate_with_count(
            stream_df.dropna(subset=[UPDATED_AT]), LATEST_UPDATE, "updates"
        )
        return upsert_into(self._master.table, latest_df.drop("updates"))


def stream_location_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the location updates into the stored master table, and return the final table."""
    return LocationStream(
        spark, data_dir, resolve_output_folder(spark, data_dir, output)
    ).backfill()
