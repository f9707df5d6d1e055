"""Enrich live deliveries with master data and write them to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymark.plans.network import load_camera_master, load_location_master
from tallymark.sources.parquet import read_output
from tallymark.sources.tables import (
    CAMERA_MODEL,
    CAMERAS,
    DETECTION_FEED,
    LOCATION,
    LOCATIONS,
    RECEIVED_AT,
    resolve_output_folder,
    build_schema,
)
from tallymark.streaming.job import StreamJob


class EnrichStream(StreamJob):
    """Appends each delivery exactly once, with its location name and camera model, to a Parquet folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
    ):
        super().__init__(spark, data_dir, output, landing)
        self._locations = load_location_master(spark, data_dir).snapshot()
        self._cameras = load_camera_master(spark, data_dir).snapshot()
        self._path = f"{output}/deliveries"

    def result(self) -> DataFrame:
        types = {
            **DETECTION_FEED.types,
            LOCATION: LOCATIONS.types[LOCATION],
            CAMERA_MODEL: CAMERAS.types[CAMERA_MODEL],
        }
        del types[RECEIVED_AT]
        return read_output(self.spark, self._path, build_schema(types))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        landed_df = self._landed()
        with_location_df = self._locations.lookup(
            stream_df.drop(RECEIVED_AT), take=[LOCATION], sample_from=landed_df
        )
        enriched_df = self._cameras.lookup(
            with_location_df, take=[CAMERA_MODEL], sample_from=landed_df
        )
        return enriched_df.writeStream.format("parquet").option("path", self._path)


def stream_feed_enrich(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream every delivery into a table with its location name and camera model, and return the table."""
    return EnrichStream(
        spark, data_dir, resolve_output_folder(spark, data_dir, output)
    ).backfill()
