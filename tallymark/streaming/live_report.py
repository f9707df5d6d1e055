"""Streaming top-items report over the detection feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymark.plans.network import load_location_master
from tallymark.plans.spec import DEFAULT_LIMIT
from tallymark.plans.stored import LiveReport
from tallymark.sources.tables import BATCH_NO, resolve_output_folder
from tallymark.streaming.job import MicroBatchJob


class ReportStream(MicroBatchJob):
    """Rewrites the single-file top-items report after every micro-batch, counting each detection once.

    When an earlier record replaces the current one, the count of the old pair must be decremented. Streaming
    aggregations do not support retractions, so the counts are updated from the changes to a stored ODS table instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
        limit: int = DEFAULT_LIMIT,
    ):
        super().__init__(spark, data_dir, output, landing)
        self._report = LiveReport(spark, output, limit)
        self._locations = load_location_master(spark, data_dir).snapshot()

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self._report.ods.merge(
            batch_df.withColumn(BATCH_NO, lit(batch_id)), [batch_id], self._locations
        )
        self._report.refresh()

    def result(self) -> DataFrame:
        return self._report.read()


def stream_top_items_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Stream the feed through the main job, and return the final top-items report."""
    return ReportStream(
        spark, data_dir, resolve_output_folder(spark, data_dir, output), limit=limit
    ).backfill()
