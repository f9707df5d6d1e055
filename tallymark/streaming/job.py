"""Base classes for streaming jobs: file source, checkpointing and run modes."""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymark.errors import InputError, OutputError
from tallymark.plans.stored import format_batch_label
from tallymark.runtime.files import StoragePath, compute_files_digest
from tallymark.runtime.scratch import materialize, scratch_scope
from tallymark.runtime.session import get_fixed_partition_count
from tallymark.runtime.settings import SHUFFLE_PARTITIONS, unless_configured
from tallymark.sources.keyed_table import KeyedTable
from tallymark.sources.parquet import write_parquet
from tallymark.sources.tables import DETECTION_FEED, RECEIVED_AT, Table

BACKFILL_INCREMENTS = 3

# By default, Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_STREAM_SETTINGS = {
    # Keep state on disk instead of the heap, and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output depends on a watermark, so a no-data micro-batch would only add an empty write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A job that reads the Parquet files arriving in ``landing`` and writes its results to ``output``.

    The checkpoint is also stored in ``output``, so a job restarted on the same folders resumes where it stopped.
    Master tables are read once from ``data_dir``. ``landing`` defaults to a folder inside ``output``.
    """

    source: Table = DETECTION_FEED
    arrival_column: str = RECEIVED_AT

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output = output
        self.landing = landing or f"{output}/landing"
        self._checkpoint = _init_checkpoint(StoragePath(spark, output))

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes ``stream_df``."""

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query. By default, it processes the available files and stops.

        ``every`` sets a processing-time trigger interval, such as ``"1 minute"``, and keeps the query running.
        ``max_files`` limits the number of files per micro-batch.
        """
        if not StoragePath(self.spark, self.landing).exists():
            raise InputError(f"the landing folder {self.landing} does not exist")
        reader = self.spark.readStream.schema(self.source.schema).options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = self._writer(reader.parquet(self.landing)).option(
            "checkpointLocation", self._checkpoint
        )
        settings = {
            **_STREAM_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_fixed_partition_count(self.spark)),
        }
        with unless_configured(self.spark, settings):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, max_files: int | None = None) -> None:
        """Process all available files and block until the query terminates."""
        self.start(max_files=max_files).awaitTermination()

    def backfill(self, increments: int = BACKFILL_INCREMENTS) -> DataFrame:
        """Replay the source table from ``data_dir`` in increments, in arrival order, and return the result.

        Range boundaries and landed increments are recorded in ``output`` for each version of the source files. An
        interrupted backfill can therefore resume, and a rerun on a changed source ingests only rows not yet landed.
        """
        source_digest = compute_files_digest(
            self.spark, [self.source.path(self.data_dir)]
        )
        source_df = self.source.read(self.spark, self.data_dir)
        backfill_dir = StoragePath(self.spark, f"{self.landing}/backfill")
        if previous_dirs := [
            str(backfill_dir / name)
            for name in backfill_dir.names()
            if name != source_digest
        ]:
            source_df = materialize(source_df.exceptAll(self._landed(*previous_dirs)))
        metadata_dir = StoragePath(
            self.spark, f"{self.output}/backfill/{source_digest}"
        )
        if not (metadata_dir / "landed-0").exists():
            (metadata_dir / "cuts").write_text(
                "\n".join(
                    _compute_range_boundaries(
                        source_df, self.arrival_column, increments
                    )
                )
            )
        increment_dfs = _split_by_range(
            source_df,
            self.arrival_column,
            (metadata_dir / "cuts").read_text().splitlines(),
        )
        pending_indices = [
            index
            for index in range(len(increment_dfs))
            if not (metadata_dir / f"landed-{index}").exists()
        ]
        for index in pending_indices:
            write_parquet(
                increment_dfs[index], f"{backfill_dir}/{source_digest}/{index}"
            )
            (metadata_dir / f"landed-{index}").write_text("")
            self.catch_up()
        if not pending_indices:
            self.catch_up()
        return self.result()

    def _landed(self, *folders: str) -> DataFrame:
        """Batch-read ``folders``, or the landing folder by default.

        Used to detect skewed keys, because a streaming DataFrame cannot be sampled.
        """
        reader = self.spark.read.schema(self.source.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folders or [self.landing]))


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to stored tables.

    Spark replays an interrupted micro-batch with the same batch id, so ``apply`` must be idempotent.
    """

    @abstractmethod
    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def apply_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with scratch_scope():
                    self.apply(batch_id, batch_df.persist())
            finally:
                batch_df.unpersist()

        return stream_df.writeStream.foreachBatch(apply_micro_batch)


def upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that syncs ``table`` with a streaming aggregation by upserting each micro-batch's changed rows.

    The aggregation state holds every key, so the table is never read and cost scales with the micro-batch size.
    """

    def upsert(changed_df: DataFrame, batch_id: int) -> None:
        if format_batch_label(batch_id) in table.labels():
            # Spark commits state while computing the rows, so a replayed micro-batch must still be evaluated.
            changed_df.write.format("noop").mode("append").save()
        else:
            table.upsert(format_batch_label(batch_id), changed_df)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert)


def _init_checkpoint(output: StoragePath) -> str:
    """Return the checkpoint folder of ``output``, creating it only if there are no results yet.

    A new checkpoint restarts batch ids at 0, so existing tables would mistake new micro-batches for replays.
    """
    checkpoint = output / "checkpoint"
    if not checkpoint.exists():
        if set(output.names()) - {"landing"}:
            raise OutputError(
                f"output {output} is not empty but has no checkpoint; choose a new folder"
            )
        checkpoint.make_folder()
    return str(checkpoint)


def _compute_range_boundaries(
    df: DataFrame, col_name: str, num_ranges: int
) -> list[str]:
    """Return boundaries that split a column into at most ``num_ranges`` ranges of roughly equal size.

    The values are returned as strings to avoid time zone conversion.
    """
    if num_ranges <= 1:
        return []
    quantiles = percentile_approx(
        col_name, [index / num_ranges for index in range(1, num_ranges)], accuracy=100
    )
    return list(dict.fromkeys(df.agg(quantiles.cast("array<string>")).first()[0] or []))


def _split_by_range(
    df: DataFrame, col_name: str, boundaries: list[str]
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of the non-null column ``col_name``.

    Each boundary is an inclusive upper bound, and a final range holds the remaining rows.
    """
    above_bounds = (
        col(col_name) > lit(bound).cast(df.schema[col_name].dataType)
        for bound in boundaries
    )
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise([lit(True), *above_bounds, lit(False)])
    ]
