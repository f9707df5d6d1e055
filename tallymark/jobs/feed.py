"""Jobs that merge daily batches of the detection feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, when

from tallymark.operators.lookup import Master
from tallymark.operators.relational import sum_by
from tallymark.plans.network import EARLIEST_DETECTION, load_location_master
from tallymark.plans.spec import DEFAULT_LIMIT
from tallymark.plans.stored import (
    INITIAL_LABEL,
    INSERTED,
    LABEL,
    OUTCOMES,
    LiveReport,
    StoredOds,
    parse_batch_number,
)
from tallymark.runtime.scratch import materialize
from tallymark.sources.parquet import write_parquet
from tallymark.sources.tables import (
    BATCH_NO,
    DELIVERY_ID,
    DETECTION_FEED,
    DETECTION_ID,
    DETECTIONS,
    resolve_output_folder,
)

_DELIVERED_ROWS = "delivered_rows"


def ods_feed_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the ODS table if needed, merge all unprocessed feed batches, and return the updated table."""
    return _merge_feed(
        spark, data_dir, resolve_output_folder(spark, data_dir, output)
    ).read()


def feed_batch_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return control totals per batch: inserted, replaced and rejected row counts, and the resulting table size.

    The three counts are recorded by the merge itself. Batches missing from the table in ``output`` are merged first.
    ``unaccounted_rows`` counts any additional rows now in the feed, such as those added to a batch after its merge.
    """
    ods = _merge_feed(spark, data_dir, resolve_output_folder(spark, data_dir, output))
    journal_df = ods.journal().withColumn(BATCH_NO, parse_batch_number(col(LABEL)))
    loads_df = journal_df.filter(
        col(BATCH_NO).isNotNull() | (col(LABEL) == INITIAL_LABEL)
    ).select(BATCH_NO, *OUTCOMES)
    delivered_df = DETECTION_FEED.read(spark, data_dir).select(
        BATCH_NO, lit(1).alias(_DELIVERED_ROWS)
    )
    counts_df = delivered_df.unionByName(loads_df, allowMissingColumns=True).fillna(
        0, [_DELIVERED_ROWS, *OUTCOMES]
    )
    reconciliation_columns = {
        "table_rows": F.sum(INSERTED).over(Window.orderBy(asc_nulls_first(BATCH_NO))),
        "unaccounted_rows": col(_DELIVERED_ROWS) - sum(map(col, OUTCOMES)),
    }
    return (
        sum_by(counts_df, [BATCH_NO], [_DELIVERED_ROWS, *OUTCOMES])
        .withColumns(reconciliation_columns)
        .filter(col(_DELIVERED_ROWS) > 0)
    )


def report_counts_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Incrementally refresh the stored counts and the top-N report, and return the change log for each batch."""
    folder = resolve_output_folder(spark, data_dir, output)
    _merge_feed(spark, data_dir, folder)
    report = LiveReport(spark, folder, limit)
    report.refresh(log_changes=True)
    changes_df = (
        report.logged_changes()
        .withColumn(LABEL, parse_batch_number(col(LABEL)))
        .withColumnRenamed(LABEL, BATCH_NO)
    )
    return changes_df.filter(col(BATCH_NO).isNotNull())


def feed_duplicate_screening(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each delivery against the detection history, and export superseding or conflicting ones for review."""
    folder = resolve_output_folder(spark, data_dir, output)
    classified_df = materialize(
        classify_deliveries(
            DETECTION_FEED.read(spark, data_dir), DETECTIONS.read(spark, data_dir)
        )
    )
    review_df = classified_df.filter(col("status").isin("supersedes", "conflicting"))
    write_parquet(review_df, folder, partition_by=["status"])
    return classified_df.select(DELIVERY_ID, BATCH_NO, DETECTION_ID, "status")


def list_batch_numbers(feed_df: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ``feed_df`` in processing (ascending) order."""
    return sorted(
        batch_no for (batch_no,) in feed_df.select(BATCH_NO).distinct().collect()
    )


def classify_deliveries(
    deliveries_df: DataFrame, detections_df: DataFrame
) -> DataFrame:
    """Add a ``status`` column by comparing each delivery with ``detections_df``, but not with other deliveries.

    The status is ``new`` if the id is unknown, ``identical`` if the record is an exact duplicate, ``supersedes`` if it
    would replace the valid record for its id, and ``conflicting`` otherwise.
    """
    ids_df = deliveries_df.select(DETECTION_ID)
    flagged_df = Master(ids_df.distinct(), [DETECTION_ID], sized_by=ids_df).lookup(
        detections_df, matched_as="is_resent"
    )
    history_df = materialize(
        flagged_df.filter("is_resent").drop("is_resent").distinct()
    )
    record = EARLIEST_DETECTION.record(DETECTIONS.columns)
    valid_record = col("valid_record")
    valid_records_df = history_df.groupBy(DETECTION_ID).agg(
        EARLIEST_DETECTION.best(record).alias("valid_record")
    )

    joined_df = Master(history_df, DETECTIONS.columns).lookup(
        deliveries_df, matched_as="is_known"
    )
    joined_df = Master(valid_records_df, [DETECTION_ID]).lookup(
        joined_df, sample_from=deliveries_df
    )
    status = (
        when(valid_record.isNull(), "new")
        .when(col("is_known"), "identical")
        .when(EARLIEST_DETECTION.beats(record, valid_record), "supersedes")
        .otherwise("conflicting")
    )
    return joined_df.select(*deliveries_df.columns, status.alias("status"))


def _merge_feed(spark: SparkSession, data_dir: str, folder: str) -> StoredOds:
    """Merge unprocessed feed batches into the stored ODS table and return it."""
    feed_df = DETECTION_FEED.read(spark, data_dir)
    ods = StoredOds.started_from(spark, folder, data_dir)
    ods.merge(
        feed_df, list_batch_numbers(feed_df), load_location_master(spark, data_dir)
    )
    return ods
