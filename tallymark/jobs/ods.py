"""Jobs that build and query the clean table, or operational data store (ODS)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallymark.functions.ordering import ascending
from tallymark.operators.ranking import rank_rows
from tallymark.operators.relational import filter_equal, preview, select_columns
from tallymark.plans.network import (
    EARLIEST_DETECTION,
    load_camera_master,
    clean_table,
    valid_detections,
)
from tallymark.sources.parquet import require_columns, write_parquet
from tallymark.sources.tables import (
    CAMERA_ID,
    CAMERAS,
    DETECTED_AT,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATION_ID,
    resolve_output_folder,
)

# Maps each repairable column to the column that records the source of its value.
_SOURCE_COLUMNS = {
    LOCATION_ID: "location_source",
    CAMERA_ID: "camera_source",
    ITEM: "item_source",
}


def detection_ods_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all valid detections with their location names for downstream analysis."""
    return write_parquet(
        clean_table(spark, data_dir).rows(),
        resolve_output_folder(spark, data_dir, output),
    )


def item_drilldown(
    spark: SparkSession,
    data_dir: str,
    column: str = ITEM,
    value: str | None = "car",
    show: Sequence[str] = (LOCATION, DETECTED_AT, CAMERA_ID, DETECTION_ID),
) -> DataFrame:
    """Return clean rows where ``column`` equals ``value``. Deduplication runs first, so rejected rows never match."""
    table = clean_table(spark, data_dir)
    require_columns(table.columns, [column, *show], "the clean table")
    return select_columns(filter_equal(table.rows(), {column: value}), show)


def ods_preview(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Print the earliest clean rows with a header to spot-check a load, and return them."""
    table = clean_table(spark, data_dir)
    sort_order = ascending(DETECTED_AT, DETECTION_ID)
    earliest_df = table.valid.orderBy(*sort_order).limit(max(limit, 0))
    return preview(table.enrich(earliest_df), limit, sort_order)


def detection_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ranks to all valid detections in chronological order."""
    return rank_rows(
        valid_detections(spark, data_dir), ascending(DETECTED_AT, DETECTION_ID)
    )


def detection_camera_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw detection with all columns of its camera's latest registration."""
    return load_camera_master(spark, data_dir).lookup(
        DETECTIONS.read(spark, data_dir), take=CAMERAS.columns
    )


def detection_record_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid detections with missing values filled in, recording the source of each location, camera and item.

    A missing value is filled from ``duplicate`` records with the same non-null id if their non-null values all agree.
    A location that is still missing falls back to the camera's registered location in the camera ``master``.
    """
    detections_df = DETECTIONS.read(spark, data_dir)
    rule = EARLIEST_DETECTION
    has_id = col(DETECTION_ID).isNotNull()
    consensus_values = (
        when(has_id & (F.min(name) == F.max(name)), F.min(name)).alias(name)
        for name in _SOURCE_COLUMNS
    )
    per_id_df = detections_df.groupBy(DETECTION_ID).agg(
        rule.best(rule.record(DETECTIONS.columns)).alias("own"),
        struct(*consensus_values).alias("duplicate"),
    )
    candidates = {
        name: {source: col(source)[name] for source in ("own", "duplicate")}
        for name in _SOURCE_COLUMNS
    }
    enriched_df = load_camera_master(spark, data_dir).lookup(
        per_id_df.withColumn(CAMERA_ID, coalesce(*candidates[CAMERA_ID].values())),
        take={LOCATION_ID: "registered"},
        sample_from=detections_df,
    )
    candidates[LOCATION_ID]["master"] = when(
        col(CAMERA_ID).isNotNull(), col("registered")
    )

    repaired_columns = {DETECTED_AT: col("own")[DETECTED_AT]}
    for name, values_by_source in candidates.items():
        sources = (
            when(value.isNotNull(), source)
            for source, value in values_by_source.items()
        )
        repaired_columns |= {
            name: coalesce(*values_by_source.values()),
            _SOURCE_COLUMNS[name]: coalesce(*sources, lit("missing")),
        }
    repaired_df = enriched_df.withColumns(repaired_columns).select(
        *DETECTIONS.columns, *_SOURCE_COLUMNS.values()
    )
    return write_parquet(repaired_df, resolve_output_folder(spark, data_dir, output))
