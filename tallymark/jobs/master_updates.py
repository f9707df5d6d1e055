"""Jobs that apply location name updates and track their history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallymark.operators.duplicates import KeepRule, keep_valid
from tallymark.operators.joins import join_null_safe
from tallymark.operators.lookup import NOT_FOUND
from tallymark.operators.relational import count_by
from tallymark.operators.temporal import (
    VALID_FROM,
    lookup_as_of,
    build_validity_periods,
)
from tallymark.plans.clean import clean_master
from tallymark.plans.network import (
    EARLIEST_DETECTION,
    LATEST_UPDATE,
    LOCATION_ITEM_KEYS,
    read_valid_locations,
)
from tallymark.plans.stored import StoredLocations, StoredOds
from tallymark.runtime.files import compute_files_digest
from tallymark.sources.parquet import write_parquet
from tallymark.sources.tables import (
    DETECTED_AT,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATION_ID,
    LOCATION_UPDATES,
    LOCATIONS,
    UPDATE_ID,
    UPDATED_AT,
    resolve_output_folder,
)

# For each location and timestamp, keep the highest update id. Master rows have none, so keep the greatest name.
_LATEST_UPDATE_RULE = KeepRule((LOCATION_ID, VALID_FROM), "last", (UPDATE_ID, LOCATION))


def location_master_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the updates into the stored master, and return it with a ``change_type`` relative to the initial load."""
    master = StoredLocations(spark, resolve_output_folder(spark, data_dir, output))
    initial_df = master.load(read_valid_locations(spark, data_dir))
    master.merge(
        _fingerprint_update_files(spark, data_dir),
        LOCATION_UPDATES.read(spark, data_dir),
    )

    before_df = initial_df.select(LOCATION_ID, struct(LOCATION).alias("before"))
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before")[LOCATION].eqNullSafe(col(LOCATION)), "unchanged")
        .otherwise("updated")
    )
    joined_df = join_null_safe(master.table.read(), before_df, [LOCATION_ID], "left")
    return joined_df.select(
        LOCATION_ID, LOCATION, UPDATED_AT, change_type.alias("change_type")
    )


def ods_master_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest location names to the stored ODS table, then write and return the change log."""
    ods = StoredOds.started_from(
        spark, resolve_output_folder(spark, data_dir, output), data_dir
    )
    # Merged batches use the names in the master file, so the same updates must be reapplied after new loads.
    label = f"{_fingerprint_update_files(spark, data_dir)}-after-{ods.last_load()}"
    return ods.rename(
        label, clean_master(_read_timestamped_updates(spark, data_dir), LATEST_UPDATE)
    )


def location_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each location's name history with validity periods (SCD Type 2)."""
    records_df = _read_name_records(spark, data_dir)
    periods_df = build_validity_periods(
        _deduplicate_name_records(records_df),
        [LOCATION_ID],
        LOCATION,
        sample_from=records_df,
    )
    history_df = periods_df.select(
        LOCATION_ID, "version_no", LOCATION, VALID_FROM, "valid_to", "is_current"
    )
    return write_parquet(history_df, resolve_output_folder(spark, data_dir, output))


def counts_by_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid detections by item and location name as of detection time, so renames do not alter past counts."""
    detections_df = DETECTIONS.read(spark, data_dir)
    valid_df = keep_valid(detections_df, EARLIEST_DETECTION).select(
        LOCATION_ID, DETECTION_ID, ITEM, DETECTED_AT
    )
    versions_df = _deduplicate_name_records(_read_name_records(spark, data_dir))
    enriched_df = lookup_as_of(
        valid_df,
        versions_df,
        [LOCATION_ID],
        DETECTED_AT,
        LOCATION,
        NOT_FOUND,
        sample_from=detections_df,
    )
    return count_by(enriched_df, LOCATION_ITEM_KEYS)


def _fingerprint_update_files(spark: SparkSession, data_dir: str) -> str:
    """Return a deterministic load label that changes whenever the update files change."""
    return f"updates-{compute_files_digest(spark, [LOCATION_UPDATES.path(data_dir)])}"


def _read_timestamped_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return LOCATION_UPDATES.read(spark, data_dir).filter(col(UPDATED_AT).isNotNull())


def _read_name_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all location names with their effective timestamp, which is null for rows from the master file."""
    updates_df = _read_timestamped_updates(spark, data_dir).withColumnRenamed(
        UPDATED_AT, VALID_FROM
    )
    return updates_df.unionByName(
        LOCATIONS.read(spark, data_dir), allowMissingColumns=True
    )


def _deduplicate_name_records(records_df: DataFrame) -> DataFrame:
    return keep_valid(records_df, _LATEST_UPDATE_RULE).drop(UPDATE_ID)
