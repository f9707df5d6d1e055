"""Cleaning rules shared by all camera network jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymark.functions.times import to_calendar_date
from tallymark.operators.duplicates import KeepRule, keep_valid
from tallymark.operators.lookup import Master
from tallymark.operators.relational import count_by
from tallymark.plans.clean import CleanTable, clean_master
from tallymark.plans.spec import CleanSpec, InputSpec
from tallymark.sources.tables import (
    CAMERA_ID,
    CAMERA_MODEL,
    CAMERAS,
    DETECTED_AT,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATION_ID,
    LOCATIONS,
    UPDATE_ID,
    UPDATED_AT,
)

EARLIEST_DETECTION = KeepRule(
    (DETECTION_ID,), "first", (DETECTED_AT, LOCATION_ID, CAMERA_ID, ITEM)
)
LAST_DETECTION = KeepRule((DETECTION_ID,), "last")
LAST_LOCATION = KeepRule((LOCATION_ID,), "last")
LATEST_REGISTRATION = KeepRule(
    (CAMERA_ID,), "last", ("registered_at", LOCATION_ID, CAMERA_MODEL)
)
LATEST_UPDATE = KeepRule((LOCATION_ID,), "last", (UPDATED_AT, UPDATE_ID))

# Grouping keys of the standard report.
LOCATION_ITEM_KEYS = (LOCATION, ITEM)

# Natural key of a real-world event, regardless of the detection id it was sent with.
SIGHTING_KEYS = (CAMERA_ID, ITEM, DETECTED_AT)


def build_detections_input_spec(path: str) -> InputSpec:
    """Build the input spec for a detections file, keeping the earliest record per detection id."""
    return InputSpec(path, EARLIEST_DETECTION, DETECTIONS.columns)


def build_enriched_detections_spec(
    locations_path: str, detections_path: str
) -> CleanSpec:
    """Build the spec for deduplicated detections enriched with their location name."""
    return CleanSpec(
        build_detections_input_spec(detections_path),
        InputSpec(locations_path, LAST_LOCATION, LOCATIONS.columns),
    )


def build_enriched_detections_spec_from_dir(data_dir: str) -> CleanSpec:
    """Call ``build_enriched_detections_spec`` with the input paths under ``data_dir``."""
    return build_enriched_detections_spec(
        LOCATIONS.path(data_dir), DETECTIONS.path(data_dir)
    )


def clean_table(spark: SparkSession, data_dir: str) -> CleanTable:
    """Build the clean table from the inputs in ``data_dir``."""
    return CleanTable.read(spark, build_enriched_detections_spec_from_dir(data_dir))


def valid_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the detections, keeping the earliest record per detection id."""
    return keep_valid(DETECTIONS.read(spark, data_dir), EARLIEST_DETECTION)


def read_valid_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations, keeping the last record per location id."""
    return load_location_master(spark, data_dir).rows


def load_location_master(spark: SparkSession, data_dir: str) -> Master:
    """Load the lookup table that maps each location id to its name."""
    return clean_master(LOCATIONS.read(spark, data_dir), LAST_LOCATION)


def load_camera_master(spark: SparkSession, data_dir: str) -> Master:
    """Load the lookup table that maps each camera id to its latest registration."""
    return clean_master(CAMERAS.read(spark, data_dir), LATEST_REGISTRATION)


def count_daily_by_location(detections: DataFrame) -> DataFrame:
    """Return the ``count`` of ``detections`` per location id and ``day``, excluding those without a timestamp."""
    dated_df = detections.withColumn("day", to_calendar_date(col(DETECTED_AT))).filter(
        col("day").isNotNull()
    )
    return count_by(dated_df, [LOCATION_ID, "day"])
