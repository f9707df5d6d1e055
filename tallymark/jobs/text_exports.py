"""Jobs that process the comma-delimited text exports of detections."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.ordering import concat_as_text
from tallymark.operators.relational import count_by
from tallymark.plans.clean import clean_master
from tallymark.plans.network import LAST_LOCATION
from tallymark.sources.tables import (
    DETECTION_LINES,
    LOCATION,
    LOCATION_ID,
    LOCATIONS,
    resolve_output_folder,
)
from tallymark.sources.text_lines import TextLines, parse_schema

# Schema of an export line. The timestamp is in epoch milliseconds.
EXPORT_SCHEMA = (
    "geographical_location_oid bigint, video_camera_oid bigint, detection_oid bigint, item_name string, "
    "timestamp_detected bigint, frame_no int, confidence double, verified boolean"
)


def text_lines_typed_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str = EXPORT_SCHEMA,
    has_header: bool = True,
) -> DataFrame:
    """Parse the export lines into the ``typed`` table, and write malformed lines to ``quarantine``."""
    folder = resolve_output_folder(spark, data_dir, output)
    lines = _read_export_lines(spark, data_dir, schema, has_header)
    return lines.load(f"{folder}/typed", f"{folder}/quarantine", keep=["line_id"]).typed


def cast_default_audit(
    spark: SparkSession,
    data_dir: str,
    schema: str = EXPORT_SCHEMA,
    has_header: bool = True,
) -> DataFrame:
    """Count the values that the typed load would silently replace with a default, per export file and field."""
    return _read_export_lines(spark, data_dir, schema, has_header).default_counts()


def text_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export lines per raw location key, and look up the location name by exact string match on its id."""
    lines = _read_export_lines(spark, data_dir, EXPORT_SCHEMA, has_header=True)
    keys_df = lines.well_formed().select(
        lines.text_of(LOCATION_ID).alias("location_key")
    )
    master = clean_master(
        LOCATIONS.read(spark, data_dir).withColumn(
            LOCATION_ID, concat_as_text(LOCATION_ID)
        ),
        LAST_LOCATION,
    )
    enriched_df = master.lookup(
        count_by(keys_df, ["location_key"], "line_count"),
        ["location_key"],
        sample_from=keys_df,
    )
    return enriched_df.select("location_key", LOCATION, "line_count")


def _read_export_lines(
    spark: SparkSession, data_dir: str, schema: str, has_header: bool
) -> TextLines:
    return TextLines(
        DETECTION_LINES.read(spark, data_dir), parse_schema(schema), has_header
    )
