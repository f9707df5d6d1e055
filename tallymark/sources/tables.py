"""Table definitions for the camera network. Each table is stored in a data folder as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallymark.runtime.files import StoragePath
from tallymark.runtime.scratch import create_scratch_folder
from tallymark.sources.parquet import read_parquet, require_disjoint_paths

LOCATION_ID = "geographical_location_oid"
LOCATION = "geographical_location"
CAMERA_ID = "video_camera_oid"
CAMERA_MODEL = "camera_model"
DETECTION_ID = "detection_oid"
ITEM = "item_name"
DETECTED_AT = "timestamp_detected"
DELIVERY_ID = "delivery_id"
BATCH_NO = "batch_no"
RECEIVED_AT = "received_at"
UPDATE_ID = "update_id"
UPDATED_AT = "updated_at"


@dataclass(frozen=True)
class Table:
    """A table's name and expected column types."""

    name: str
    types: dict[str, DataType]

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names in order."""
        return tuple(self.types)

    @property
    def schema(self) -> StructType:
        """The expected schema, with all columns nullable."""
        return build_schema(self.types)

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return get_table_path(data_dir, self.name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's expected columns from ``data_dir``."""
        return read_parquet(spark, self.path(data_dir), self.columns)


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns from a mapping of names to types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    """Return ``output``, which must not overlap the tables in ``data_dir``, or a scratch folder if it is None."""
    if output is None:
        return create_scratch_folder(spark, "output")
    table_paths = [
        f"{data_dir}/{name}"
        for name in StoragePath(spark, data_dir).names()
        if name.endswith(".parquet")
    ]
    require_disjoint_paths(spark, [output], table_paths)
    return output


DETECTIONS = Table(
    "detections",
    {
        LOCATION_ID: LongType(),
        CAMERA_ID: LongType(),
        DETECTION_ID: LongType(),
        ITEM: StringType(),
        DETECTED_AT: TimestampNTZType(),
    },
)
LOCATIONS = Table("locations", {LOCATION_ID: LongType(), LOCATION: StringType()})
CAMERAS = Table(
    "cameras",
    {
        CAMERA_ID: LongType(),
        "registered_at": TimestampNTZType(),
        LOCATION_ID: LongType(),
        CAMERA_MODEL: StringType(),
    },
)
DETECTION_FEED = Table(
    "detection_feed",
    {
        DELIVERY_ID: LongType(),
        BATCH_NO: IntegerType(),
        RECEIVED_AT: TimestampNTZType(),
        **DETECTIONS.types,
    },
)
LOCATION_UPDATES = Table(
    "location_updates",
    {UPDATE_ID: LongType(), **LOCATIONS.types, UPDATED_AT: TimestampNTZType()},
)
DETECTION_LINES = Table(
    "detection_lines",
    {
        "line_id": LongType(),
        "file_name": StringType(),
        "line_no": IntegerType(),
        "line_text": StringType(),
    },
)
