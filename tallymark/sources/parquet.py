"""Helpers for reading and writing Parquet."""

from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymark.errors import InputError, OutputError
from tallymark.functions.columns import columns
from tallymark.operators.salting import DEFAULT_SALTS, repartition_by_salt
from tallymark.runtime.files import StoragePath

_READ_FAILURES = {
    "PATH_NOT_FOUND": "does not exist",
    "UNABLE_TO_INFER_SCHEMA": "holds no Parquet data",
}
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def read_parquet(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or folder with its stored types, selecting ``required_columns`` in order if given."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in _READ_FAILURES:
            raise
        raise InputError(
            f"input {path} {_READ_FAILURES[error.getCondition()]}"
        ) from error
    except Py4JJavaError as error:
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise
        raise InputError(f"input {path} cannot be read as Parquet") from error
    require_columns(df.columns, required_columns, f"input {path}")
    return df.select(columns(required_columns)) if required_columns else df


def read_parquet_salted(
    spark: SparkSession, path: str, skewed_key: str, salt_count: int = DEFAULT_SALTS
) -> DataFrame:
    """Read Parquet, add a ``salt`` column and repartition by ``skewed_key`` and the salt.

    The salt is derived from the file path and row index. Unlike a hash of the values, it separates identical rows;
    unlike a random number, it is deterministic across task retries.
    """
    df = read_parquet(spark, path)
    require_columns(df.columns, [skewed_key], f"input {path}")
    return repartition_by_salt(
        df,
        skewed_key,
        [col("_metadata.file_path"), col("_metadata.row_index")],
        salt_count,
    )


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output with a known ``schema``, or return an empty DataFrame if nothing has been written yet."""
    if not StoragePath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(columns(schema.names))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty at planning time."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def require_columns(
    actual_columns: Sequence[str], required_columns: Iterable[str], description: str
) -> None:
    """Raise ``InputError`` listing any ``required_columns`` missing from ``actual_columns``."""
    missing = [
        name for name in dict.fromkeys(required_columns) if name not in actual_columns
    ]
    if missing:
        raise InputError(
            f"{description} has no column {', '.join(missing)}; it has {', '.join(actual_columns)}"
        )


def find_schema_mismatches(df: DataFrame, expected_schema: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    return [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous output, and read it back."""
    _require_replaceable(StoragePath(df.sparkSession, path))
    return _write(df, path, partition_by, "static")


def write_single_file(df: DataFrame, path: str) -> DataFrame:
    """Like ``write_parquet``, but write exactly one file. Intended for reports, whose size is bounded by design."""
    return write_parquet(df.coalesce(1), path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the whole stored table."""
    _require_replaceable(StoragePath(df.sparkSession, path))
    return _write(df, path, partition_by, "dynamic")


def require_disjoint_paths(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str]
) -> None:
    """Raise ``OutputError`` if an output path overlaps an input or another output."""
    paths = [StoragePath(spark, path) for path in (*outputs, *inputs)]
    for index, output in enumerate(paths[: len(outputs)]):
        for other in paths[index + 1 :]:
            if output.holds(other) or other.holds(output):
                raise OutputError(f"output {output} overlaps {other}")


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    return read_output(df.sparkSession, path, df.schema)


def _require_replaceable(target: StoragePath) -> None:
    """Refuse to overwrite anything but previous Spark output, to guard against data loss from a mistyped path."""
    if not target.exists():
        return
    if target.is_file():
        raise OutputError(
            f"output {target} is a file, not the folder of an earlier output"
        )
    for name in target.names():
        is_partition = "=" in name and not (target / name).is_file()
        if not is_partition and not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise OutputError(
                f"output {target} holds {name}, which is not part of an earlier output"
            )
