"""Parquet folders bucketed by one column, so that joins on that column avoid a shuffle.

Spark tracks bucketing only in its catalog, so a folder is temporarily registered as an external table while it is
written or opened. Dropping that table cleans up the catalog and leaves the files untouched.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymark.runtime.files import StoragePath
from tallymark.runtime.scratch import create_scratch_folder
from tallymark.runtime.session import get_fixed_partition_count
from tallymark.runtime.settings import unless_configured

# A task can sort this many rows without spilling.
ROWS_PER_BUCKET = 1_000_000

# By default, Spark skips the bucketed scan unless a join needs it, so a rewrite would split buckets across tasks.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


def compute_bucket_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the bucket count for a row count, capped at Spark's limit. It grows by doubling, so it rarely changes."""
    buckets = get_fixed_partition_count(spark)
    while buckets * ROWS_PER_BUCKET < rows:
        buckets *= 2
    return min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def write_bucketed(
    rows: DataFrame, path: str, key: str, buckets: int, sort_by: Sequence[str]
) -> None:
    """Write ``rows`` bucketed by ``key`` without a shuffle, sorted by ``sort_by`` to enable data skipping.

    Each task writes one file per bucket it has rows for, so ``rows`` should already be partitioned by bucket.
    """
    writer = rows.write.bucketBy(buckets, key).sortBy(*sort_by)
    with _temp_table_name(rows.sparkSession) as name, unless_configured(
        rows.sparkSession, _BUCKETED_SCAN_SETTINGS
    ):
        writer.saveAsTable(
            name,
            format="parquet",
            mode="overwrite",
            path=_resolve_absolute_path(rows.sparkSession, path),
        )


def materialize_bucketed(
    rows: DataFrame, key: str, options: Mapping[str, str]
) -> DataFrame:
    """Write ``rows`` to scratch space without a shuffle and read them back bucketed by ``key``.

    Each task writes one file per bucket it has rows for, so each partition should contain few distinct keys.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    buckets = compute_bucket_count(rows.sparkSession)
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    with _temp_table_name(spark) as name:
        rows.write.bucketBy(buckets, key).options(**options).saveAsTable(
            name, format="parquet", path=path
        )
    return read_bucketed(spark, path, rows.schema.toNullable(), key, buckets)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed`` with the same ``key`` and number of ``buckets``."""
    table_ddl = (
        f"({schema.toDDL()}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} {table_ddl} LOCATION :path",
            {"path": _resolve_absolute_path(spark, path)},
        )
        return spark.table(name)


def _resolve_absolute_path(spark: SparkSession, path: str) -> str:
    """Make ``path`` absolute, since the catalog resolves relative paths against the warehouse directory."""
    return str(StoragePath(spark, path))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallymark_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
