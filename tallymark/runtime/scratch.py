"""Scratch space on the cluster's shared storage."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tallymark.errors import ConfigError
from tallymark.runtime.files import ManagedFolder
from tallymark.runtime.session import is_single_machine
from tallymark.runtime.settings import SHARED_FOLDER, unless_configured

# By default, shuffle files stay on executor disks until garbage collection happens to trigger their cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return str(_create_managed_folder(spark, purpose))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they are computed only once.

    This truncates the lineage. The result does not depend on any executor, so losing one only costs a reread.
    The ``partition_by`` columns move to the end of the schema, and filters on them benefit from partition pruning.
    Upstream shuffle files are cleaned up. ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    folder = _create_managed_folder(spark, "step")
    with unless_configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(
            f"{folder}/rows", compression=compression
        )
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. The DataFrame must not be read afterwards."""
    _materialized_folders.pop(materialized_df).remove()


def materialize_with_metric(
    rows: DataFrame, total: Column, compression: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the integer aggregate ``total`` computed on it (0 if null)."""
    materialized_df = materialize(rows, compression=compression)
    return materialized_df, materialized_df.agg(total).first()[0] or 0


def _create_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = ManagedFolder(spark, _get_shared_folder(spark), f"tallymark-{purpose}")
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_single_machine(spark):
        return f"file:{tempfile.gettempdir()}"
    raise ConfigError(f"set {SHARED_FOLDER} to a folder that every executor can reach")
