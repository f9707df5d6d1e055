"""Spark session setup for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallymark.runtime.settings import (
    SHUFFLE_PARTITIONS,
    set_defaults,
    get_shuffle_partitions,
)

_STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression takes longer than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A merge generates more classes than the default codegen cache holds, and the next batch needs the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# By default, every sort and aggregation in every task starts by zeroing a memory page of up to 64 MB.
_SINGLE_MACHINE_STARTUP_SETTINGS = {"spark.buffer.pageSize": "4m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session, or return the active one.

    Without ``master``, the cluster and its sizing come from ``spark-submit`` and ``spark-defaults.conf``.
    In local mode, partitioning is tuned to the number of cores unless explicitly configured.
    """
    builder = SparkSession.builder.appName("tallymark").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_SINGLE_MACHINE_STARTUP_SETTINGS if _is_local(master) else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if is_single_machine(spark):
        num_cores = spark.sparkContext.defaultParallelism
        set_defaults(
            spark,
            {
                SHUFFLE_PARTITIONS: str(num_cores),
                "spark.sql.files.openCostInBytes": "1m",
            },
        )
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access this machine's disk."""
    return _is_local(spark.sparkContext.master)


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for buckets and streaming state, where Spark cannot coalesce small partitions.

    This is the shuffle partition count, or the number of cores if that is unset in local mode.
    """
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return get_shuffle_partitions(spark)


def _is_local(master: str) -> bool:
    return master.startswith("local")
