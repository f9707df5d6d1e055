"""Spark settings that control how operators distribute their work. None of them affects results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallymark.errors import ConfigError

HOT_KEY_ROWS = "spark.tallymark.heavyKeyRows"
MASTER_BROADCAST_LIMIT = "spark.tallymark.masterBroadcastLimit"
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHARED_FOLDER = "spark.checkpoint.dir"

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

# Spark's 10 MB default assumes estimates from compressed files. Master tables are measured, so a higher limit is safe.
_DEFAULT_MASTER_BROADCAST_BYTES = 256 << 20
_HEAP_PER_MASTER_BYTE = 8


def get_hot_key_threshold(spark: SparkSession) -> int | None:
    """Return the row count at which a key is split across tasks, or None to let the operators decide."""
    value = spark.conf.get(HOT_KEY_ROWS, None)
    if value is None:
        return None
    if not value.isdecimal() or int(value) < 1:
        raise ConfigError(
            f"{HOT_KEY_ROWS} must be a positive whole number, not {value!r}"
        )
    return int(value)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast master table. A negative value disables broadcasting.

    If neither setting is configured, defaults to the smaller of 256 MB and one eighth of the driver's JVM heap.
    """
    configured = spark.conf.get(MASTER_BROADCAST_LIMIT, None) or spark.conf.get(
        BROADCAST_LIMIT, None
    )
    if configured is None:
        return min(
            _DEFAULT_MASTER_BROADCAST_BYTES,
            spark._jvm.Runtime.getRuntime().maxMemory() // _HEAP_PER_MASTER_BYTE,
        )
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", configured.lower()).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that the user has not configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` as defaults for the duration of the ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
