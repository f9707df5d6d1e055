"""Null-safe joins and a size check for broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallymark.functions.columns import column
from tallymark.runtime.settings import get_broadcast_limit

_FIXED_WIDTH_TYPES = (
    BooleanType,
    NumericType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of the aggregated ``df`` with no match in ``keys_df``, which must not contain duplicates.

    Avoids an anti join because Spark may push it below the aggregation, where a hot key would cause skew.
    """
    joined_df = join_null_safe(
        df, keys_df.withColumn("_present", lit(True)), keys_df.columns, "left"
    )
    return joined_df.filter(col("_present").isNull()).drop("_present")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast limit for master tables.

    Spark's own estimate is based on file sizes, which are unreliable for highly compressed or filtered data.
    """
    limit = get_broadcast_limit(df.sparkSession)
    if limit <= 0:
        return False
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += coalesce(
                octet_length(column(field.name).cast("string")), lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit
