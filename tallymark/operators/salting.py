"""Key salting to distribute the rows of a skewed key across multiple tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, pmod, xxhash64

from tallymark.errors import ConfigError
from tallymark.functions.columns import column, columns
from tallymark.operators.relational import COUNT, count_by
from tallymark.runtime.settings import get_shuffle_partitions

SALT = "salt"
DEFAULT_SALTS = 10


def compute_salt(hash_cols: Sequence[Column], num_salts: int) -> Column:
    """Hash ``hash_cols`` to a salt from 0 to ``num_salts - 1`` that is deterministic across task retries."""
    if num_salts < 1:
        raise ConfigError(f"the number of salts must be at least 1, not {num_salts}")
    return pmod(xxhash64(*hash_cols), lit(num_salts))


def repartition_by_salt(
    df: DataFrame,
    skewed_col: str,
    hash_cols: Sequence[Column],
    num_salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Add a ``salt`` column and repartition by ``skewed_col`` and the salt.

    ``hash_cols`` should be unique per row. The partition count is explicit to prevent Spark from coalescing
    the partitions.
    """
    num_partitions = max(get_shuffle_partitions(df.sparkSession), num_salts)
    return df.withColumn(SALT, compute_salt(hash_cols, num_salts)).repartition(
        num_partitions, column(skewed_col), SALT
    )


def salted_count_by(
    df: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    num_salts: int = DEFAULT_SALTS,
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows in two stages: by key and salt, then by key. The result is independent of ``num_salts``.

    ``distinct`` maps additional output columns to the source columns whose distinct non-null values they count.
    """
    distinct = distinct or {}
    salted_df = df.withColumn("_salt", compute_salt(columns(hash_cols), num_salts))
    partial_counts_df = count_by(
        salted_df, list(dict.fromkeys([*keys, *distinct.values(), "_salt"]))
    )
    distinct_counts = (
        count_distinct(column(source)).alias(name) for name, source in distinct.items()
    )
    return partial_counts_df.groupBy(columns(keys)).agg(
        F.sum(COUNT).alias(COUNT), *distinct_counts
    )
