"""Frequent group (heavy hitter) detection in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from tallymark.errors import ConfigError
from tallymark.functions.columns import columns
from tallymark.operators.relational import COUNT, count_by

_MIN_SHARE = 0.0002

# Cap the partition count because a single task merges all per-partition summaries.
_MAX_SUMMARIES = 4_096


def find_frequent_groups(
    df: DataFrame, keys: Sequence[str], support: float, count_as: str
) -> DataFrame:
    """Return the groups whose fraction of all rows exceeds ``support``, with their counts.

    The first pass uses a fixed number of counters (Karp, Shenker and Papadimitriou, 2003) and has no false
    negatives, regardless of input order. The second pass counts only those candidates to remove false positives.
    """
    if not _MIN_SHARE <= support <= 1:
        raise ConfigError(
            f"the share must lie between {_MIN_SHARE} and 1, not {support}"
        )
    key_hash = xxhash64(*columns(keys))
    candidates = (
        df.select(key_hash.alias("hash"))
        .coalesce(_MAX_SUMMARIES)
        .freqItems(["hash"], support / 2)
        .first()[0]
    )
    # Non-candidate rows go into a single null group, so the counts still sum to the total row count.
    counts_df = count_by(
        df.select(
            when(key_hash.isin(candidates), struct(*columns(keys))).alias("group")
        ),
        ["group"],
    )
    totals_df = counts_df.withColumn("total", F.sum(COUNT).over(Window.partitionBy()))
    frequent_df = totals_df.filter(
        col("group").isNotNull() & (col(COUNT) > support * col("total"))
    )
    return frequent_df.select("group.*", col(COUNT).alias(count_as))
