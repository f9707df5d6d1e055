"""Ranking and top-N operators. Ranks start at 1 and have no ties, like ``row_number``.

End every sort order with unique tiebreaker columns to get deterministic ranks and balanced partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from tallymark.functions.columns import column, columns
from tallymark.operators.lookup import Master
from tallymark.runtime.scratch import materialize

RANK = "rank"

# Largest top-N limit handled without a full sort. Spark applies the limit within each task before the shuffle;
# for per-group limits, it does so only up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
_MAX_TOP_N_LIMIT = 1_000

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def rank_rows(
    df: DataFrame, order_by: Sequence[Column], rank_col: str = RANK
) -> DataFrame:
    """Add a global bigint rank by ``order_by`` without moving all rows to a single partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Spark determines the range
    boundaries by sampling, so the partitions are materialized first to keep them stable. Only the per-partition
    row counts are collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_row": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    # Pass the offsets as one string literal to avoid a separate call to Spark for each partition.
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        col("_range")
    ]
    return partitioned_df.withColumn(rank_col, offset + col("_row")).drop(
        "_range", "_row"
    )


def rank_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], rank_col: str = RANK
) -> DataFrame:
    """Add a bigint rank within each key, supporting groups of any size."""
    ranked_df = rank_rows(df, [*columns(keys), *order_by], rank_col)
    offsets = Master(
        ranked_df.groupBy(columns(keys)).agg(
            F.min(column(rank_col)).alias("_group_start")
        ),
        keys,
    )
    return (
        offsets.lookup(ranked_df)
        .withColumn(rank_col, column(rank_col) - col("_group_start") + 1)
        .drop("_group_start")
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str = RANK
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` with an int rank. The result is empty if ``limit <= 0``."""
    if limit > _MAX_TOP_N_LIMIT:
        return _filter_by_rank(
            rank_rows(df, order_by, rank_col), rank_col, limit
        ).orderBy(column(rank_col))
    return (
        df.orderBy(*order_by)
        .limit(max(limit, 0))
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = RANK,
) -> DataFrame:
    """Return the first ``limit`` rows for each key with an int rank.

    Hot keys do not cause skew because each task keeps only its first ``limit`` rows per key before the shuffle.
    """
    if limit > _MAX_TOP_N_LIMIT:
        return _filter_by_rank(
            rank_rows_per_group(df, keys, order_by, rank_col), rank_col, limit
        )
    row_number = F.row_number().over(
        Window.partitionBy(columns(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(column(rank_col) <= limit)


def _filter_by_rank(ranked_df: DataFrame, rank_col: str, limit: int) -> DataFrame:
    return ranked_df.filter(column(rank_col) <= limit).withColumn(
        rank_col, column(rank_col).cast("int")
    )
