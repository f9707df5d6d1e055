"""Data skew handling for hot keys, which have too many rows for a single task.

Aggregations need no special handling because Spark partially aggregates before the shuffle. Windows and shuffle
joins send all rows of a key to one task, so operators that use them first detect hot keys in a small sample and
process those on a separate path that keeps their rows distributed. Both paths are exact, so sampling affects
only how the work is distributed, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from tallymark.functions.columns import column, columns
from tallymark.operators.joins import join_null_safe
from tallymark.runtime.scratch import materialize
from tallymark.runtime.settings import get_hot_key_threshold, get_shuffle_partitions

# Limits how much data is collected and broadcast. Any key beyond this limit has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Keys with fewer rows than this never cause straggler tasks.
_MIN_SKEW_ROWS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100

# Below this size, taking a 1% sample is cheaper than counting the rows to choose a smaller fraction.
_WORTH_COUNTING_BYTES = 8 << 30

DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hot keys. A hash collision is harmless: the colliding key is just treated as hot."""

    hashes: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key: Sequence[Column]) -> Column:
        """Return a non-null condition that is true if ``key`` is hot. Its types must match the sampled key's."""
        return xxhash64(*key).isin(*self.hashes)


def has_small_limit(rows: DataFrame) -> bool:
    """Return whether a limit in the query plan guarantees too few rows for any key to be hot."""
    max_rows = rows._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() < (
        get_hot_key_threshold(rows.sparkSession) or _MIN_SKEW_ROWS
    )


def find_hot_keys(rows: DataFrame, key: Sequence[Column]) -> HotKeys:
    """The keys that appear to fill half a shuffle partition, or to hold ``spark.tallymark.heavyKeyRows`` rows if set.

    Only the key columns are read. The sample of a large table has about 200 rows per partition, whatever its size.
    """
    configured_threshold = get_hot_key_threshold(rows.sparkSession)
    min_rows = configured_threshold or _MIN_SKEW_ROWS
    if (
        not configured_threshold
        and rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _WORTH_COUNTING_BYTES
    ):
        min_rows = max(
            min_rows, rows.count() // get_shuffle_partitions(rows.sparkSession) // 2
        )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample_df = rows.select(xxhash64(*key).alias("hash")).sample(fraction, seed=0)
    # The rollup adds a grand total row with a null hash, which gives the sample size.
    candidates_df = (
        sample_df.rollup("hash").count().filter(col("count") >= min_rows * fraction)
    )
    top_candidates = (
        candidates_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).toArrow().to_pydict()
    )
    counts = dict(zip(top_candidates["hash"], top_candidates["count"]))
    half_partition_rows = (
        counts.pop(None, 0) / get_shuffle_partitions(rows.sparkSession) / 2
    )
    return HotKeys(
        tuple(
            key_hash
            for key_hash, count in counts.items()
            if configured_threshold or count >= half_partition_rows
        )
    )


def route_by_skew(
    rows: DataFrame,
    keys: Sequence[str],
    light: DataFrameTransform,
    heavy: DataFrameTransform,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``heavy`` to rows with hot keys and ``light`` to all other rows, then union the results.

    If ``rows`` is expensive to compute, pass as ``sample_from`` a cheaper DataFrame in which the same keys are at
    least as frequent, typically the raw input. ``rows`` is then materialized once, partitioned for the two paths.
    """
    hot_keys = find_hot_keys(
        rows if sample_from is None else sample_from, columns(keys)
    )
    if not hot_keys:
        return light(rows)
    flagged_df = rows.withColumn("_is_heavy", hot_keys.include(columns(keys)))
    if sample_from is not None and sample_from is not rows:
        flagged_df = materialize(flagged_df, partition_by=["_is_heavy"])
    non_hot_df, hot_df = (
        flagged_df.filter(predicate).drop("_is_heavy")
        for predicate in ("NOT _is_heavy", "_is_heavy")
    )
    return light(non_hot_df).unionByName(heavy(hot_df))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute the named ``aggregates`` per key and add them to every row."""

    def aggregate_by_window(light: DataFrame) -> DataFrame:
        window = Window.partitionBy(columns(keys))
        return light.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    return route_by_skew(
        rows,
        keys,
        aggregate_by_window,
        lambda heavy: broadcast_join_aggregates(heavy, keys, aggregates),
        sample_from,
    )


def broadcast_join_aggregates(
    heavy: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Hot-key variant of ``with_group_aggregates`` that broadcasts one row per key to avoid shuffling the input."""
    aggregated_df = heavy.groupBy(columns(keys)).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_null_safe(heavy, broadcast(aggregated_df), keys)


def repeat_rows(rows: DataFrame, count_col: str, copy_number_as: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1. Counts must be positive.

    Large counts are first split into chunks, which are then exploded in parallel by separate tasks.
    """
    spark = rows.sparkSession
    num_copies = column(count_col)
    chunk_start = col("_run_start")
    chunk_size = get_hot_key_threshold(spark) or _MIN_SKEW_ROWS
    single_chunk_df = rows.filter(num_copies <= chunk_size).withColumn(
        "_run_start", lit(1)
    )
    multi_chunk_df = (
        rows.filter(num_copies > chunk_size)
        .withColumn(
            "_run_start", explode(sequence(lit(1), num_copies, lit(chunk_size)))
        )
        .repartition(get_shuffle_partitions(spark), chunk_start, *columns(rows.columns))
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + (chunk_size - 1), num_copies)
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn(copy_number_as, explode(copy_numbers))
        .drop("_run_start")
    )
