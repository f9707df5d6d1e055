"""Running totals, minimums and maximums per key, including keys too large for a single task.

A non-hot key uses a single window partition. A hot key is range-partitioned and each range is windowed separately;
the results are then combined with the partial aggregates of the preceding or following ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    spark_partition_id,
)

from tallymark.functions.columns import column, columns
from tallymark.operators.joins import join_null_safe
from tallymark.operators.skew import route_by_skew
from tallymark.runtime.scratch import materialize
from tallymark.runtime.settings import get_shuffle_partitions


class WindowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` that ignores nulls, with a ``combine`` function to merge partial results."""

    value: Column
    over: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, keys: Sequence[str], order_by: Sequence[Column]) -> Column:
        """Return the aggregate as a standard window expression."""
        # Reverse the sort so following rows become preceding rows, which Spark handles in one pass, not one per row.
        sort_cols = (
            [key.desc() for key in order_by]
            if self.over is WindowFrame.AFTER
            else order_by
        )
        frame_end = Window.currentRow if self.over is WindowFrame.SO_FAR else -1
        window = (
            Window.partitionBy(columns(keys))
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return self.aggregate(self.value).over(window)

    def of_other_ranges(self, partial_agg: Column) -> "Running":
        """Return the same aggregate over per-range partial results, excluding the current range."""
        return Running(
            partial_agg,
            WindowFrame.BEFORE if self.over is WindowFrame.SO_FAR else self.over,
            self.aggregate,
            self.combine,
        )


def running_total(value: Column, frame: WindowFrame = WindowFrame.SO_FAR) -> Running:
    """Define a running sum of ``value``. Summing a literal 1 produces row numbers."""
    return Running(
        value, frame, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column, frame: WindowFrame = WindowFrame.SO_FAR) -> Running:
    """Define a running minimum of ``value``, ignoring nulls."""
    return Running(value, frame, F.min, least)


def running_max(value: Column, frame: WindowFrame = WindowFrame.SO_FAR) -> Running:
    """Define a running maximum, ignoring nulls. For a struct starting with the sort columns, this is the latest one."""
    return Running(value, frame, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the named running ``aggregates`` per key, sorted by ``order_by`` ascending with nulls first.

    Tied rows cannot be split across partitions, so ``order_by`` should end with a tiebreaker column.
    ``sample_from`` is sampled for hot keys instead of ``df``; use it when ``df`` is expensive to compute.
    """
    sort_cols = columns(order_by)

    def aggregate_by_window(non_hot_df: DataFrame) -> DataFrame:
        return non_hot_df.withColumns(
            {name: agg.within(keys, sort_cols) for name, agg in aggregates.items()}
        )

    return route_by_skew(
        df,
        keys,
        aggregate_by_window,
        lambda hot_df: with_running_aggregates_by_range(
            hot_df, keys, order_by, aggregates
        ),
        sample_from,
    )


def with_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Range-partitioned variant of ``with_running_aggregates`` for data with few keys, any of which may be hot."""
    sort_cols = columns(order_by)
    partitioned_df = materialize(
        df.repartitionByRange(*columns(keys), *sort_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    partial_aggs_df = partitioned_df.groupBy(columns(range_keys)).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover_cols = {
        f"_carried_{name}": agg.of_other_ranges(column(name)).within(
            keys, [col("_range")]
        )
        for name, agg in aggregates.items()
    }
    output_cols = {
        name: agg.combine(agg.within(range_keys, sort_cols), column(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: ranges are contiguous, so the row count is at most the number of hot keys plus ranges.
    carryover_df = broadcast(
        partial_aggs_df.withColumns(carryover_cols).drop(*aggregates)
    )
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    return (
        join_null_safe(repartitioned_df, carryover_df, range_keys)
        .withColumns(output_cols)
        .drop("_range", *carryover_cols)
    )
