"""Deduplication: select one valid record per key and flag the rest as duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, rank, when

from tallymark.errors import ConfigError
from tallymark.functions.columns import column, columns
from tallymark.functions.ordering import (
    concat_as_text,
    ascending,
    descending,
    nulls_last_sort_key,
)
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.operators.relational import count_by
from tallymark.operators.skew import (
    broadcast_join_aggregates,
    repeat_rows,
    route_by_skew,
)

FLAG = "valid_flag"

# Flag values: the retained record, an exact duplicate of another row, and a duplicate key with different values.
VALID = "Y"
IDENTICAL = "X"
CONFLICTING = "N"


@dataclass(frozen=True)
class KeepRule:
    """Deduplication rule that selects the valid record among those with the same ``keys``.

    Records are sorted by ``order_by`` with all other columns as tiebreakers, so the result is independent of
    input order. ``keep`` selects the minimum (``first``) or maximum (``last``). With ``text_order``, the
    ``order_by`` columns (or all columns if it is empty) are compared as a comma-separated string.
    """

    keys: tuple[str, ...]
    keep: Literal["first", "last"] = "first"
    order_by: tuple[str, ...] = ()
    text_order: bool = False

    def __post_init__(self) -> None:
        if not self.keys or isinstance(self.keys, str):
            raise ConfigError("a keep rule needs a list of at least one key column")
        if self.keep not in ("first", "last"):
            raise ConfigError(f"keep must be 'first' or 'last', not {self.keep!r}")

    def within(self, *extra_keys: str) -> KeepRule:
        """Return a copy of this rule with ``extra_keys`` appended to the deduplication keys."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def compared(self, column_names: Sequence[str]) -> list[str | Column]:
        """Return the sort keys, in priority order, for records with the given columns."""
        sort_cols = [
            name
            for name in dict.fromkeys([*self.order_by, *column_names])
            if name not in self.keys
        ]
        text_sort_cols = (
            [concat_as_text(*(self.order_by or column_names))]
            if self.text_order
            else []
        )
        return [*text_sort_cols, *(sort_cols or self.keys)]

    def best_first(self, column_names: Sequence[str]) -> list[Column]:
        """Return the sort order that puts each key's valid record first."""
        return (ascending if self.keep == "first" else descending)(
            *self.compared(column_names)
        )

    def record(self, column_names: Sequence[str]) -> Column:
        """Pack a record into a struct that can be compared under this rule."""
        return nulls_last_sort_key(*self.compared(column_names))

    def best(self, record: Column) -> Column:
        """Return the aggregate expression that selects the valid ``record``."""
        return F.min(record) if self.keep == "first" else F.max(record)

    def beats(self, record: Column, other: Column) -> Column:
        """Return a condition that is true if ``record`` takes precedence over ``other``, and false on ties."""
        return record < other if self.keep == "first" else record > other


def keep_valid(df: DataFrame, rule: KeepRule) -> DataFrame:
    """Deduplicate by key in a single shuffle, returning the rows that ``flag_duplicates`` flags ``Y``."""
    return get_top_n_per_group(
        df, rule.keys, rule.best_first(df.columns), 1, "_place"
    ).drop("_place")


def deduplicate_with_count(df: DataFrame, rule: KeepRule, count_as: str) -> DataFrame:
    """Return the valid record and row count for each key. Uses an aggregation, so it also supports streaming."""
    best_record = rule.best(rule.record(df.columns)).alias("_best")
    output_cols = (
        column(name) if name in rule.keys else col("_best")[name].alias(name)
        for name in df.columns
    )
    return (
        df.groupBy(columns(rule.keys))
        .agg(best_record, count("*").alias(count_as))
        .select(*output_cols, count_as)
    )


def flag_duplicates(
    df: DataFrame,
    rule: KeepRule,
    kept: Sequence[str] = (),
    copy_number_as: str | None = None,
) -> DataFrame:
    """Add a ``valid_flag`` column that identifies duplicates.

    One row per key is flagged ``Y``. Other rows are flagged ``X`` if they exactly match another row (including the
    ``Y`` row) and ``N`` otherwise. For each column in ``kept``, ``kept_<name>`` holds the ``Y`` row's value.
    ``copy_number_as`` adds a column that numbers identical rows from 1.
    """
    marked_df = route_by_skew(
        df,
        rule.keys,
        light=lambda non_hot_df: _flag_duplicates_by_window(non_hot_df, rule, kept),
        heavy=lambda hot_df: _flag_duplicates_by_aggregation(hot_df, rule, kept),
    )
    flag = (
        when(col("_is_valid"), VALID)
        .when(col("_copies") > 1, IDENTICAL)
        .otherwise(CONFLICTING)
    )
    new_cols = {
        FLAG: flag,
        **{f"kept_{name}": column(f"_kept_{name}") for name in kept},
    }
    if copy_number_as:
        new_cols[copy_number_as] = col("_copy_number").cast("bigint")
    return marked_df.withColumns(new_cols).select(
        columns(dict.fromkeys([*df.columns, *new_cols]))
    )


def exceptions(flagged_df: DataFrame) -> DataFrame:
    """Return the rows flagged as duplicates (``X`` or ``N``)."""
    return flagged_df.filter(col(FLAG) != VALID)


def _flag_duplicates_by_window(
    df: DataFrame, rule: KeepRule, kept: Sequence[str]
) -> DataFrame:
    """Flag duplicates with one shuffle and one sort. The sort covers every column, so ties are exact duplicates."""
    window = Window.partitionBy(columns(rule.keys)).orderBy(rule.best_first(df.columns))
    row_number = F.row_number().over(window)
    return df.withColumns(
        {
            "_is_valid": row_number == 1,
            "_copies": count("*").over(
                window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
            "_copy_number": row_number - rank().over(window) + 1,
            **{f"_kept_{name}": first(column(name)).over(window) for name in kept},
        }
    )


def _flag_duplicates_by_aggregation(
    df: DataFrame, rule: KeepRule, kept: Sequence[str]
) -> DataFrame:
    """Flag duplicates without partitioning by key: aggregate to distinct rows with counts, then expand and flag."""
    # The count never affects the ordering. It gives both uses of the distinct rows the same plan, computed only once.
    record = rule.record(df.columns).withField("_copies", col("_copies"))
    best_record = col("_best")
    distinct_df = broadcast_join_aggregates(
        count_by(df, df.columns, "_copies"), rule.keys, {"_best": rule.best(record)}
    )
    flag_cols = {
        "_is_valid": (record == best_record) & (col("_copy_number") == 1),
        **{
            f"_kept_{name}": column(name) if name in rule.keys else best_record[name]
            for name in kept
        },
    }
    return (
        repeat_rows(distinct_df, "_copies", "_copy_number")
        .withColumns(flag_cols)
        .drop("_best")
    )
