"""Filtering, projection, counting and previews by column name."""

from collections.abc import Mapping, Sequence
from typing import TextIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallymark.functions.columns import column, columns
from tallymark.functions.ordering import concat_as_text

COUNT = "count"


def filter_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the rows where every column in ``filters`` equals the given value.

    ``None`` matches nulls. String values are cast to the column's type to allow predicate pushdown;
    if the cast fails, no rows match.
    """
    for name, value in filters.items():
        literal = lit(value)
        if isinstance(value, str):
            literal = literal.try_cast(df.select(column(name)).schema[0].dataType)
        df = df.filter(
            column(name).isNull() if value is None else column(name) == literal
        )
    return df


def select_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select columns in the given order. Duplicate names are allowed."""
    return df.select(columns(column_names))


def count_by(df: DataFrame, keys: Sequence[str], count_as: str = COUNT) -> DataFrame:
    """Count rows grouped by ``keys``, including groups with null keys."""
    return df.groupBy(columns(keys)).agg(count("*").alias(count_as))


def sum_by(
    counts_df: DataFrame, keys: Sequence[str], measures: Sequence[str] = (COUNT,)
) -> DataFrame:
    """Roll up ``counts_df`` to the coarser grain of ``keys``, summing the ``measures``."""
    return counts_df.groupBy(columns(keys)).agg(
        *(F.sum(column(name)).alias(name) for name in measures)
    )


def preview(
    df: DataFrame,
    limit: int,
    order_by: Sequence[Column] = (),
    out: TextIO | None = None,
) -> DataFrame:
    """Print a header and the first ``limit`` rows, comma-separated and untruncated, and return those rows."""
    head_df = (df.orderBy(*order_by) if order_by else df).limit(max(limit, 0))
    arrow_table = head_df.withColumn("_line", concat_as_text(*df.columns)).toArrow()
    print(",".join(df.columns), *arrow_table["_line"].to_pylist(), sep="\n", file=out)
    return df.sparkSession.createDataFrame(arrow_table.drop_columns("_line"), df.schema)
