"""Column profiling for input data quality checks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when, zeroifnull
from pyspark.sql.types import StringType, StructField

from tallymark.functions.columns import column
from tallymark.operators.relational import COUNT, count_by


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and exact distinct count.

    String columns also report counts of empty and comma-containing values, and the maximum length in code points.
    Each column is scanned separately, which for Parquet is equivalent to one full table scan.
    """
    return reduce(DataFrame.union, (_profile_column(df, field) for field in df.schema))


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = col("value")

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(COUNT))))

    if isinstance(field.dataType, StringType):
        empty_count = count_where(value == "")
        comma_count = count_where(value.contains(","))
        max_length = zeroifnull(F.max(length(value)))
    else:
        empty_count = comma_count = max_length = lit(None)
    return count_by(df.select(column(field.name).alias("value")), ["value"]).agg(
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum(COUNT)).alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        empty_count.cast("bigint").alias("empty_count"),
        comma_count.cast("bigint").alias("comma_count"),
        max_length.cast("int").alias("max_length"),
    )
