"""Library-wide sort order: values compare by their data type, strings by code point, and null is the largest value."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, struct

from tallymark.functions.columns import column

NULL_TEXT = "null"


def ascending(*values: str | Column) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [_as_column(value).asc_nulls_last() for value in values]


def descending(*values: str | Column) -> list[Column]:
    """Return descending sort expressions with nulls first."""
    return [_as_column(value).desc_nulls_first() for value in values]


def nulls_last_sort_key(*values: str | Column) -> Column:
    """Build a struct sort key that ``<``, ``min`` and ``max`` order the same way as ``ascending(*values)``.

    Spark sorts null struct fields first, so each value is preceded by an is-null flag.
    Columns passed by name can be read back from the struct under that name.
    """
    fields = []
    for index, value in enumerate(map(_as_column, values)):
        fields += [value.isNull().alias(f"_is_null_{index}"), value]
    return struct(*fields)


def concat_as_text(*names: str) -> Column:
    """Concatenate the named columns with commas, writing nulls as ``null``, to match records in text-based systems."""
    return concat_ws(
        ",", *(coalesce(column(name).cast("string"), lit(NULL_TEXT)) for name in names)
    )


def _as_column(value: str | Column) -> Column:
    return column(value) if isinstance(value, str) else value
