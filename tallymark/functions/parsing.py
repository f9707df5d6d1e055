"""Strict parsing of text fields, with defaults for malformed values.

Spark's built-in casts are too lenient for auditing: they trim numbers and read ``yes`` or ``1`` as true.
A value is therefore cast only if the entire string matches the pattern for its type.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from tallymark.errors import ConfigError


class _Format(NamedTuple):
    pattern: str
    default: int | float | bool


_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r" *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *"
_BOOLEAN_PATTERN = r"(?i:true|false)"

# The accepted pattern for each type, and the default used when parsing fails.
_FORMATS = {
    IntegerType(): _Format(_INTEGER_PATTERN, 0),
    LongType(): _Format(_INTEGER_PATTERN, 0),
    DoubleType(): _Format(_DECIMAL_PATTERN, 0.0),
    BooleanType(): _Format(_BOOLEAN_PATTERN, False),
}


def parse_or_null(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == StringType():
        return text
    return when(
        text.rlike(rf"\A{_get_format(data_type).pattern}\z"), text.try_cast(data_type)
    )


def parse_or_default(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, falling back to 0, 0.0 or false. Strings pass through unchanged."""
    if data_type == StringType():
        return text
    return coalesce(
        parse_or_null(text, data_type),
        lit(_get_format(data_type).default).cast(data_type),
    )


def _get_format(data_type: DataType) -> _Format:
    if data_type not in _FORMATS:
        supported_types = ", ".join(
            dtype.simpleString() for dtype in (StringType(), *_FORMATS)
        )
        raise ConfigError(
            f"text cannot be parsed as {data_type.simpleString()}; use one of {supported_types}"
        )
    return _FORMATS[data_type]
