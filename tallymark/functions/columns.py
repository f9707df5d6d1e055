"""Helpers for referencing columns by their literal names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Return a reference to column ``name``, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Return quoted column references for ``names``, in order."""
    return [column(name) for name in names]
