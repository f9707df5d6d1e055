"""Column expressions for documents, and helpers for passing input columns through an operator unchanged."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    unhex,
)

from tallymark.errors import ConfigError
from tallymark.functions.columns import columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PASSTHROUGH_COLUMN = "given"


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text())


def text_key(text: Column) -> Column:
    """Return a 16-byte join key for ``text``: the first half of its SHA-256 digest."""
    return unhex(substring(sha2(text, 256), 1, 32))


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def nondeterministic_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF, so Spark neither reorders it nor re-evaluates it in a downstream filter.

    The trade-off is that Spark no longer prunes the fields of a packed struct upstream of the UDF.
    """
    return arrow_udf(func, return_type).asNondeterministic()


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into one struct to avoid name collisions, and add ``working_cols`` alongside it."""
    passthrough = struct(*columns(rows.columns)).alias(_PASSTHROUGH_COLUMN)
    return rows.select(
        passthrough, *(col.alias(name) for name, col in working_cols.items())
    )


def given(col_name: str) -> Column:
    """Return the input column ``col_name`` from the struct created by ``pack_columns``."""
    return F.col(_PASSTHROUGH_COLUMN)[col_name]


def unpack_columns(rows: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and add ``result_cols``, replacing same-named columns in place."""
    output_cols = {
        name.lower(): (name, given(name))
        for name in rows.schema[_PASSTHROUGH_COLUMN].dataType.names
    }
    output_cols.update({name.lower(): (name, col) for name, col in result_cols.items()})
    # Use positional aliases, since the original names could be confused with working columns that a result references.
    aliased_df = rows.select(
        *(
            col.alias(f"column_{index}")
            for index, (_, col) in enumerate(output_cols.values())
        )
    )
    return aliased_df.toDF(*(name for name, _ in output_cols.values()))


def require_positive(**values: float) -> None:
    """Raise ``ConfigError`` for the first parameter that is not greater than 0."""
    for name, value in values.items():
        if not value > 0:
            raise ConfigError(f"{name} must be above 0, not {value}")
