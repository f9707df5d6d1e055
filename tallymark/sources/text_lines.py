"""Parse comma-delimited text exports, given as rows with ``file_name``, ``line_no`` and ``line_text``."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_size, col, count, count_if, get, split
from pyspark.sql.types import StringType, StructField, StructType

from tallymark.errors import ConfigError, OutputError
from tallymark.functions.columns import columns
from tallymark.functions.parsing import parse_or_default, parse_or_null
from tallymark.sources.parquet import require_disjoint_paths, write_parquet

_log = logging.getLogger(__name__)


def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string such as ``"id bigint, name string"`` into a schema."""
    try:
        schema = StructType.fromDDL(ddl)
    except ParseException as error:
        raise ConfigError(
            f"{ddl!r} is not a list of column names with their types"
        ) from error
    if not isinstance(schema, StructType):
        raise ConfigError(f"{ddl!r} names no columns")
    return schema


class LoadedLines(NamedTuple):
    """The typed rows and quarantined lines of a load, read back from storage."""

    typed: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True, eq=False)
class TextLines:
    """Parses ``lines`` against ``schema``, splitting on every comma (even in quotes) and preserving empty fields."""

    lines: DataFrame
    schema: StructType
    has_header: bool = True

    def typed(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and typed fields of each well-formed line, with defaults where parsing fails."""
        fields = (
            parse_or_default(text, field.dataType).alias(field.name)
            for field, text in self._fields()
        )
        return self.well_formed().select(*columns(keep), *fields)

    def well_formed(self) -> DataFrame:
        """Return the data lines with the expected field count, with their raw values in the ``fields`` array."""
        return self._data_lines().filter(self._is_well_formed())

    def text_of(self, name: str) -> Column:
        """Return the unparsed text of field ``name`` for rows from ``well_formed``."""
        return get("fields", self.schema.names.index(name))

    def malformed(self) -> DataFrame:
        """Return the data lines that are null or have the wrong number of fields, with their ``field_count``."""
        malformed_df = self._data_lines().filter(~self._is_well_formed())
        return malformed_df.withColumn("field_count", array_size("fields")).drop(
            "fields"
        )

    def default_counts(self) -> DataFrame:
        """Count all values and those that ``typed`` replaces with a default, per file and non-string field."""
        failures = {
            field.name: count_if(parse_or_null(text, field.dataType).isNull()).alias(
                field.name
            )
            for field, text in self._fields()
            if field.dataType != StringType()
        }
        per_file_df = (
            self.well_formed()
            .groupBy("file_name")
            .agg(count("*").alias("value_count"), *failures.values())
        )
        per_field_df = per_file_df.unpivot(
            ["file_name", "value_count"],
            columns(failures),
            "field_name",
            "default_count",
        )
        return per_field_df.select(
            "file_name", "field_name", "value_count", "default_count"
        )

    def load(
        self, output_path: str, quarantine_path: str, keep: Sequence[str] = ()
    ) -> LoadedLines:
        """Write typed rows, quarantine malformed lines and reconcile their counts with the input, excluding headers."""
        require_disjoint_paths(
            self.lines.sparkSession, [output_path, quarantine_path], []
        )
        observations = [Observation() for _ in range(3)]
        line_count = count("*").alias("lines")
        observed_lines = replace(
            self,
            lines=self._data_lines()
            .drop("fields")
            .observe(observations[0], line_count),
        )
        loaded = LoadedLines(
            write_parquet(
                observed_lines.typed(keep).observe(observations[1], line_count),
                output_path,
            ),
            write_parquet(
                self.malformed().observe(observations[2], line_count), quarantine_path
            ),
        )
        input_count, typed_count, quarantined_count = (
            observation.get["lines"] for observation in observations
        )
        summary = f"{input_count} data lines gave {typed_count} typed rows and {quarantined_count} quarantined lines"
        if typed_count + quarantined_count != input_count:
            raise OutputError(summary)
        _log.info(summary)
        return loaded

    def _data_lines(self) -> DataFrame:
        lines_df = (
            self.lines.filter(col("line_no") != 1) if self.has_header else self.lines
        )
        return lines_df.withColumn("fields", split("line_text", ","))

    def _is_well_formed(self) -> Column:
        return array_size("fields").eqNullSafe(len(self.schema))

    def _fields(self) -> list[tuple[StructField, Column]]:
        return [(field, self.text_of(field.name)) for field in self.schema]
