"""Many-to-one lookups (left joins) that handle large master tables and skewed input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, IntegralType, StringType

from tallymark.errors import ConfigError
from tallymark.functions.columns import column, columns
from tallymark.operators.joins import fits_broadcast
from tallymark.operators.salting import compute_salt
from tallymark.operators.skew import find_hot_keys, has_small_limit
from tallymark.runtime.scratch import materialize
from tallymark.runtime.settings import get_shuffle_partitions

# Default for string columns of unmatched rows, and the suffix added to a master column on a name collision.
NOT_FOUND = "not found"
COLLISION_SUFFIX = "_joined"

# Salts are hashed to partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8


class Master:
    """A lookup table with at most one row per combination of ``keys``.

    The table is broadcast if its measured size is within the limit. Otherwise it uses a sort-merge join, salting
    input rows with hot keys and replicating only the master rows for those keys across all salts.

    Joins are null-safe. Mismatched key types are cast to bigint if both are integral, and to string otherwise.
    ``sized_by`` is an optional DataFrame that is at least as large as ``rows`` and cheaper to measure.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
    ):
        self.rows = rows
        self.keys = tuple(keys)
        self._sized_by = rows if sized_by is None else sized_by

    @cached_property
    def is_small(self) -> bool:
        """Whether the master is small enough to broadcast. Computed once and cached."""
        return fits_broadcast(self._sized_by)

    def snapshot(self) -> Master:
        """Return a materialized snapshot of this master for repeated lookups."""
        return Master(materialize(self.rows), self.keys)

    def names_beside(
        self, existing_cols: Sequence[str], master_cols: Sequence[str] | None = None
    ) -> dict[str, str]:
        """Map ``master_cols`` (default: all non-key columns) to names that do not collide with ``existing_cols``."""
        master_cols = (
            [name for name in self.rows.columns if name not in self.keys]
            if master_cols is None
            else master_cols
        )
        used_names = {name.lower() for name in existing_cols}
        aliases = {}
        for source in master_cols:
            name = source
            while name.lower() in used_names:
                name += COLLISION_SUFFIX
            used_names.add(name.lower())
            aliases[source] = name
        return aliases

    def lookup(
        self,
        rows: DataFrame,
        on: Sequence[str] | None = None,
        *,
        take: Sequence[str] | Mapping[str, str] | None = None,
        missing: str | None = NOT_FOUND,
        matched_as: str | None = None,
        sample_from: DataFrame | None = None,
    ) -> DataFrame:
        """Left join ``rows`` to the master and append the selected master columns.

        ``on`` lists the join keys in ``rows`` if their names differ from the master's. ``take`` lists the master
        columns to add (default: all non-key columns, suffixed with ``_joined`` on a collision) or maps them to new
        names. Unmatched rows get ``missing`` in string columns and null in the others. ``matched_as`` adds a boolean
        match indicator column. ``sample_from`` is sampled for hot keys instead of ``rows``; use it when ``rows`` is
        expensive to compute or is a streaming DataFrame.
        """
        aliases = (
            take if isinstance(take, Mapping) else self.names_beside(rows.columns, take)
        )
        value_cols = [column(source).alias(name) for source, name in aliases.items()]
        joined_df = self._join(
            rows,
            on or self.keys,
            [*value_cols, lit(True).alias("_matched")],
            sample_from,
        )

        is_matched = col("_matched").isNotNull()
        updates = {
            name: when(is_matched, column(name)).otherwise(missing)
            for source, name in aliases.items()
            if missing is not None
            and isinstance(self.rows.schema[source].dataType, StringType)
        }
        if matched_as:
            updates[matched_as] = is_matched
        return joined_df.withColumns(updates).select(
            columns(dict.fromkeys([*rows.columns, *aliases.values(), *updates]))
        )

    def _join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        value_cols: list[Column],
        sample_from: DataFrame | None,
    ) -> DataFrame:
        input_keys, master_keys = self._comparable_keys(rows, on)
        aliases = [f"_master_key_{index}" for index in range(len(master_keys))]
        master_df = self.rows.select(
            *(key.alias(alias) for key, alias in zip(master_keys, aliases)), *value_cols
        )
        join_conditions = [
            key.eqNullSafe(column(alias)) for key, alias in zip(input_keys, aliases)
        ]
        if self.is_small:
            return rows.join(broadcast(master_df), join_conditions, "left")

        sample_source_df = rows if sample_from is None else sample_from
        if not has_small_limit(rows) and (
            hot_keys := find_hot_keys(sample_source_df, input_keys)
        ):
            num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
            row_salt = when(
                hot_keys.include(input_keys),
                compute_salt(_get_salt_columns(rows), num_salts),
            ).otherwise(0)
            max_salt = when(
                hot_keys.include(columns(aliases)), num_salts - 1
            ).otherwise(0)
            rows = rows.withColumn("_row_salt", row_salt)
            master_df = master_df.withColumn(
                "_master_salt", explode(sequence(lit(0), max_salt))
            )
            join_conditions.append(col("_row_salt") == col("_master_salt"))
        return rows.join(master_df.hint("merge"), join_conditions, "left")

    def _comparable_keys(
        self, rows: DataFrame, on: Sequence[str]
    ) -> tuple[list[Column], list[Column]]:
        if len(on) != len(self.keys):
            raise ConfigError(
                f"cannot match the columns {list(on)} with the master's keys {list(self.keys)}"
            )
        input_keys = columns(on)
        master_keys = columns(self.keys)
        field_pairs = zip(
            rows.select(input_keys).schema, self.rows.select(master_keys).schema
        )
        for index, (input_field, master_field) in enumerate(field_pairs):
            if input_field.dataType != master_field.dataType:
                both_integral = isinstance(
                    input_field.dataType, IntegralType
                ) and isinstance(master_field.dataType, IntegralType)
                common_type = "bigint" if both_integral else "string"
                input_keys[index], master_keys[index] = input_keys[index].cast(
                    common_type
                ), master_keys[index].cast(common_type)
        return input_keys, master_keys


def _get_salt_columns(rows: DataFrame) -> list[Column]:
    """Return the columns hashed into the salt. The partition ID spreads identical rows and is stable on task retry."""
    atomic_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    return [spark_partition_id(), *columns(atomic_cols)]
