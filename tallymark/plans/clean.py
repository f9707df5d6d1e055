"""The clean table (ODS): deduplicated transactions enriched with deduplicated master data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallymark.operators.duplicates import KeepRule, keep_valid
from tallymark.operators.lookup import Master
from tallymark.operators.relational import count_by, sum_by
from tallymark.plans.spec import CleanSpec, InputSpec
from tallymark.sources.parquet import read_parquet, require_columns


def clean_master(
    df: DataFrame, rule: KeepRule, join_keys: Sequence[str] = ()
) -> Master:
    """Deduplicate ``df`` into a master lookup table keyed by ``join_keys``, which default to the rule's keys.

    If several valid records share the same join keys, the one that sorts last is kept.
    """
    join_keys = tuple(join_keys) or rule.keys
    valid_df = keep_valid(df, rule)
    if not set(rule.keys) <= set(join_keys):
        valid_df = keep_valid(valid_df, KeepRule(join_keys, "last"))
    return Master(valid_df, join_keys, sized_by=df)


@dataclass(frozen=True, eq=False)
class CleanTable:
    """Raw ``transactions``, their deduplication ``rule``, and the ``master`` they are joined to on ``keys``."""

    transactions: DataFrame
    rule: KeepRule
    master: Master
    keys: tuple[str, ...]

    @classmethod
    def read(cls, spark: SparkSession, spec: CleanSpec) -> CleanTable:
        """Read both inputs and validate that they contain every column the spec references."""
        master_keys = spec.master_keys or spec.master.rule.keys
        join_keys = spec.transaction_keys or master_keys
        master = clean_master(
            _read_input(spark, spec.master, master_keys), spec.master.rule, master_keys
        )
        return cls(
            _read_input(spark, spec.transactions, join_keys),
            spec.transactions.rule,
            master,
            join_keys,
        )

    @cached_property
    def valid(self) -> DataFrame:
        """The deduplicated transactions, without master attributes."""
        return keep_valid(self.transactions, self.rule)

    @cached_property
    def _attributes(self) -> dict[str, str]:
        return self.master.names_beside(self.transactions.columns)

    @property
    def columns(self) -> list[str]:
        """The columns of the clean table."""
        return [*self.transactions.columns, *self._attributes.values()]

    def rows(self) -> DataFrame:
        """Return the deduplicated transactions with their master attributes."""
        return self.enrich(self.valid)

    def enrich(self, df: DataFrame) -> DataFrame:
        """Join the master attributes onto ``df``, a subset or aggregate of the transactions with their join keys."""
        return self.master.lookup(
            df, self.keys, take=self._attributes, sample_from=self.transactions
        )

    def counts(
        self,
        group_by: Sequence[str],
        derived_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the ``count`` of clean rows per group. ``derived_columns`` are computed from transaction columns.

        Transactions are aggregated before the lookup, so the join processes groups rather than individual rows.
        """
        valid_df = (
            self.valid.withColumns(dict(derived_columns))
            if derived_columns
            else self.valid
        )
        transaction_columns = [
            name for name in group_by if name not in self._attributes.values()
        ]
        if len(transaction_columns) == len(group_by):
            return count_by(valid_df, transaction_columns)
        return sum_by(
            self.enrich(
                count_by(
                    valid_df, list(dict.fromkeys([*self.keys, *transaction_columns]))
                )
            ),
            group_by,
        )


def _read_input(
    spark: SparkSession, spec: InputSpec, join_keys: Sequence[str]
) -> DataFrame:
    df = read_parquet(spark, spec.path, spec.columns)
    require_columns(
        df.columns,
        [*spec.rule.keys, *spec.rule.order_by, *join_keys],
        f"input {spec.path}",
    )
    return df
