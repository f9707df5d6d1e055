"""Parameters of the report job. They reference columns by name and are not tied to a particular dataset."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallymark.errors import ConfigError
from tallymark.operators.duplicates import KeepRule
from tallymark.operators.ranking import RANK
from tallymark.operators.relational import COUNT

DEFAULT_LIMIT = 10


@dataclass(frozen=True)
class InputSpec:
    """A Parquet input, its deduplication rule, and the ``columns`` to read (all by default)."""

    path: str
    rule: KeepRule
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class CleanSpec:
    """Definition of the clean table: deduplicated transactions enriched with deduplicated master data.

    ``transaction_keys`` and ``master_keys`` are the join keys. Both default to the master's deduplication keys.
    """

    transactions: InputSpec
    master: InputSpec
    transaction_keys: tuple[str, ...] = ()
    master_keys: tuple[str, ...] = ()

    @property
    def paths(self) -> tuple[str, str]:
        """The paths of both inputs."""
        return self.transactions.path, self.master.path


@dataclass(frozen=True)
class ReportSpec:
    """Definition of a top-N report: the ``limit`` groups with the most clean rows, or the fewest if ``ascending``.

    Ties are broken by the ``group_by`` columns in ascending order. ``text_order`` compares counts as strings, so 9
    outranks 676. ``where`` filters the clean rows to the given column values. ``show_count`` includes the count
    column alongside the rank.
    """

    group_by: tuple[str, ...]
    limit: int = DEFAULT_LIMIT
    ascending: bool = False
    text_order: bool = False
    show_count: bool = True
    where: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.limit, bool) or not isinstance(self.limit, int):
            raise ConfigError(
                f"the number of report rows must be an integer, not {self.limit!r}"
            )
        if not self.group_by or isinstance(self.group_by, str):
            raise ConfigError(
                "a report needs a list of at least one column to group by"
            )
        if len({*self.group_by, COUNT, RANK}) < len(self.group_by) + 2:
            raise ConfigError(
                f"a report cannot group by a column twice, or by {COUNT!r} or {RANK!r}"
            )

    @property
    def needed_columns(self) -> tuple[str, ...]:
        """The columns of the clean table that the report uses."""
        return tuple(dict.fromkeys([*self.group_by, *self.where]))
