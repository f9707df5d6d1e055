"""A log of sequentially numbered commits, each with a label and a small snapshot of the resulting state.

    _commits/000007     {"label": "batch-3", "state": ...}
    _labels/batch-3     7

A commit takes effect once its file appears in ``_commits``. Directories are never listed: the latest commit is found
by probing and labels are resolved through pointer files, so commits stay cheap as the history grows. Only one writer
is supported at a time.
"""

import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tallymark.errors import ConfigError
from tallymark.runtime.files import StoragePath


class Commit(NamedTuple):
    """A commit log entry. Maintenance commits, such as compactions, have no ``label``."""

    number: int
    label: str | None
    state: Any


class CommitLog:
    """A commit log stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)
        self._known = 0

    def next_number(self) -> int:
        """Return the next commit number. Numbers are contiguous, so this is also the commit count."""
        step = 1
        while step:
            if self._file(self._known + step - 1).exists():
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self._known

    def newest_first(self) -> Iterator[Commit]:
        """Lazily iterate over the commits from newest to oldest."""
        return map(self._read, reversed(range(self.next_number())))

    def state(self, default: Any) -> Any:
        """Return the state of the latest commit, or ``default`` if the log is empty."""
        return next((commit.state for commit in self.newest_first()), default)

    def find(self, label: str) -> Commit | None:
        """Return the commit with this label, or None if there is none."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ConfigError(
                f"a label may hold only letters, digits, '_' and '-', not {label!r}"
            )
        pointer = self._folder / f"_labels/{label}"
        number = pointer.read_text() if pointer.exists() else ""
        # An interrupted commit leaves a stale pointer whose number is unused or now belongs to another commit.
        commit = (
            self._read(int(number))
            if number and self._file(int(number)).exists()
            else None
        )
        return commit if commit and commit.label == label else None

    def append(self, commit: Commit) -> None:
        """Publish ``commit`` to the log."""
        if commit.label:
            (self._folder / f"_labels/{commit.label}").write_text(str(commit.number))
        self._file(commit.number).publish_text(
            json.dumps({"label": commit.label, "state": commit.state})
        )

    def _file(self, number: int) -> StoragePath:
        return self._folder / f"_commits/{number:06d}"

    def _read(self, number: int) -> Commit:
        return Commit(number, **json.loads(self._file(number).read_text()))
