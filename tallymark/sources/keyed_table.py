"""A merge-on-read Parquet table with one row per key, where upserts write only the changed rows.

Each write creates its own folder (a part), which becomes visible once it is recorded in the commit log. Readers
therefore never see a partial write, and an interrupted write can simply be retried. Committed parts are immutable.
The table supports any number of readers but only one writer at a time.

A part is compacted with newer parts only once they reach a quarter of its size, which bounds write amplification.
Large parts are bucketed by key hash and sorted by key, so lookups skip most of their data. Lookups, reads and
compactions avoid shuffling the oldest part (the base) until it needs more buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallymark.functions.columns import column, columns
from tallymark.operators.duplicates import KeepRule, keep_valid
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.operators.skew import route_by_skew
from tallymark.runtime.files import StoragePath
from tallymark.runtime.settings import unless_configured
from tallymark.sources.bucketed import (
    compute_bucket_count,
    read_bucketed,
    write_bucketed,
)
from tallymark.sources.commit_log import Commit, CommitLog
from tallymark.sources.parquet import create_empty_df

MAX_CHANGE_SETS = 16
LARGE_CHANGE_BYTES = 64 << 20

_COMPACTION_RATIO = 0.25

# Building a pruning filter costs an extra Spark job, which is not worthwhile for tables below this size.
_MIN_PRUNING_BYTES = 256 << 10
_MAX_IN_LIST_KEYS = 200

# Large tables overflow Parquet's dictionaries, and Spark's default codec compresses plain-encoded values poorly.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

_KEY_HASH = "_key_hash"
_COMMIT = "_commit"

# A transform that sets only non-key columns, drops none and preserves partitioning, such as a broadcast lookup.
RowTransform = Callable[[DataFrame], DataFrame]


class _Part(NamedTuple):
    """A data folder with at most one row per key. ``buckets`` is 0 if it is unbucketed."""

    name: str
    buckets: int
    size: int


class KeyedTable:
    """A keyed table stored at ``path``. Writes are idempotent: one whose label is already committed is skipped.

    Compaction runs when changes span ``max_change_sets`` folders or total ``large_change_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_change_sets: int = MAX_CHANGE_SETS,
        large_change_bytes: int = LARGE_CHANGE_BYTES,
    ):
        self.schema = schema
        self.keys = tuple(keys)
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, path)
        self._max_change_sets = max_change_sets
        self._large_change_bytes = large_change_bytes
        self._key_hash = xxhash64(
            *(column(key).cast(schema[key].dataType) for key in keys)
        )
        self._in_files = StructType(
            [
                *schema,
                StructField(_KEY_HASH, LongType()),
                StructField(_COMMIT, IntegerType()),
            ]
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log.find(label) is not None

    def labels_newest_first(self) -> Iterator[str]:
        """Lazily iterate over the committed labels from newest to oldest."""
        return (commit.label for commit in self._log.newest_first() if commit.label)

    def labels(self) -> list[str]:
        """Return all committed labels, oldest first."""
        return list(self.labels_newest_first())[::-1]

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        if not self.has(label):
            buckets = compute_bucket_count(self._spark)
            self._commit(label, [], self._spread(df, buckets), buckets)

    def load(
        self, label: str, df: DataFrame, rule: KeepRule, enrich: RowTransform
    ) -> None:
        """Overwrite the table with ``df`` deduplicated by ``rule``, which must use the table's keys.

        Deduplication and bucketing share one shuffle, and the columns added by ``enrich`` are not shuffled.
        """
        if self.has(label):
            return
        buckets = compute_bucket_count(self._spark, df.count())
        reduced_df = route_by_skew(
            df,
            self.keys,
            lambda normal_df: normal_df,
            lambda hot_df: keep_valid(hot_df, rule),
        )
        valid_df = keep_valid(self._spread(reduced_df, buckets), rule.within(_KEY_HASH))
        self._commit(label, [], enrich(valid_df), buckets)

    def is_worth_rewriting(self, changed_row_count: int) -> bool:
        """Return whether this many changes would be compacted into the base, making ``rewrite`` cheaper."""
        return changed_row_count > _COMPACTION_RATIO * self._scan(self._parts()).count()

    def rewrite(self, label: str, transform: RowTransform) -> None:
        """Rewrite the whole table by applying ``transform`` bucket by bucket."""
        if not self.has(label):
            parts = self._parts()
            buckets = self._buckets_for(parts, 0)
            self._commit(label, [], transform(self._merged(parts, buckets)), buckets)

    def upsert(self, label: str, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key. ``df`` must have one row per key."""
        if self.has(label):
            return
        parts = self._commit(label, self._parts(), df, buckets=0)
        if (start_index := self._first_to_merge(parts)) is not None:
            is_large = (
                sum(part.size for part in parts[start_index:])
                >= self._large_change_bytes
            )
            buckets = (
                self._buckets_for(parts, start_index)
                if is_large or start_index == 0
                else 0
            )
            self._commit(
                None,
                parts[:start_index],
                self._merged(parts[start_index:], buckets),
                buckets,
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._merged(self._parts())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``. Rare hash collisions may add rows for other keys.

        Small lookups are pruned to the matching buckets and pages, large ones to their range of the first key column.
        """
        parts = self._parts()
        keys_df = self._conformed(keys_df, self.keys)
        stored_df = self._scan(parts)
        if sum(part.size for part in parts) >= _MIN_PRUNING_BYTES:
            stored_df = stored_df.filter(self._narrowed_to(keys_df))
        hashes_df = keys_df.select(self._key_hash.alias(_KEY_HASH)).distinct()
        return self._newest(
            stored_df.join(hashes_df, _KEY_HASH, "left_semi"), len(parts)
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written under ``label``. Only the latest write is sure to survive a retention policy."""
        commit = self._log.find(label)
        return self._newest(self._scan([_Part(*commit.state[-1])] if commit else []), 1)

    def superseded_folders(self) -> list[str]:
        """Return the folders that no job will read again. Deleting them is left to a retention policy."""
        commits = list(self._log.newest_first())
        # Retain the latest write: a step interrupted between two table commits reads it back on retry.
        latest_write = next(
            (commit.state[-1:] for commit in commits if commit.label), []
        )
        retained_names = {
            name for commit in commits[:1] for name, _, _ in commit.state + latest_write
        }
        written_names = (commit.state[-1][0] for commit in reversed(commits))
        return [
            f"{self._path}/{name}"
            for name in written_names
            if name not in retained_names
        ]

    def _parts(self) -> list[_Part]:
        return [_Part(*part) for part in self._log.state([])]

    def _buckets_for(self, parts: list[_Part], start_index: int) -> int:
        """Return the bucket count for compacting ``parts[start_index:]``: the base's, or more for a larger new base."""
        base_buckets = parts[0].buckets if parts else 0
        return (
            base_buckets
            if base_buckets and start_index
            else max(
                base_buckets,
                compute_bucket_count(self._spark, self._scan(parts).count()),
            )
        )

    def _spread(self, df: DataFrame, buckets: int) -> DataFrame:
        """Repartition ``df`` by bucket. The key hash is incompressible, so it is added after the shuffle."""
        return (
            df.drop(_KEY_HASH)
            .repartition(buckets, self._key_hash)
            .select(self._key_hash.alias(_KEY_HASH), "*")
        )

    def _commit(
        self,
        label: str | None,
        retained_parts: list[_Part],
        df: DataFrame,
        buckets: int,
    ) -> list[_Part]:
        """Commit ``df`` as a new part after ``retained_parts``. Bucketed input must be laid out as by ``_spread``."""
        commit_number = self._log.next_number()
        name = f"{commit_number:06d}.{label or 'merged'}"
        folder = f"{self._path}/{name}"
        hashed_df = df if buckets else df.withColumn(_KEY_HASH, self._key_hash)
        df = self._conformed(
            hashed_df.withColumn(_COMMIT, lit(commit_number)), self._in_files.names
        )
        with unless_configured(df.sparkSession, _COMPRESSION_SETTINGS):
            if buckets:
                write_bucketed(df, folder, _KEY_HASH, buckets, sort_by=self.keys)
            else:
                df.write.parquet(folder, mode="overwrite")
        parts = [
            *retained_parts,
            _Part(name, buckets, StoragePath(self._spark, folder).size()),
        ]
        self._log.append(Commit(commit_number, label, parts))
        return parts

    def _first_to_merge(self, parts: list[_Part]) -> int | None:
        """Return the index from which all parts should be compacted, or None if no compaction is due."""
        newer_bytes = [
            sum(part.size for part in parts[index + 1 :])
            for index in range(len(parts) - 1)
        ]
        candidates = [
            index
            for index, size in enumerate(newer_bytes)
            if size >= _COMPACTION_RATIO * parts[index].size
        ]
        has_too_many_parts = (
            len(parts) - bool(parts[0].buckets) >= self._max_change_sets
        )
        if candidates and (
            has_too_many_parts or newer_bytes[candidates[0]] >= self._large_change_bytes
        ):
            return candidates[0]
        if has_too_many_parts:
            return max(len(parts) - 2, 0)
        return len(parts) - 1 if parts[-1].size >= self._large_change_bytes else None

    def _merged(self, parts: list[_Part], buckets: int = 0) -> DataFrame:
        """Return the current rows of ``parts``, optionally bucketed. A base with matching buckets is not shuffled."""
        if not parts or not parts[0].buckets or buckets not in (0, parts[0].buckets):
            return self._newest(self._scan(parts), len(parts), buckets)
        if len(parts) == 1:
            return self._scan(parts).select(self._columns(buckets))
        changes_df = self._scan(parts[1:])
        key = struct(*columns(self.keys))
        changed_key = col("_changed_key")
        changed_keys_df = changes_df.select(
            col(_KEY_HASH).alias("_changed_hash"), key.alias("_changed_key")
        )
        # Use between: an equality test would add the key to the join's partitioning and defeat the bucketing.
        is_changed = (col(_KEY_HASH) == col("_changed_hash")) & key.between(
            changed_key, changed_key
        )
        unchanged_df = (
            self._scan(parts[:1])
            .join(changed_keys_df, is_changed, "left_anti")
            .select(self._columns(buckets))
        )
        return unchanged_df.union(self._newest(changes_df, len(parts) - 1, buckets))

    def _narrowed_to(self, keys_df: DataFrame) -> Column:
        """Build a pruning filter covering ``keys_df``. Values are collected as strings to avoid time zone shifts."""
        first_key = column(self.keys[0])
        key_type = self.schema[self.keys[0]].dataType
        bound_exprs = (
            agg_func(first_key).cast("string") for agg_func in (F.min, F.max)
        )
        row_count, non_null_count, *bounds = keys_df.agg(
            count("*"), count(first_key), *bound_exprs
        ).first()
        matches_null_key = first_key.isNull() & lit(non_null_count < row_count)
        if row_count > _MAX_IN_LIST_KEYS:
            return (
                first_key.between(*(lit(bound).cast(key_type) for bound in bounds))
                | matches_null_key
            )
        keys = keys_df.select(self._key_hash, first_key.cast("string")).collect()
        matches_key = first_key.isin(
            [
                lit(value).cast(key_type)
                for value in {value for _, value in keys} - {None}
            ]
        )
        return col(_KEY_HASH).isin([key_hash for key_hash, _ in keys]) & (
            matches_key | matches_null_key
        )

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        buckets_by_path = {f"{self._path}/{part.name}": part.buckets for part in parts}
        scans = [
            read_bucketed(self._spark, path, self._in_files, _KEY_HASH, n)
            for path, n in buckets_by_path.items()
            if n
        ]
        if unbucketed_paths := [
            path for path, buckets in buckets_by_path.items() if not buckets
        ]:
            scans.append(
                self._spark.read.schema(self._in_files).parquet(*unbucketed_paths)
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self._spark, self._in_files)
        )

    def _conformed(self, df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        return df.select(
            *(column(name).cast(self._in_files[name].dataType) for name in column_names)
        )

    def _newest(self, df: DataFrame, part_count: int, buckets: int = 0) -> DataFrame:
        """Return the latest row per key. Rows from a single part are already unique and skip deduplication."""
        keys = self.keys
        if buckets:
            df = self._spread(df, buckets)
            keys = (*keys, _KEY_HASH)
        if part_count > 1:
            df = get_top_n_per_group(df, keys, [desc(_COMMIT)], 1, "_age")
        return df.select(self._columns(buckets))

    def _columns(self, buckets: int) -> list[Column]:
        """Return the table's columns, plus the key hash if bucketed so that Spark can track the partitioning."""
        return columns(
            [*self.schema.names, _KEY_HASH] if buckets else self.schema.names
        )
