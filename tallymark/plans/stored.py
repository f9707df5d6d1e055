"""Persistent tables that batch and streaming jobs update incrementally.

Every step is committed under a label, such as a batch label. A step whose label is already committed is a no-op, so
an interrupted sequence of steps can be rerun and resumes at the first uncommitted one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    desc,
    desc_nulls_last,
    exists,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from tallymark.operators.duplicates import deduplicate_with_count
from tallymark.operators.lookup import Master
from tallymark.operators.ranking import RANK, get_top_n_per_group
from tallymark.operators.relational import COUNT, count_by, sum_by
from tallymark.plans.clean import CleanTable
from tallymark.plans.network import EARLIEST_DETECTION, LOCATION_ITEM_KEYS, clean_table
from tallymark.plans.report import write_report
from tallymark.plans.spec import DEFAULT_LIMIT, ReportSpec
from tallymark.runtime.scratch import materialize
from tallymark.sources.keyed_table import KeyedTable
from tallymark.sources.parquet import read_output, overwrite_partitions, write_parquet
from tallymark.sources.tables import (
    BATCH_NO,
    DETECTION_ID,
    DETECTIONS,
    LOCATION,
    LOCATION_ID,
    LOCATION_UPDATES,
    LOCATIONS,
    UPDATE_ID,
    UPDATED_AT,
    build_schema,
)

INITIAL_LABEL = "initial"
_BATCH_LABEL_PREFIX = "batch-"

LABEL = "label"

# Possible merge outcomes for an incoming row.
INSERTED = "inserted_rows"
OUTCOMES = (INSERTED, "replacing_rows", "rejected_rows")

# Merge metadata per record: its row count before deduplication, whether it is accepted, and the (location, item) it replaces.
_DELIVERIES = "deliveries"
_IS_TAKEN = "is_taken"
_REPLACED = "replaced"

_LOCATION_ITEM_TYPES = dict.fromkeys(LOCATION_ITEM_KEYS, StringType())
_JOURNAL_MEASURES = [COUNT, *OUTCOMES]
_JOURNAL_SCHEMA = build_schema(
    {
        **_LOCATION_ITEM_TYPES,
        **dict.fromkeys(_JOURNAL_MEASURES, LongType()),
        LABEL: StringType(),
    }
)
_CHANGE_LOG_SCHEMA = build_schema(
    {
        DETECTION_ID: LongType(),
        LOCATION_ID: LongType(),
        "old_location": StringType(),
        "new_location": StringType(),
    }
)


def format_batch_label(number: int) -> str:
    """Return the commit label for a batch number."""
    return f"{_BATCH_LABEL_PREFIX}{number}"


def parse_batch_number(label: Column) -> Column:
    """Extract the batch number from a label, or null if it is not a batch label."""
    return regexp_extract(label, rf"^{_BATCH_LABEL_PREFIX}(-?\d+)$", 1).try_cast("int")


class StoredOds:
    """The clean table stored in ``folder``, with a journal of the changes made by each commit.

    Downstream jobs read the journal rather than the table's past writes, so those can be deleted once compacted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        column_types = {
            **DETECTIONS.types,
            LOCATION: StringType(),
            BATCH_NO: IntegerType(),
        }
        self.table = KeyedTable(
            spark, f"{folder}/ods", build_schema(column_types), [DETECTION_ID]
        )
        self._spark = spark
        self._journal = f"{folder}/journal"
        self._change_log = f"{folder}/change_log"

    @classmethod
    def started_from(cls, spark: SparkSession, folder: str, data_dir: str) -> StoredOds:
        """Open the table in ``folder``, initializing it from the detections in ``data_dir`` if it does not exist."""
        ods = cls(spark, folder)
        latest_label = next(ods.table.labels_newest_first(), None)
        if latest_label is None:
            ods._load(clean_table(spark, data_dir))
        if latest_label in (None, INITIAL_LABEL):
            journal_df = count_by(ods.read(), LOCATION_ITEM_KEYS).withColumn(
                INSERTED, col(COUNT)
            )
            write_parquet(journal_df, f"{ods._journal}/{LABEL}={INITIAL_LABEL}")
        return ods

    def read(self) -> DataFrame:
        """Read the current rows. ``batch_no`` is each row's source batch, or null for the initial load."""
        return self.table.read()

    def journal(self, label: str | None = None) -> DataFrame:
        """Read the ``count`` delta and inserted, replacing and rejected row counts per label, location and item."""
        path = f"{self._journal}/{LABEL}={label}" if label else self._journal
        return read_output(self._spark, path, _JOURNAL_SCHEMA).fillna(0)

    def last_load(self) -> str:
        """Return the label of the most recently committed batch, or the initial load's label if there is none."""
        return next(
            (
                label
                for label in self.table.labels_newest_first()
                if label.startswith(_BATCH_LABEL_PREFIX)
            ),
            INITIAL_LABEL,
        )

    def merge(
        self, incoming_df: DataFrame, batches: Sequence[int], locations: Master
    ) -> None:
        """Upsert detections one ``batch_no`` at a time, replacing a row only if the incoming record is earlier.

        The table is read once, regardless of how many of the ``batches`` are pending.
        """
        pending_batches = sorted(
            batch_no
            for batch_no in batches
            if not self.table.has(format_batch_label(batch_no))
        )
        if not pending_batches:
            return
        incoming_df = incoming_df.filter(col(BATCH_NO).isin(pending_batches)).select(
            *DETECTIONS.columns, BATCH_NO
        )
        classified_df = materialize(
            self._judged(incoming_df, locations), partition_by=[BATCH_NO]
        )
        journal_df = _build_journal_entries(
            classified_df, concat(lit(_BATCH_LABEL_PREFIX), col(BATCH_NO))
        )
        if len(pending_batches) == 1:
            write_parquet(
                journal_df.drop(LABEL),
                f"{self._journal}/{LABEL}={format_batch_label(pending_batches[0])}",
            )
        else:
            overwrite_partitions(journal_df, self._journal, [LABEL])
        for batch_no in pending_batches:
            self.table.upsert(
                format_batch_label(batch_no),
                classified_df.filter((col(BATCH_NO) == batch_no) & col(_IS_TAKEN)),
            )

    def rename(self, label: str, locations: Master) -> DataFrame:
        """Update rows whose location id has a different name in ``locations`` and return the written change log."""
        log_path = f"{self._change_log}/{LABEL}={label}"
        if not self.table.has(label):
            renamed_df = materialize(
                _apply_location_names(self.read(), locations).filter(_IS_TAKEN)
            )
            write_parquet(
                _build_journal_entries(renamed_df, lit(label)).drop(LABEL),
                f"{self._journal}/{LABEL}={label}",
            )
            change_log_df = renamed_df.select(
                DETECTION_ID, LOCATION_ID, col(_REPLACED)[LOCATION], LOCATION
            )
            write_parquet(change_log_df.toDF(*_CHANGE_LOG_SCHEMA.names), log_path)
            if locations.is_small and self.table.is_worth_rewriting(renamed_df.count()):
                self.table.rewrite(
                    label, lambda rows: _apply_location_names(rows, locations)
                )
            else:
                self.table.upsert(label, renamed_df)
        return read_output(self._spark, log_path, _CHANGE_LOG_SCHEMA)

    def _load(self, source: CleanTable) -> None:
        """Run the initial load. If the location name lookup needs a shuffle, it runs before the rows are bucketed."""
        defer_lookup = source.master.is_small
        input_df = (
            source.transactions if defer_lookup else source.enrich(source.transactions)
        )

        def add_remaining_columns(valid_df: DataFrame) -> DataFrame:
            return (source.enrich(valid_df) if defer_lookup else valid_df).withColumn(
                BATCH_NO, lit(None)
            )

        self.table.load(INITIAL_LABEL, input_df, source.rule, add_remaining_columns)

    def _judged(self, incoming_df: DataFrame, locations: Master) -> DataFrame:
        """Deduplicate each batch by id, flagging records that outrank the existing row and all earlier batches."""
        rule = EARLIEST_DETECTION
        previous_best = col("_holder")
        record = rule.record(DETECTIONS.columns)
        deduplicated_df = deduplicate_with_count(
            incoming_df, rule.within(BATCH_NO), _DELIVERIES
        )
        enriched_df = locations.lookup(deduplicated_df, sample_from=incoming_df)
        existing_df = self.table.rows_for(incoming_df).drop(BATCH_NO)

        # Each id has one row per batch here. The existing row sorts first because its batch number is null.
        preceding_window = (
            Window.partitionBy(DETECTION_ID)
            .orderBy(BATCH_NO)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        candidate = struct(
            record.alias("record"), struct(*LOCATION_ITEM_KEYS).alias("pair")
        )
        is_accepted = previous_best.isNull() | rule.beats(
            record, previous_best["record"]
        )
        return (
            existing_df.unionByName(enriched_df, allowMissingColumns=True)
            # Repartition first: the window's own shuffle would include ``candidate``, shuffling every value twice.
            .repartition(DETECTION_ID)
            .withColumn("_holder", rule.best(candidate).over(preceding_window))
            .filter(col(BATCH_NO).isNotNull())
            .select(
                *enriched_df.columns,
                is_accepted.alias(_IS_TAKEN),
                when(is_accepted, previous_best["pair"]).alias(_REPLACED),
            )
        )


def _apply_location_names(rows: DataFrame, locations: Master) -> DataFrame:
    """Apply the names in ``locations`` and flag the rows that change. Unmatched rows keep their current name."""
    column_updates = {
        _IS_TAKEN: col("_is_listed") & ~col("_name").eqNullSafe(col(LOCATION)),
        _REPLACED: struct(*LOCATION_ITEM_KEYS),
        _DELIVERIES: lit(1),
        LOCATION: when(col("_is_listed"), col("_name")).otherwise(col(LOCATION)),
    }
    joined_df = locations.lookup(
        rows, take={LOCATION: "_name"}, matched_as="_is_listed"
    )
    return joined_df.withColumns(column_updates).drop("_name", "_is_listed")


def _build_journal_entries(classified_df: DataFrame, label: Column) -> DataFrame:
    """Aggregate outcomes and count deltas: +1 for each accepted row's (location, item), -1 for the one it replaces."""
    accepted = col(_IS_TAKEN).cast("bigint")
    replacing = col(_REPLACED).isNotNull().cast("bigint")

    def build_entry(location_item: Column, *values: Column | int) -> Column:
        measure_columns = (
            lit(value).cast("bigint").alias(name)
            for name, value in zip(_JOURNAL_MEASURES, values)
        )
        return struct(
            *(location_item[name].alias(name) for name in LOCATION_ITEM_KEYS),
            *measure_columns,
        )

    incoming_entry = build_entry(
        struct(*LOCATION_ITEM_KEYS),
        accepted,
        accepted - replacing,
        replacing,
        col(_DELIVERIES) - accepted,
    )
    retraction_entry = when(replacing == 1, build_entry(col(_REPLACED), -1, 0, 0, 0))
    entries_df = classified_df.select(
        label.alias(LABEL), inline(array(incoming_entry, retraction_entry))
    ).dropna(subset=[COUNT])
    return sum_by(entries_df, [*LOCATION_ITEM_KEYS, LABEL], _JOURNAL_MEASURES)


class StoredLocations:
    """The location master stored in ``folder``, holding the name from the latest update for each id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/master", LOCATION_UPDATES.schema, [LOCATION_ID]
        )
        self.quarantine = f"{folder}/quarantine"
        self._start = f"{folder}/start"

    def load(self, locations: DataFrame) -> DataFrame:
        """Write the initial snapshot (one row per location id) unless already loaded, and return the stored one."""
        if not self.table.has(INITIAL_LABEL):
            initial_df = write_parquet(locations, self._start)
            self.table.replace(
                INITIAL_LABEL,
                initial_df.withColumns({UPDATE_ID: lit(None), UPDATED_AT: lit(None)}),
            )
        return read_output(locations.sparkSession, self._start, LOCATIONS.schema)

    def merge(self, label: str, updates_df: DataFrame) -> None:
        """Upsert the updates that are newer than the existing rows, and quarantine those with a null timestamp."""
        if self.table.has(label):
            return
        has_timestamp = col(UPDATED_AT).isNotNull()
        write_parquet(
            updates_df.filter(~has_timestamp), f"{self.quarantine}/label={label}"
        )

        valid_df = updates_df.filter(has_timestamp).withColumn("_is_new", lit(True))
        candidates_df = (
            self.table.rows_for(valid_df)
            .withColumn("_is_new", lit(False))
            .unionByName(valid_df)
        )
        latest_first = [desc_nulls_last(UPDATED_AT), desc(UPDATE_ID), asc("_is_new")]
        self.table.upsert(
            label,
            get_top_n_per_group(candidates_df, [LOCATION_ID], latest_first, 1).filter(
                "_is_new"
            ),
        )


class StoredTotals:
    """Running totals of the ``measures`` per key, stored at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_types: dict[str, DataType],
        measures: Sequence[str],
    ):
        self._measures = list(measures)
        column_types = {**key_types, **dict.fromkeys(measures, LongType())}
        self.table = KeyedTable(
            spark, path, build_schema(column_types), list(key_types)
        )

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self.table.read()

    def add(
        self, label: str, deltas_df: DataFrame, log_path: str | None = None
    ) -> None:
        """Add ``deltas_df``, which may contain negative values and duplicate keys. Only changed totals are upserted.

        If ``log_path`` is set, those totals are also written there, each with its ``<measure>_change``.
        """
        if self.table.has(label):
            return
        change_columns = {
            f"{measure}_change": col(measure) for measure in self._measures
        }
        combined_df = self.table.rows_for(deltas_df).unionByName(
            deltas_df.withColumns(change_columns), allowMissingColumns=True
        )
        totals_df = sum_by(
            combined_df, self.table.keys, [*self._measures, *change_columns]
        )
        changed_df = totals_df.filter(
            exists(array(*change_columns), lambda change: change != 0)
        )
        self.table.upsert(
            label, write_parquet(changed_df, log_path) if log_path else changed_df
        )


class LiveReport:
    """An incrementally updated top-N report in ``folder``, with its underlying clean table and counts."""

    def __init__(self, spark: SparkSession, folder: str, limit: int = DEFAULT_LIMIT):
        self.ods = StoredOds(spark, folder)
        self.counts = StoredTotals(
            spark, f"{folder}/counts", _LOCATION_ITEM_TYPES, [COUNT]
        )
        self.report_path = f"{folder}/report"
        self._changes_path = f"{folder}/count_changes"
        self._spark = spark
        self._report = ReportSpec(LOCATION_ITEM_KEYS, limit)

    def read(self) -> DataFrame:
        """Read the stored report."""
        schema = build_schema(
            {**_LOCATION_ITEM_TYPES, COUNT: LongType(), RANK: IntegerType()}
        )
        return read_output(self._spark, self.report_path, schema)

    def logged_changes(self) -> DataFrame:
        """Read the ``count`` and ``count_change`` of each changed (location, item) pair, per commit ``label``."""
        schema = build_schema(
            {
                LABEL: StringType(),
                **_LOCATION_ITEM_TYPES,
                COUNT: LongType(),
                "count_change": LongType(),
            }
        )
        return read_output(self._spark, self._changes_path, schema)

    def refresh(self, log_changes: bool = False) -> None:
        """Apply each pending commit of the clean table to the counts, rewriting the report after each one.

        The report is rewritten even if nothing is pending, in case the previous run stopped just before writing it.
        """
        pending_labels = list(
            takewhile(
                lambda label: not self.counts.table.has(label),
                self.ods.table.labels_newest_first(),
            )
        )
        for label in reversed(pending_labels):
            deltas_df = self.ods.journal(label).select(*LOCATION_ITEM_KEYS, COUNT)
            if label == INITIAL_LABEL:
                self.counts.table.replace(label, deltas_df)
            else:
                self.counts.add(
                    label,
                    deltas_df,
                    f"{self._changes_path}/{LABEL}={label}" if log_changes else None,
                )
            self._publish()
        if not pending_labels:
            self._publish()

    def _publish(self) -> None:
        write_report(
            self.counts.read().filter(col(COUNT) > 0), self._report, self.report_path
        )
