"""Alerts for duplicate detection ids in the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, struct
from pyspark.sql.types import LongType, StringType

from tallymark.errors import InputError
from tallymark.operators.duplicates import CONFLICTING, FLAG, IDENTICAL
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.operators.running import (
    running_max,
    running_min,
    running_total,
    with_running_aggregates,
)
from tallymark.plans.stored import format_batch_label
from tallymark.runtime.scratch import materialize
from tallymark.sources.keyed_table import KeyedTable
from tallymark.sources.parquet import read_output, write_parquet
from tallymark.sources.tables import (
    DELIVERY_ID,
    DETECTION_FEED,
    DETECTION_ID,
    DETECTIONS,
    RECEIVED_AT,
    resolve_output_folder,
    build_schema,
)
from tallymark.streaming.job import MicroBatchJob

_FIRST_DELIVERY_ID = "first_delivery_id"
_REPEAT_NO = "repeat_no"
_LATEST_ARRIVAL = "latest_arrival"
_ID_HISTORY_TYPES = {_FIRST_DELIVERY_ID: LongType(), _REPEAT_NO: LongType()}
_ALERT_SCHEMA = build_schema(
    {
        DELIVERY_ID: LongType(),
        DETECTION_ID: LongType(),
        FLAG: StringType(),
        **_ID_HISTORY_TYPES,
    }
)

# State rows have a null arrival time, so they sort before all new deliveries.
_ARRIVAL_COLUMNS = [RECEIVED_AT, DELIVERY_ID]
_ARRIVAL_TYPE = build_schema(
    {name: DETECTION_FEED.types[name] for name in _ARRIVAL_COLUMNS}
)

# Put the id first for data skipping: stored tables are sorted by key, and micro-batches contain mostly recent ids.
_RECORD_COLUMNS = list(dict.fromkeys([DETECTION_ID, *DETECTIONS.columns]))


class DuplicateAlertStream(MicroBatchJob):
    """Appends an alert for each repeat delivery of an id: ``X`` for an exact duplicate, ``N`` for a conflicting one.

    Within a micro-batch, deliveries are ordered by ``received_at`` and ``delivery_id``. State is stored as one row per
    id and one per distinct record, so even an id with millions of versions is distributed evenly.

    Alerts are never retracted. A delivery that predates one with the same id from an earlier micro-batch would require
    a retraction, so it fails the stream before its micro-batch writes any output.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        landing: str | None = None,
    ):
        super().__init__(spark, data_dir, output, landing)
        ids_schema = build_schema(
            {
                DETECTION_ID: LongType(),
                **_ID_HISTORY_TYPES,
                _LATEST_ARRIVAL: _ARRIVAL_TYPE,
            }
        )
        versions_schema = build_schema({**DETECTIONS.types, DELIVERY_ID: LongType()})
        self._ids = KeyedTable(spark, f"{output}/ids", ids_schema, [DETECTION_ID])
        self._versions = KeyedTable(
            spark, f"{output}/versions", versions_schema, _RECORD_COLUMNS
        )
        self._alerts = f"{output}/alerts"

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        label = format_batch_label(batch_id)
        if self._ids.has(label):
            return
        numbered_df = materialize(self._numbered(batch_df))
        if out_of_order_row := numbered_df.filter("is_overtaken").first():
            raise InputError(
                f"delivery {out_of_order_row[DELIVERY_ID]} landed after a later delivery of detection "
                f"{out_of_order_row[DETECTION_ID]} had been judged; run the stream on a new output folder to judge all anew"
            )
        self._versions.upsert(label, self._new_versions(batch_df))
        new_versions_df = self._versions.written_by(label).select(
            DELIVERY_ID, lit(CONFLICTING).alias(FLAG)
        )

        # Write the alerts first: until the ids are committed, retrying this micro-batch produces the same alerts.
        alerts_df = (
            numbered_df.filter(col(_REPEAT_NO) > 0)
            .join(new_versions_df, DELIVERY_ID, "left")
            .fillna({FLAG: IDENTICAL})
        )
        write_parquet(
            alerts_df.select(_ALERT_SCHEMA.names), f"{self._alerts}/label={label}"
        )
        max_exprs = (F.max(name).alias(name) for name in (_REPEAT_NO, _LATEST_ARRIVAL))
        self._ids.upsert(
            label, numbered_df.groupBy(DETECTION_ID, _FIRST_DELIVERY_ID).agg(*max_exprs)
        )

    def result(self) -> DataFrame:
        return read_output(self.spark, self._alerts, _ALERT_SCHEMA)

    def _new_versions(self, batch_df: DataFrame) -> DataFrame:
        """Return the first delivery of each previously unseen record."""
        timeline_df = self._versions.rows_for(batch_df).unionByName(
            batch_df, allowMissingColumns=True
        )
        first_seen_df = get_top_n_per_group(
            timeline_df,
            DETECTIONS.columns,
            list(map(asc_nulls_first, _ARRIVAL_COLUMNS)),
            1,
        )
        return first_seen_df.dropna(subset=[RECEIVED_AT])

    def _numbered(self, batch_df: DataFrame) -> DataFrame:
        """Annotate each delivery with the first delivery and the number of prior deliveries of its detection id."""
        state_df = self._ids.rows_for(batch_df).select(
            DETECTION_ID,
            col(_FIRST_DELIVERY_ID).alias(DELIVERY_ID),
            (col(_REPEAT_NO) + 1).alias("deliveries"),
            _LATEST_ARRIVAL,
        )
        incoming_df = batch_df.select(
            DETECTION_ID, *_ARRIVAL_COLUMNS, lit(1).alias("deliveries")
        )
        arrival_key = struct(*_ARRIVAL_COLUMNS)
        aggregates = {
            "so_far": running_total(col("deliveries")),
            "first": running_min(arrival_key),
            "judged_up_to": running_max(col(_LATEST_ARRIVAL)),
        }
        timeline_df = state_df.unionByName(incoming_df, allowMissingColumns=True)
        numbered_df = with_running_aggregates(
            timeline_df,
            [DETECTION_ID],
            _ARRIVAL_COLUMNS,
            aggregates,
            sample_from=batch_df,
        )
        return numbered_df.dropna(subset=[RECEIVED_AT]).select(
            DELIVERY_ID,
            DETECTION_ID,
            col("first")[DELIVERY_ID].alias(_FIRST_DELIVERY_ID),
            (col("so_far") - 1).alias(_REPEAT_NO),
            arrival_key.alias(_LATEST_ARRIVAL),
            (arrival_key < col("judged_up_to")).alias("is_overtaken"),
        )


def stream_duplicate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return one alert per repeated detection id, marked identical or conflicting."""
    return DuplicateAlertStream(
        spark, data_dir, resolve_output_folder(spark, data_dir, output)
    ).backfill()
