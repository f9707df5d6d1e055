"""Data quality gate that validates daily feed batches before they are published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, when
from pyspark.sql.types import StringType

from tallymark.errors import ConfigError
from tallymark.jobs.feed import list_batch_numbers
from tallymark.operators.lookup import Master
from tallymark.operators.skew import with_group_aggregates
from tallymark.sources.commit_log import Commit, CommitLog
from tallymark.sources.parquet import create_empty_df, write_parquet
from tallymark.sources.tables import (
    BATCH_NO,
    CAMERA_ID,
    DELIVERY_ID,
    DETECTED_AT,
    DETECTION_FEED,
    DETECTION_ID,
    ITEM,
    LOCATION_ID,
    LOCATIONS,
    resolve_output_folder,
    build_schema,
)

OUTCOME = "outcome"

_VALIDATED_SCHEMA = build_schema(
    {**DETECTION_FEED.types, "faults": StringType(), OUTCOME: StringType()}
)


class ValidatedFeed:
    """Validated deliveries stored in ``folder``, partitioned as ``run=N/batch_no=N/outcome=NAME``.

    A commit log maps each batch to its run, so all outcomes of a batch are published or replaced atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def publish(self, validated_df: DataFrame, batches: Sequence[int] = ()) -> None:
        """Publish ``validated_df``, replacing the given ``batches``, or all batches if none are given."""
        commit_number = self._log.next_number()
        written_df = write_parquet(
            validated_df, f"{self._folder}/run={commit_number}", [BATCH_NO, OUTCOME]
        )
        retained_entries = [
            (batch, run)
            for batch, run in self._log.state([])
            if batches and batch not in batches
        ]
        self._log.append(
            Commit(
                commit_number,
                None,
                retained_entries
                + [(batch, commit_number) for batch in list_batch_numbers(written_df)],
            )
        )

    def read(self) -> DataFrame:
        """Return all deliveries with ``faults`` and ``outcome``. Filtering on ``outcome`` prunes partitions."""
        partition_paths = [
            f"{self._folder}/run={run}/{BATCH_NO}={batch}"
            for batch, run in self._log.state([])
        ]
        if not partition_paths:
            return create_empty_df(self._spark, _VALIDATED_SCHEMA)
        reader = self._spark.read.schema(_VALIDATED_SCHEMA).option(
            "basePath", self._folder
        )
        return reader.parquet(*partition_paths).select(_VALIDATED_SCHEMA.names)


def feed_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    allowed_share: float = 0.2,
    batches: Sequence[int] = (),
) -> DataFrame:
    """Publish valid deliveries, quarantine invalid ones, and hold a camera's batch if its error rate is too high.

    If ``batches`` is given, only those batches are validated and replaced.
    """
    feed_df = DETECTION_FEED.read(spark, data_dir)
    validated_feed = ValidatedFeed(
        spark, resolve_output_folder(spark, data_dir, output)
    )
    selected_df = feed_df.filter(col(BATCH_NO).isin(*batches)) if batches else feed_df
    validated_feed.publish(
        validate_deliveries(
            selected_df, LOCATIONS.read(spark, data_dir), allowed_share
        ),
        batches,
    )
    return validated_feed.read().select(
        DELIVERY_ID, BATCH_NO, CAMERA_ID, "faults", OUTCOME
    )


def validate_deliveries(
    deliveries_df: DataFrame, locations_df: DataFrame, allowed_share: float
) -> DataFrame:
    """Add ``faults`` (a comma-separated list of failed checks) and ``outcome`` to each delivery.

    A delivery is ``quarantined`` if it fails any check. Otherwise it is ``held`` if more than ``allowed_share`` of its
    camera's deliveries in that batch are invalid, and ``published`` if not.
    """
    if not 0 <= allowed_share <= 1:
        raise ConfigError(
            f"the allowed share must lie between 0 and 1, not {allowed_share}"
        )
    ids_df = locations_df.select(LOCATION_ID)
    joined_df = Master(ids_df.distinct(), [LOCATION_ID], sized_by=ids_df).lookup(
        deliveries_df, matched_as="is_located"
    )
    fault_conditions = {
        "no_id": col(DETECTION_ID).isNull(),
        "no_item": col(ITEM).isNull() | (col(ITEM) == ""),
        "no_time": col(DETECTED_AT).isNull(),
        "unknown_location": ~col("is_located"),
    }
    checked_df = joined_df.withColumn(
        "faults",
        concat_ws(
            ",",
            *(when(condition, name) for name, condition in fault_conditions.items()),
        ),
    )
    is_invalid = col("faults") != ""
    aggregates = {"faulty_share": avg(is_invalid.cast("int"))}
    with_error_rate_df = with_group_aggregates(
        checked_df, [BATCH_NO, CAMERA_ID], aggregates, sample_from=deliveries_df
    )
    exceeds_threshold = col("faulty_share") > allowed_share
    outcome = (
        when(is_invalid, "quarantined")
        .when(exceeds_threshold, "held")
        .otherwise("published")
    )
    return with_error_rate_df.select(
        *deliveries_df.columns, "faults", outcome.alias(OUTCOME)
    )
