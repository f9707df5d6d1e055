"""Discover the scenarios that produce conflicting duplicates.

Each record that differs from the valid record for its id is classified by the changes to four fields: time, item,
camera and location. Every observed combination of changes is a scenario, so a new failure mode appears as a new row
without having to be defined in advance.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallymark.functions.ordering import ascending, descending
from tallymark.functions.text import normal_form
from tallymark.functions.times import seconds_between
from tallymark.operators.lookup import Master
from tallymark.operators.ranking import get_top_n_per_group
from tallymark.operators.relational import count_by, sum_by
from tallymark.operators.skew import with_group_aggregates
from tallymark.plans.network import EARLIEST_DETECTION, load_camera_master
from tallymark.runtime.scratch import materialize
from tallymark.sources.tables import (
    CAMERA_ID,
    CAMERA_MODEL,
    DETECTED_AT,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION_ID,
)

_PLACEHOLDER_ID = 0
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_YEAR = 365 * 24 * _SECONDS_PER_HOUR

# Delay labels, keyed by exclusive upper bound in seconds.
_DELAY_LABELS = {
    1: "under a second later",
    60: "seconds later",
    _SECONDS_PER_HOUR: "minutes later",
    24 * _SECONDS_PER_HOUR: "hours later",
}


def duplicate_scenario_discovery(
    spark: SparkSession, data_dir: str, examples: int = 3
) -> DataFrame:
    """Return duplicate conflict scenarios, largest first, each with its most frequent camera model and examples."""
    return discover_scenarios(
        DETECTIONS.read(spark, data_dir), load_camera_master(spark, data_dir), examples
    )


def discover_scenarios(
    detections_df: DataFrame, cameras: Master, examples: int
) -> DataFrame:
    """Return one row per scenario. There are at most a few hundred scenarios, regardless of input size.

    ``row_count`` and ``detection_count`` count the scenario's conflicting rows and their distinct ids, and ``share``
    is its fraction of all conflicting rows. ``top_model_share`` is the fraction of its rows sent by
    ``top_camera_model``. ``examples`` is a JSON list of paired valid and rejected records.
    """
    conflicts_df = materialize(_classify_conflicts(detections_df, cameras))
    scenarios_df = conflicts_df.groupBy("scenario").agg(
        F.sum("copies").alias("row_count"),
        count_distinct(struct(DETECTION_ID)).alias("detection_count"),
        count_distinct(CAMERA_ID).alias("camera_count"),
    )
    model_counts_df = sum_by(conflicts_df, ["scenario", CAMERA_MODEL], ["copies"])
    top_models_df = get_top_n_per_group(
        model_counts_df,
        ["scenario"],
        [*descending("copies"), *ascending(CAMERA_MODEL)],
        1,
    )
    summary_df = scenarios_df.join(top_models_df, "scenario").join(
        _collect_examples(conflicts_df, examples), "scenario", "left"
    )

    row_count = col("row_count")
    rank_window = Window.orderBy(desc("row_count"), "scenario")
    total_rows = F.sum(row_count).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return summary_df.select(
        row_number().over(rank_window).alias("scenario_no"),
        *scenarios_df.columns,
        (row_count / total_rows).alias("share"),
        col(CAMERA_MODEL).alias("top_camera_model"),
        (col("copies") / row_count).alias("top_model_share"),
        "examples",
    )


def _classify_conflicts(detections_df: DataFrame, cameras: Master) -> DataFrame:
    """Return each version that differs from the ``valid`` record for its id, with its ``copies`` and ``scenario``."""
    record = EARLIEST_DETECTION.record(DETECTIONS.columns)
    with_valid_df = with_group_aggregates(
        detections_df, [DETECTION_ID], {"valid": EARLIEST_DETECTION.best(record)}
    )
    versions_df = count_by(
        with_valid_df.filter(record != col("valid")), with_valid_df.columns, "copies"
    )
    camera_columns = {CAMERA_MODEL: CAMERA_MODEL, LOCATION_ID: "registered_location"}
    versions_df = cameras.lookup(
        versions_df, take=camera_columns, sample_from=detections_df
    )

    changes = concat_ws(
        ", ",
        _describe_time_change(),
        _describe_item_change(),
        _describe_camera_change(),
        _describe_location_change(),
    )
    scenario = (
        when(col(DETECTION_ID).isNull(), "unrelated records without an id")
        .when(
            col(DETECTION_ID) == _PLACEHOLDER_ID,
            "unrelated records under the placeholder id",
        )
        .otherwise(changes)
    )
    return versions_df.withColumns(
        {"scenario": scenario, CAMERA_MODEL: normal_form(col(CAMERA_MODEL))}
    )


def _collect_examples(conflicts_df: DataFrame, examples: int) -> DataFrame:
    example_columns = EARLIEST_DETECTION.order_by
    sample_order = ascending(xxhash64(*DETECTIONS.columns), *DETECTIONS.columns)
    valid_record = struct(*(col("valid")[name].alias(name) for name in example_columns))
    example = struct(
        DETECTION_ID,
        valid_record.alias("valid"),
        struct(*example_columns).alias("rejected"),
    )
    sampled_df = get_top_n_per_group(conflicts_df, ["scenario"], sample_order, examples)
    return sampled_df.groupBy("scenario").agg(
        to_json(sort_array(collect_list(example))).alias("examples")
    )


def _describe_column_change(
    column_name: str, display_name: str, change: Column
) -> Column:
    """Describe a column as dropped, filled in or otherwise ``change``; return null if it is unchanged."""
    value = col(column_name)
    valid_value = col("valid")[column_name]
    description = (
        when(value.isNull(), "dropped")
        .when(valid_value.isNull(), "filled in")
        .otherwise(change)
    )
    return when(
        ~value.eqNullSafe(valid_value), concat(lit(f"{display_name} "), description)
    )


def _describe_time_change() -> Column:
    delay = seconds_between(col("valid")[DETECTED_AT], col(DETECTED_AT))
    change = when(delay > _SECONDS_PER_YEAR, "corrected after a clock reset").when(
        delay % _SECONDS_PER_HOUR == 0, "shifted by whole hours"
    )
    for upper_bound, description in _DELAY_LABELS.items():
        change = change.when(delay < upper_bound, description)
    return _describe_column_change(DETECTED_AT, "time", change.otherwise("days later"))


def _describe_item_change() -> Column:
    is_same_label = normal_form(col(ITEM)) == normal_form(col("valid")[ITEM])
    return _describe_column_change(
        ITEM, "item", when(is_same_label, "respelled").otherwise("relabelled")
    )


def _describe_camera_change() -> Column:
    is_same_location = col("registered_location") == col("valid")[LOCATION_ID]
    return _describe_column_change(
        CAMERA_ID,
        "camera",
        when(is_same_location, "changed to a neighbour").otherwise("changed"),
    )


def _describe_location_change() -> Column:
    is_registered = col("registered_location") == col(LOCATION_ID)
    return _describe_column_change(
        LOCATION_ID,
        "location",
        when(is_registered, "changed to the camera's own").otherwise("changed"),
    )
