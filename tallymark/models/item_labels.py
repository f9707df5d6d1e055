"""Predict the item of unlabelled detections.

A camera's own history is the strongest signal, and its location's item distribution acts as a prior while that history
is short. A camera without history falls back to its location's most frequent item, and an unknown location to the
most frequent item overall.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct

from tallymark.functions.times import timestamp_ntz_literal
from tallymark.models import DEFAULT_CUTOFF
from tallymark.operators.lookup import Master
from tallymark.operators.relational import COUNT, count_by, sum_by
from tallymark.operators.skew import with_group_aggregates
from tallymark.plans.network import valid_detections
from tallymark.runtime.scratch import materialize
from tallymark.sources.tables import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTION_ID,
    ITEM,
    LOCATION_ID,
)

# Weight of the location prior, as a pseudo-count of detections per camera.
_LOCATION_WEIGHT = 20.0


def missing_item_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict an item for every unlabelled valid detection and, to measure accuracy, for all from ``cutoff`` on."""
    return predict_item_labels(materialize(valid_detections(spark, data_dir)), cutoff)


def predict_item_labels(detections_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled detections before ``cutoff`` and return ``predicted_item`` for unlabelled and later ones."""
    is_before_cutoff = col(DETECTED_AT) < timestamp_ntz_literal(cutoff)
    is_labelled = col(ITEM).isNotNull()
    counts_df = materialize(
        _counts_with_location_shares(
            detections_df.filter(is_before_cutoff & is_labelled)
        )
    )

    prior = _LOCATION_WEIGHT * col("location_share")
    camera_best_df = counts_df.groupBy(LOCATION_ID, CAMERA_ID).agg(
        _best(col(COUNT) + prior).alias("camera_choice")
    )
    location_best_df = counts_df.groupBy(LOCATION_ID).agg(
        _best(prior).alias("location_choice")
    )
    most_frequent_item = (
        sum_by(counts_df, [ITEM]).agg(_best(col(COUNT))[ITEM]).first()[0]
    )

    inference_df = detections_df.filter(~is_labelled | ~is_before_cutoff)
    scored_df = Master(camera_best_df, [LOCATION_ID, CAMERA_ID]).lookup(inference_df)
    scored_df = Master(location_best_df, [LOCATION_ID]).lookup(
        scored_df, sample_from=inference_df
    )
    # The location's top item is a candidate even if the camera has never detected it.
    prediction = coalesce(
        least("camera_choice", "location_choice")[ITEM], lit(most_frequent_item)
    )
    return scored_df.select(DETECTION_ID, ITEM, prediction.alias("predicted_item"))


def _counts_with_location_shares(training_df: DataFrame) -> DataFrame:
    """Return the ``count`` per location, camera and item, with the item's share of the location total."""
    counts_df = materialize(count_by(training_df, [LOCATION_ID, CAMERA_ID, ITEM]))
    totals_df = with_group_aggregates(
        counts_df, [LOCATION_ID], {"at_location": F.sum(COUNT)}
    )
    totals_df = with_group_aggregates(
        totals_df, [LOCATION_ID, ITEM], {"of_item": F.sum(COUNT)}, sample_from=counts_df
    )
    return totals_df.select(
        *counts_df.columns,
        (col("of_item") / col("at_location")).alias("location_share")
    )


def _best(score: Column) -> Column:
    """Select the highest-scoring item, breaking ties by ascending name, as a struct that sorts best first."""
    return F.min(struct((-score).alias("penalty"), ITEM))
