"""Estimate the probability that a detection is resent, which indicates how stable recent counts are.

Resend behaviour is device-specific. Each camera's rate is smoothed towards its model's rate, and each model's rate
towards the global rate, so that new cameras and rare models fall back to a prior.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallymark.functions.text import normal_form
from tallymark.functions.times import timestamp_ntz_literal
from tallymark.models import DEFAULT_CUTOFF
from tallymark.operators.duplicates import deduplicate_with_count
from tallymark.operators.lookup import Master
from tallymark.operators.relational import sum_by
from tallymark.plans.network import EARLIEST_DETECTION, load_camera_master
from tallymark.runtime.scratch import materialize
from tallymark.sources.tables import (
    CAMERA_ID,
    CAMERA_MODEL,
    DETECTED_AT,
    DETECTION_ID,
    DETECTIONS,
)

# Pseudo-count of resends. A prior's effective sample size is this value divided by the prior rate.
_PRIOR_RESENDS = 5.0


def duplicate_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the resend ``risk`` and the actual outcome of each valid detection from ``cutoff`` on."""
    return predict_resend_risks(
        DETECTIONS.read(spark, data_dir), load_camera_master(spark, data_dir), cutoff
    )


def predict_resend_risks(
    detections_df: DataFrame, cameras: Master, cutoff: date
) -> DataFrame:
    """Estimate resend rates from ids first seen before ``cutoff`` and apply them to later ids."""
    labelled_df = materialize(
        deduplicate_with_count(detections_df, EARLIEST_DETECTION, "records")
        .dropna(subset=[DETECTED_AT])
        .select(
            DETECTION_ID,
            CAMERA_ID,
            (col("records") > 1).alias("was_duplicated"),
            (col(DETECTED_AT) < timestamp_ntz_literal(cutoff)).alias("is_past"),
        )
    )
    camera_rates = Master(
        materialize(_estimate_camera_rates(labelled_df, cameras)), [CAMERA_ID]
    )
    return camera_rates.lookup(labelled_df.filter(~col("is_past"))).select(
        DETECTION_ID, "was_duplicated", "risk"
    )


def _estimate_camera_rates(labelled_df: DataFrame, cameras: Master) -> DataFrame:
    """Estimate the ``risk`` of every camera in ``labelled_df``, using only detections before the cutoff."""
    is_before_cutoff = col("is_past")
    count_exprs = count_if(is_before_cutoff).alias("seen"), count_if(
        is_before_cutoff & col("was_duplicated")
    ).alias("resent")
    detection_count, resent_count = labelled_df.agg(*count_exprs).first()
    global_rate = lit((resent_count + 1) / (detection_count + 2))

    camera_counts_df = cameras.lookup(
        labelled_df.groupBy(CAMERA_ID).agg(*count_exprs), take=[CAMERA_MODEL]
    )
    camera_counts_df = camera_counts_df.withColumn(
        CAMERA_MODEL, normal_form(col(CAMERA_MODEL))
    )
    model_counts_df = sum_by(camera_counts_df, [CAMERA_MODEL], ["seen", "resent"])
    model_rates = Master(
        model_counts_df.select(
            CAMERA_MODEL, _smoothed_rate(global_rate).alias("model_rate")
        ),
        [CAMERA_MODEL],
    )
    return model_rates.lookup(camera_counts_df).select(
        CAMERA_ID, _smoothed_rate(col("model_rate")).alias("risk")
    )


def _smoothed_rate(prior: Column) -> Column:
    return (col("resent") + _PRIOR_RESENDS) / (col("seen") + _PRIOR_RESENDS / prior)
