"""Forecast daily detection counts per location.

Each location has one baseline for working days and one for weekends. Both are exponentially weighted means with
optional capping of single-day spikes. For locations with few detections, both shrink towards the location's mean.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    least,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tallymark.models import DEFAULT_CUTOFF
from tallymark.operators.relational import COUNT
from tallymark.plans.network import count_daily_by_location, valid_detections
from tallymark.runtime.scratch import materialize
from tallymark.sources.tables import LOCATION_ID

SPIKE_CAP = 3.0

_HALF_LIFE_DAYS = 28

# Number of detections at which a day type's own mean has the same weight as the location's overall mean.
_PRIOR_DETECTIONS = 20.0

_SATURDAY = 5


def location_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    days: int = 7,
    spike_cap: float = SPIKE_CAP,
) -> DataFrame:
    """Return forecast and actual valid detection counts per location for ``days`` days from ``cutoff``.

    In training, daily counts are capped at ``spike_cap`` times the location's mean over active days; 0 disables this.
    """
    daily_df = count_daily_by_location(
        valid_detections(spark, data_dir).dropna(subset=[LOCATION_ID])
    )
    return forecast_volumes(materialize(daily_df), cutoff, days, spike_cap)


def forecast_volumes(
    daily_df: DataFrame, cutoff: date, days: int, spike_cap: float = SPIKE_CAP
) -> DataFrame:
    """Return one row per forecast day for each location with a ``count`` in ``daily_df`` before ``cutoff``."""
    day = col("day")
    horizon = lit([cutoff + timedelta(days=offset) for offset in range(days)])
    forecasts_df = _estimate_baselines(
        daily_df.filter(day < cutoff), spike_cap
    ).withColumn("day", explode(horizon))
    return forecasts_df.join(
        daily_df.filter(day >= cutoff), [LOCATION_ID, "day"], "left"
    ).select(
        LOCATION_ID,
        day,
        zeroifnull(COUNT).alias("actual"),
        when(_is_weekend(day), col("weekend"))
        .otherwise(col("working_day"))
        .alias("forecast"),
    )


def _estimate_baselines(history_df: DataFrame, spike_cap: float) -> DataFrame:
    """Estimate each location's expected count on a ``working_day`` and on a ``weekend`` day."""
    day = col("day")
    latest_day = lit(history_df.agg(F.max(day)).first()[0]).cast("date")
    weight = F.pow(0.5, datediff(latest_day, day) / _HALF_LIFE_DAYS)
    day_types = {"working_day": ~_is_weekend(day), "weekend": _is_weekend(day)}

    def sum_by_day_type(amount: Column) -> list[Column]:
        return [
            zeroifnull(F.sum(when(condition, amount))).alias(day_type)
            for day_type, condition in day_types.items()
        ]

    # If any location reported on a day, locations without a row for that day are treated as having a count of 0.
    weighted_day_counts = (
        history_df.select(day).distinct().agg(*sum_by_day_type(weight)).first().asDict()
    )

    cap = (
        spike_cap * avg(COUNT).over(Window.partitionBy(LOCATION_ID))
        if spike_cap > 0
        else col(COUNT)
    )
    capped_df = history_df.withColumn("amount", weight * least(col(COUNT), cap))
    totals_df = capped_df.groupBy(LOCATION_ID).agg(*sum_by_day_type(col("amount")))

    overall_mean = try_divide(
        col("working_day") + col("weekend"), lit(sum(weighted_day_counts.values()))
    )
    baselines = {
        day_type: overall_mean
        * (col(day_type) + _PRIOR_DETECTIONS)
        / (overall_mean * days + _PRIOR_DETECTIONS)
        for day_type, days in weighted_day_counts.items()
    }
    return totals_df.withColumns(baselines)


def _is_weekend(day: Column) -> Column:
    return weekday(day) >= _SATURDAY
