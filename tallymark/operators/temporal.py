"""Temporal operators: validity periods, as-of lookups, sessionization, gap detection and cross-source matching."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    make_dt_interval,
    row_number,
    sequence,
    struct,
    when,
)

from tallymark.errors import ConfigError
from tallymark.functions.columns import column, columns
from tallymark.functions.times import time_bucket_index
from tallymark.operators.running import (
    WindowFrame,
    running_max,
    running_min,
    running_total,
    with_running_aggregates,
)
from tallymark.operators.skew import route_by_skew

VALID_FROM = "valid_from"

# Time buckets per block. The first and last bucket of each block are shuffled twice.
_PERIODS_PER_BLOCK = 64


def build_validity_periods(
    versions_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 validity periods for ``value_col`` from versions that are unique by key and ``valid_from``.

    A null ``valid_from`` means an unbounded start. Versions whose value is unchanged from the previous one are
    dropped; the rest get ``version_no``, ``valid_to`` (null for the current version) and ``is_current``.
    """
    sample_from = versions_df if sample_from is None else sample_from
    valid_from = col(VALID_FROM)
    previous = col("_previous")
    previous_version_agg = {
        "_previous": running_max(
            struct(valid_from, column(value_col)), WindowFrame.BEFORE
        )
    }
    changes_df = (
        with_running_aggregates(
            versions_df, keys, [VALID_FROM], previous_version_agg, sample_from
        )
        .filter(previous.isNull() | ~previous[value_col].eqNullSafe(column(value_col)))
        .drop("_previous")
    )
    validity_aggs = {
        "version_no": running_total(lit(1)),
        "valid_to": running_min(valid_from, WindowFrame.AFTER),
    }
    return with_running_aggregates(
        changes_df, keys, [VALID_FROM], validity_aggs, sample_from
    ).withColumns(
        {
            "version_no": col("version_no").cast("int"),
            "is_current": col("valid_to").isNull(),
        }
    )


def lookup_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    missing: object = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an as-of join, adding ``value_col`` from the version in effect for each row's key at ``time_col``.

    ``versions_df`` has one row per key and ``valid_from``. A null ``valid_from`` means an unbounded start, and only
    such a version matches a row with a null timestamp. Unmatched rows get ``missing``.

    The inputs are unioned into one timeline rather than joined, so cost scales with the sum of their sizes, not the
    product. ``sample_from`` is sampled for hot keys instead of ``df``; use it when ``df`` is expensive to compute.
    """
    version = col("_version")
    changes_df = versions_df.select(
        *columns(keys),
        col(VALID_FROM).alias("_time"),
        struct(VALID_FROM, column(value_col)).alias("_version"),
    )
    # Versions have a null ``_tie``, so they sort before events with the same timestamp.
    events_df = df.withColumns(
        {"_time": column(time_col), "_tie": F.hash(*columns(df.columns))}
    )
    sample_source_df = (
        (df if sample_from is None else sample_from)
        .select(columns(keys))
        .union(versions_df.select(columns(keys)))
    )
    timeline_df = with_running_aggregates(
        events_df.unionByName(changes_df, allowMissingColumns=True),
        keys,
        ["_time", "_tie"],
        {"_in_force": running_max(version)},
        sample_source_df,
    )
    effective_version = col("_in_force")
    effective_value = when(
        effective_version.isNotNull(), effective_version[value_col]
    ).otherwise(lit(missing))
    return timeline_df.filter(version.isNull()).select(
        *columns(df.columns), effective_value.alias(value_col)
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    count_as: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per session, starting a new session for a key after any gap longer than ``gap_seconds``.

    The result has the keys, ``started_at``, ``ended_at`` and the row count. Rows with a null timestamp are dropped.
    ``sample_from`` is sampled for hot keys instead of ``df``; use it when ``df`` is expensive to compute.
    """
    event_time = column(time_col)
    is_after_gap = _is_after_gap(gap_seconds)

    def merge_spans(spans_df: DataFrame) -> DataFrame:
        running_window = _build_time_ordered_window(keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            _with_previous_end(spans_df, keys)
            .withColumn("_episode", count_if(is_after_gap).over(running_window))
            .groupBy(*columns(keys), "_episode")
            .agg(
                F.min("_start").alias("started_at"),
                F.max("_end").alias("ended_at"),
                F.sum("_rows").alias(count_as),
            )
            .drop("_episode")
        )

    return route_by_skew(
        df.filter(event_time.isNotNull()),
        keys,
        light=lambda non_hot_df: merge_spans(
            non_hot_df.withColumns(
                {"_start": event_time, "_end": event_time, "_rows": lit(1)}
            )
        ),
        heavy=lambda hot_df: merge_spans(
            _aggregate_bucket_spans(hot_df, keys, event_time, gap_seconds)
        ),
        sample_from=sample_from,
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Return the keys, ``silent_from`` and ``silent_until`` for each gap over ``gap_seconds`` between a key's rows."""
    event_time = column(time_col)
    is_after_gap = _is_after_gap(gap_seconds)
    spans_df = _with_previous_end(
        _aggregate_bucket_spans(
            df.filter(event_time.isNotNull()), keys, event_time, gap_seconds
        ),
        keys,
    )
    return spans_df.filter(is_after_gap).select(
        *columns(keys),
        col("_previous_end").alias("silent_from"),
        col("_start").alias("silent_until"),
    )


def find_cross_source_matches(
    df: DataFrame,
    keys: Sequence[str],
    source_col: str,
    time_col: str,
    tolerance_seconds: int,
    other_source_as: str,
) -> DataFrame:
    """Return each row once per other source that has a row with the same keys within ``tolerance_seconds`` of it.

    Rows are compared with each source's time spans in the surrounding buckets rather than pairwise, so cost scales
    with output size even for dense bursts. Rows are shuffled once, in blocks of many buckets; only blocks too large
    for one task need extra shuffles. Null keys, sources and timestamps never match.
    """
    if tolerance_seconds < 1:
        raise ConfigError(
            f"the distance must be at least 1 second, not {tolerance_seconds}"
        )
    bucket = col("_period")
    block_keys = [*keys, "_block"]
    min_block, current_block, max_block = (
        floor((bucket + offset) / _PERIODS_PER_BLOCK) for offset in (-1, 0, 1)
    )
    all_non_null = reduce(
        and_, (value.isNotNull() for value in columns([*keys, source_col, time_col]))
    )
    # Replicate rows in a block's first and last bucket to the adjacent block.
    bucketed_df = (
        df.filter(all_non_null)
        .withColumn("_period", time_bucket_index(column(time_col), tolerance_seconds))
        .withColumn("_block", explode(sequence(min_block, max_block)))
    )
    matches_df = route_by_skew(
        bucketed_df,
        block_keys,
        light=lambda non_hot_df: _match_sources_by_window(
            non_hot_df,
            block_keys,
            source_col,
            column(time_col),
            tolerance_seconds,
            other_source_as,
        ),
        heavy=lambda hot_df: _match_sources_by_join(
            hot_df,
            block_keys,
            source_col,
            column(time_col),
            tolerance_seconds,
            other_source_as,
        ),
    )
    return matches_df.filter(col("_block") == current_block).select(
        columns([*df.columns, other_source_as])
    )


def _match_sources_by_window(
    df: DataFrame,
    keys: Sequence[str],
    source_col: str,
    event_time: Column,
    tolerance_seconds: int,
    other_source_as: str,
) -> DataFrame:
    """Store each source's span on its first row per bucket, then match rows against spans in a three-bucket window."""
    tolerance = make_dt_interval(secs=lit(tolerance_seconds))
    bucket_window = Window.partitionBy(columns([*keys, "_period", source_col])).orderBy(
        event_time
    )
    span_end = F.max(event_time).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    span = struct(
        column(source_col).alias("source"),
        (event_time - tolerance).alias("from"),
        (span_end + tolerance).alias("until"),
    )
    adjacent_window = (
        Window.partitionBy(columns(keys)).orderBy("_period").rangeBetween(-1, 1)
    )
    matching_spans = F.filter(
        "_spans",
        lambda x: (x["source"] != column(source_col))
        & event_time.between(x["from"], x["until"]),
    )
    return (
        df.repartition(*columns(keys))
        .withColumn("_span", when(row_number().over(bucket_window) == 1, span))
        .withColumn("_spans", collect_list("_span").over(adjacent_window))
        .select(
            *columns(df.columns),
            explode(array_distinct(matching_spans["source"])).alias(other_source_as),
        )
    )


def _match_sources_by_join(
    df: DataFrame,
    keys: Sequence[str],
    source_col: str,
    event_time: Column,
    tolerance_seconds: int,
    other_source_as: str,
) -> DataFrame:
    """Join rows to each source's time coverage of their bucket, without sending all rows of a key to one task."""
    offset = col("_step")
    tolerance = make_dt_interval(secs=lit(tolerance_seconds))
    coverage_df = (
        _aggregate_bucket_spans(df, [*keys, source_col], event_time, tolerance_seconds)
        .withColumn("_step", explode(lit([-1, 0, 1])))
        .groupBy(
            *columns(keys),
            (col("_period") + offset).alias("_period"),
            column(source_col).alias(other_source_as),
        )
        .agg(
            F.max(when(offset >= 0, col("_end") + tolerance)).alias("_until"),
            F.min(when(offset < 0, col("_start") - tolerance)).alias("_from"),
        )
    )
    joined_df = df.join(coverage_df, [*keys, "_period"])
    is_covered = (event_time <= col("_until")) | (event_time >= col("_from"))
    return joined_df.filter(
        is_covered & (column(source_col) != column(other_source_as))
    ).select(columns([*df.columns, other_source_as]))


def _aggregate_bucket_spans(
    df: DataFrame, keys: Sequence[str], event_time: Column, gap_seconds: int
) -> DataFrame:
    """Aggregate each key's rows into time buckets of ``gap_seconds``, which are too short to contain a gap.

    The output size per key is bounded by the time range, regardless of the key's row count.
    """
    buckets = df.groupBy(
        *columns(keys), time_bucket_index(event_time, gap_seconds).alias("_period")
    )
    return buckets.agg(
        F.min(event_time).alias("_start"),
        F.max(event_time).alias("_end"),
        count("*").alias("_rows"),
    )


def _build_time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(columns(keys)).orderBy("_start")


def _with_previous_end(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return spans_df.withColumn(
        "_previous_end", lag("_end").over(_build_time_ordered_window(keys))
    )


def _is_after_gap(gap_seconds: int) -> Column:
    if gap_seconds < 1:
        raise ConfigError(f"the gap must be at least 1 second, not {gap_seconds}")
    return col("_start") - col("_previous_end") > make_dt_interval(
        secs=lit(gap_seconds)
    )
