"""Test running aggregates, validity periods, as-of lookups, sessions and gaps against plain Python equivalents."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit

from tallymark import ConfigError
from tallymark.operators.running import (
    WindowFrame,
    running_max,
    running_min,
    running_total,
    with_running_aggregates,
)
from tallymark.operators.temporal import (
    find_cross_source_matches,
    sessionize,
    find_gaps,
    lookup_as_of,
    build_validity_periods,
)
from tests.support import (
    at,
    to_multiset,
    largest_partition_share,
    get_physical_plan,
    table,
)

# Row count per key. Two of the three are treated as hot keys at scale.
SIZES = {None: 40, 1: 25, 2: 3}


def test_running_aggregates(spark, either_route):
    rng, rows, expected = random.Random(0), [], []
    for key, size in SIZES.items():
        values = [
            rng.choice([None, None, *range(-3, 4)]) if position > 20 else None
            for position in range(size)
        ]
        for position, value in enumerate(values):
            through_current, preceding, following = (
                [x for x in window if x is not None]
                for window in (
                    values[: position + 1],
                    values[:position],
                    values[position + 1 :],
                )
            )
            rows.append((key, position, value))
            total = sum(through_current) if through_current else None
            expected.append(
                (
                    *rows[-1],
                    total,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )

    value = col("value")
    aggregates = {
        "a": running_total(value),
        "b": running_max(value, WindowFrame.BEFORE),
        "c": running_min(value, WindowFrame.AFTER),
    }
    df = table(spark, rng.sample(rows, len(rows)), "key int, position int, value int")
    assert to_multiset(
        with_running_aggregates(df, ["key"], ["position"], aggregates)
    ) == to_multiset(expected)


def test_running_total_spreads_hot_key_across_partitions(spark, at_scale):
    df = spark.range(4_000).withColumn("key", lit(0))
    numbered_df = with_running_aggregates(
        df, ["key"], ["id"], {"number": running_total(lit(1))}
    )
    assert largest_partition_share(numbered_df) < 0.4
    assert numbered_df.filter("number = id + 1").count() == 4_000


@pytest.fixture(scope="module")
def versions():
    rng = random.Random(1)
    starts = {
        key: [None] * (key != 1) + [at(10 * step) for step in range(1, size)]
        for key, size in SIZES.items()
    }
    return [
        (key, start, rng.choice([None, "a", "b"]))
        for key in starts
        for start in starts[key]
    ]


@pytest.fixture
def versions_frame(spark, versions):
    return table(
        spark, versions[::-1], "key int, valid_from timestamp_ntz, name string"
    )


def test_validity_periods_drop_unchanged_versions_and_are_contiguous(
    versions, versions_frame, either_route
):
    changes = [
        next(group) for _, group in groupby(versions, key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for key in SIZES:
        history = [row for row in changes if row[0] == key]
        ends = [start for _, start, _ in history[1:]] + [None]
        expected += [
            (*row, version, end, end is None)
            for version, (row, end) in enumerate(zip(history, ends), 1)
        ]
    assert to_multiset(
        build_validity_periods(versions_frame, ["key"], "name")
    ) == to_multiset(expected)


def test_lookup_as_of_returns_effective_version(
    spark, versions, versions_frame, either_route
):
    def name_as_of(key, time):
        names = [
            name
            for k, start, name in versions
            if k == key and (not start or (time and start <= time))
        ]
        return names[-1] if names else "none"

    rows = [
        (key, time)
        for key in (*SIZES, 9)
        for time in [None, *map(at, range(0, 450, 5))]
    ] * 2
    df = table(spark, rows, "key int, time timestamp_ntz")
    result_df = lookup_as_of(
        df, versions_frame, ["key"], "time", "name", missing="none"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, name_as_of(*row)) for row in rows
    )


@pytest.fixture(scope="module")
def runs():
    """Generate timestamps for each key, grouped into sessions separated by gaps of more than 30 seconds."""
    rng, sessions = random.Random(2), {}
    for key, size in SIZES.items():
        seconds, sessions[key] = 0, [[at(0)]]
        for gap in rng.choices([0, 1, 29, 30, 30, 30.000001, 59, 600], k=size - 1):
            seconds += gap
            if gap > 30:
                sessions[key].append([])
            sessions[key][-1].append(at(seconds))
    return sessions


@pytest.fixture
def sightings(spark, runs):
    rows = [(key, time) for key in runs for session in runs[key] for time in session]
    return table(
        spark, [*rows[::-1], (1, None), (9, None)], "key int, time timestamp_ntz"
    )


def test_sessionize_splits_only_when_gap_exceeds_threshold(
    sightings, runs, either_route
):
    expected = [
        (key, session[0], session[-1], len(session))
        for key in runs
        for session in runs[key]
    ]
    assert to_multiset(
        sessionize(sightings, ["key"], "time", 30, "rows")
    ) == to_multiset(expected)


def test_find_gaps_returns_intervals_between_sessions(sightings, runs):
    expected = [
        (key, earlier[-1], later[0])
        for key in runs
        for earlier, later in pairwise(runs[key])
    ]
    assert to_multiset(find_gaps(sightings, ["key"], "time", 30)) == to_multiset(
        expected
    )


def test_sessionize_requires_positive_gap(sightings):
    with pytest.raises(ConfigError):
        sessionize(sightings, ["key"], "time", 0, "rows")


@pytest.mark.parametrize("seconds", [1, 5])
def test_finds_cross_source_matches_across_time_buckets_and_blocks(
    spark, either_route, seconds
):
    rng = random.Random(3)
    offsets = (0, 0, 0.000001, 0.5)
    alternating_rows = [(1, step % 2, at(step * seconds)) for step in range(140)]
    random_rows = [
        (
            rng.choice([None, 2, 2, 3]),
            rng.choice([None, 1, 2, 3]),
            at(rng.randrange(span) + rng.choice(offsets)),
        )
        for span in (3 * seconds, 140 * seconds, 3_000 * seconds)
        for _ in range(150)
    ]
    rows = [*alternating_rows, *random_rows, *random_rows[:20], (2, 1, None)]
    non_null_rows = [row for row in rows if None not in row]

    def find_matching_sources(key, source, time):
        nearby = (
            row
            for row in non_null_rows
            if row[0] == key and abs((row[2] - time).total_seconds()) <= seconds
        )
        return {row[1] for row in nearby} - {source}

    df = table(spark, rows, "key int, source int, time timestamp_ntz")
    result_df = find_cross_source_matches(
        df, ["key"], "source", "time", seconds, "other"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, other) for row in non_null_rows for other in find_matching_sources(*row)
    )


def test_cross_source_matching_uses_one_shuffle(spark):
    df = table(
        spark, [(1, 1, at(0)), (1, 2, at(1))], "key int, source int, time timestamp_ntz"
    )
    assert (
        get_physical_plan(
            find_cross_source_matches(df, ["key"], "source", "time", 5, "other")
        ).count("Exchange")
        == 1
    )
