"""Tests for aggregation and ranking jobs against hand-computed results."""

from datetime import date
from functools import partial

from tallymark.jobs import analysis, reports
from tests.odd_tables import build_detections
from tests.support import at, to_multiset

SECONDS_PER_DAY = 86_400
LOCATIONS = [(1, "Quay"), (2, "Quay"), (3, None), (4, "not found")]


def test_hourly_counts_truncate_timestamps_and_exclude_null_items_only_from_distinct_count(
    run_on,
):
    timestamps = [at(0), at(3_599.999999), at(1), at(3_600), None]
    detections = build_detections(
        *zip([1, 2, 1, 1, 1], [7] * 5, ["car", "bus", None, None, "car"], timestamps)
    )
    assert run_on(
        analysis.camera_hourly_counts, detections=detections, locations=LOCATIONS
    ) == to_multiset(
        [
            ("Quay", 7, at(0), 3, 2),
            ("Quay", 7, at(3_600), 1, 0),
            ("Quay", 7, None, 1, 1),
        ]
    )


def test_ranking_uses_same_tiebreak_in_both_directions_and_groups_not_found_locations(
    run_on,
):
    pairs = [(1, "car"), (1, None), (3, "car"), (4, "van"), (9, "van")]
    detections = build_detections(
        *((location, 1, item, at(0)) for location, item in pairs)
    )
    assert run_on(
        analysis.location_item_ranking, detections=detections, locations=LOCATIONS
    ) == to_multiset(
        [
            ("not found", "van", 2, 1, 4),
            ("Quay", "car", 1, 2, 1),
            ("Quay", None, 1, 3, 2),
            (None, "car", 1, 4, 3),
        ]
    )


def test_previous_rank_is_null_after_missing_week(run_on):
    offsets = {
        "bus": [0, 7 * SECONDS_PER_DAY - 1, 14 * SECONDS_PER_DAY],
        "car": [0, 7 * SECONDS_PER_DAY],
    }
    rows = [(1, 1, item, at(offset)) for item in offsets for offset in offsets[item]]
    actual = run_on(
        analysis.weekly_rank_movers,
        detections=build_detections(*rows, (1, 1, "car", None)),
        locations=LOCATIONS,
    )
    assert actual == to_multiset(
        [
            (date(2025, 3, 3), "Quay", "bus", 2, 1, None, None),
            (date(2025, 3, 3), "Quay", "car", 1, 2, None, None),
            (date(2025, 3, 10), "Quay", "car", 1, 1, 2, 1),
            (date(2025, 3, 17), "Quay", "bus", 1, 1, None, None),
        ]
    )


def test_grouping_level_distinguishes_subtotals_from_null_values(run_on):
    detections = build_detections(
        (1, 7, "car", None),
        (2, 8, "car", None),
        (1, 7, None, None),
        (3, None, "car", None),
    )
    assert run_on(
        analysis.location_item_subtotals, detections=detections, locations=LOCATIONS
    ) == to_multiset(
        [
            ("pair", "Quay", "car", 2, 2),
            ("pair", "Quay", None, 1, 1),
            ("pair", None, "car", 1, 0),
            ("location", "Quay", None, 3, 2),
            ("location", None, None, 1, 0),
            ("item", None, "car", 3, 2),
            ("item", None, None, 1, 1),
            ("total", None, None, 4, 2),
        ]
    )


def test_spike_requires_twenty_detections_three_active_days_and_more_than_triple_the_mean(
    run_on,
):
    daily_counts = {
        None: {1: 1, 2: 1, 7: 1, 8: 20},
        2: {1: 1, 2: 1, 7: 1, 8: 19},
        3: {0: 1, 2: 1, 7: 1, 8: 20},
        4: {1: 7, 2: 7, 7: 7, 8: 21},
        5: {1: 7, 2: 7, 7: 7, 8: 22},
    }
    location_days = [
        (location, day)
        for location, counts in daily_counts.items()
        for day in counts
        for _ in range(counts[day])
    ]
    detections = build_detections(
        *(
            (location, 1, "car", at(day * SECONDS_PER_DAY))
            for location, day in location_days
        )
    )
    assert run_on(
        analysis.location_volume_spikes, detections=detections
    ) == to_multiset(
        [(None, date(2025, 3, 11), 20, 3, 3), (5, date(2025, 3, 11), 22, 21, 3)]
    )


def test_numeric_and_lexicographic_rankings_differ(run_on):
    detections = build_detections(
        *((1, 1, item, at(0)) for item in ["car"] * 10 + ["bus"] * 9 + ["van"] * 2)
    )
    actual = run_on(
        partial(reports.report_order_comparison, limit=2),
        detections=detections,
        locations=LOCATIONS,
    )
    assert actual == to_multiset(
        [
            ("Quay", "car", 10, 1, None),
            ("Quay", "bus", 9, 2, 1),
            ("Quay", "van", 2, None, 2),
        ]
    )


def test_merged_label_report_groups_by_normalized_label(run_on):
    detections = build_detections(
        *(
            (1, 1, item, at(0))
            for item in ["bus", "bus", "car", "Car", " CAR\t", "É", "é", None]
        )
    )
    actual = run_on(
        partial(reports.merged_label_report, limit=4),
        detections=detections,
        locations=LOCATIONS,
    )
    assert actual == to_multiset(
        [
            ("Quay", "car", 3, 1),
            ("Quay", "bus", 2, 2),
            ("Quay", "É", 1, 3),
            ("Quay", "é", 1, 4),
        ]
    )
