"""Tests for camera fault detection jobs against hand-computed results."""

from functools import partial

from tallymark.jobs.cameras import (
    camera_clock_faults,
    camera_location_mismatches,
    camera_outages,
    camera_view_overlaps,
)
from tests.odd_tables import build_detections
from tests.support import at, to_multiset

HOUR, DAY = 3_600, 86_400


def seen(camera_id, *offsets):
    return [
        (1, camera_id, "car", None if offset is None else at(offset))
        for offset in offsets
    ]


def test_outages_are_gaps_over_72_hours_including_ongoing_ones(run_on):
    detections = build_detections(
        *seen(1, *range(0, 28 * DAY, 3 * DAY)),
        *seen(2, 0, 60, HOUR, None),
        *seen(3, 21 * DAY - 36, 24 * DAY),
        *seen(4, 20 * DAY),
        *seen(5, -400 * DAY, 27 * DAY),
        *seen(None, 0),
    )
    assert run_on(camera_outages, detections=detections) == to_multiset(
        [
            (2, at(HOUR), at(27 * DAY), 647.0, True, False, 3.0),
            (3, at(21 * DAY - 36), at(24 * DAY), 72.01, False, False, 1.0),
            (4, at(20 * DAY), at(27 * DAY), 168.0, True, False, 1.0),
            (5, at(-400 * DAY), at(27 * DAY), 427 * 24.0, False, True, 1.0),
        ]
    )


def test_outages_ignore_records_after_as_of_time(run_on):
    actual = run_on(
        partial(camera_outages, as_of=at(5 * DAY)),
        detections=build_detections(*seen(1, 0, 9 * DAY)),
    )
    assert actual == to_multiset([(1, at(0), at(5 * DAY), 120.0, True, False, 1.0)])


def test_clock_fault_requires_skew_over_five_seconds_ahead_or_one_year_behind(run_on):
    clock_offsets = [
        (1, 5),
        (1, -365 * DAY),
        (2, 5.5),
        (2, 60),
        (2, 0),
        (2, None),
        (3, -365 * DAY - 1),
        (None, 99),
    ]
    feed = [
        (
            row_id,
            1,
            at(0),
            1,
            camera_id,
            row_id,
            "car",
            None if offset is None else at(offset),
        )
        for row_id, (camera_id, offset) in enumerate(clock_offsets)
    ]
    actual = run_on(
        camera_clock_faults,
        detection_feed=feed,
        cameras=[(2, at(0), 1, "old"), (2, at(1), 1, "dome")],
    )
    assert actual == to_multiset(
        [(2, 3, 2, 60.0, 0, "dome"), (3, 1, 0, None, 1, "not found")]
    )


def test_location_mismatch_uses_latest_registration_and_ignores_null_locations(run_on):
    cameras = [
        (1, at(0), 20, "dome"),
        (1, at(1), 10, "dome"),
        (2, at(0), None, "dome"),
        (None, at(0), 10, "dome"),
    ]
    detections = build_detections(
        (10, 1, "car", at(1)),
        (20, 1, "car", at(2)),
        (20, 1, "car", None),
        (30, 1, "car", None),
        (None, 1, "car", at(3)),
        *((20, camera_id, "car", at(4)) for camera_id in (2, 3, None)),
    )
    rejected_row = (40, 1, 1_000, "car", at(9))
    actual = run_on(
        camera_location_mismatches,
        detections=[*detections, rejected_row],
        cameras=cameras,
    )
    assert actual == to_multiset([(1, 20, 10, 2, at(2)), (1, 30, 10, 1, None)])


def test_view_overlap_matches_within_five_seconds_and_counts_each_detection_once(
    run_on,
):
    unmatched_rows = [
        (1, 4, "bus", at(4)),
        (2, 4, "car", at(4)),
        (1, None, "car", at(4)),
        (1, 1, None, at(4)),
    ]
    detections = build_detections(
        *seen(1, 4, 4, 100, None),
        *seen(2, 0, 9, 105.000001),
        *seen(3, 95),
        *unmatched_rows,
    )
    assert run_on(camera_view_overlaps, detections=detections) == to_multiset(
        [
            (1, 1, 2, 2, 3, 2 / 3),
            (1, 2, 1, 2, 3, 2 / 3),
            (1, 1, 3, 1, 3, 1 / 3),
            (1, 3, 1, 1, 1, 1.0),
        ]
    )
