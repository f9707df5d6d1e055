"""Tests for duplicate reconciliation, analysis and repair jobs against hand-computed results."""

from tallymark.jobs.duplicate_causes import (
    camera_duplicate_rates,
    duplicate_conflict_patterns,
    keep_rule_impact,
)
from tallymark.jobs.duplicates import run_reconciliation
from tallymark.jobs.ods import detection_record_repair
from tests.support import at, to_multiset

# Expected flags by detection ID: 10 -> Y X N, 11 -> Y X X, null -> Y N, 12 -> Y X.
DETECTIONS = [
    *[(1, 1, 10, "car", at(0))] * 2,
    (1, 2, 10, "car", at(5)),
    (2, 2, 11, "bus", at(1)),
    *[(2, 2, 11, None, at(1))] * 2,
    (9, 3, None, "van", None),
    (None, 3, None, "van", None),
    *[(1, None, 12, "car", at(7))] * 2,
]
LOCATIONS = [
    (1, "Quay"),
    (1, "Quay"),
    (1, "Pier"),
    (2, "Dock"),
    (3, "Yard"),
    (None, "Nowhere"),
]


def test_control_totals(run_on):
    assert run_on(
        run_reconciliation, detections=DETECTIONS, locations=LOCATIONS
    ) == to_multiset(
        [("detections", 10, 4, 4, 2, 3, 1), ("locations", 6, 4, 1, 1, 2, 2)]
    )


def test_cameras_rank_by_duplicate_rate_then_row_count_then_id_with_nulls_last(run_on):
    assert run_on(camera_duplicate_rates, detections=DETECTIONS) == to_multiset(
        [
            (2, 4, 2, 1, 0.75, 1),
            (1, 2, 1, 0, 0.5, 2),
            (3, 2, 0, 1, 0.5, 3),
            (None, 2, 1, 0, 0.5, 4),
        ]
    )


def test_conflicts_use_null_safe_comparison_and_ignore_exact_duplicates(run_on):
    assert run_on(duplicate_conflict_patterns, detections=DETECTIONS) == to_multiset(
        [
            (10, 3, 2, False, True, False, True, at(0), at(5)),
            (11, 3, 2, False, False, True, False, at(1), at(1)),
            (None, 2, 2, True, False, False, False, None, None),
        ]
    )


def test_keep_rule_impact_lists_only_pairs_with_changed_counts(run_on):
    assert run_on(
        keep_rule_impact, detections=DETECTIONS, locations=LOCATIONS
    ) == to_multiset(
        [
            ("Dock", "bus", 1, 0, -1),
            ("Dock", None, 0, 1, 1),
            ("not found", "van", 1, 0, -1),
            ("Nowhere", "van", 0, 1, 1),
        ]
    )


def test_repair_fills_nulls_from_consistent_duplicates_then_camera_master(run_on):
    detections = [
        *[
            (None, None, 1, None, at(0)),
            (5, 7, 1, "car", at(1)),
            (None, 7, 1, "bus", at(2)),
        ],
        *[
            (None, None, 2, "van", at(0)),
            (5, 7, 2, "car", at(1)),
            (6, None, 2, "car", at(2)),
        ],
        *[(None, None, None, None, at(0)), (5, 7, None, "car", at(1))],
    ]
    cameras = [(7, at(0), 8, "dome"), (7, at(1), 9, "dome"), (None, at(0), 4, "dome")]
    assert run_on(
        detection_record_repair, detections=detections, cameras=cameras
    ) == to_multiset(
        [
            (5, 7, 1, None, at(0), "duplicate", "duplicate", "missing"),
            (9, 7, 2, "van", at(0), "master", "duplicate", "own"),
            (None, None, None, None, at(0), "missing", "missing", "missing"),
        ]
    )
