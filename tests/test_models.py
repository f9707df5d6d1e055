"""Tests for the ML jobs: accuracy on a holdout week, target leakage, and edge-case or missing input."""

import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallymark.catalog import sql_definition
from tallymark.models.item_labels import missing_item_prediction
from tallymark.models.item_mix import location_mix_clusters
from tallymark.models.resend_risk import duplicate_risk_scores
from tallymark.models.scenarios import duplicate_scenario_discovery
from tallymark.models.volume import location_volume_forecast
from tallymark.plans.network import valid_detections
from tests.odd_tables import write_tables
from tests.support import at, to_multiset, collect_tuples, query

CUTOFF = datetime(2025, 3, 24)
WEEK = [date(2025, 3, 24) + timedelta(days=offset) for offset in range(7)]


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return str(data_root / request.param)


def split_valid_rows(data_dir):
    """Split valid detections into rows before the cutoff, rows at or after it, and rows with a null timestamp."""
    rows = query(data_dir, sql_definition(valid_detections))
    train = [row for row in rows if row[4] and row[4] < CUTOFF]
    holdout = [r for r in rows if r[4] and r[4] >= CUTOFF]
    return train, holdout, [row for row in rows if not row[4]]


def test_duplicate_risk_scores_meet_auc_and_calibration_thresholds(spark, sample_dir):
    _, was_duplicated, scores = map(
        np.array, zip(*collect_tuples(duplicate_risk_scores(spark, sample_dir)))
    )
    ranks = pd.Series(scores).rank().to_numpy()
    assert (ranks[was_duplicated].mean() - (was_duplicated.sum() + 1) / 2) / (
        ~was_duplicated
    ).sum() >= 0.65
    assert abs(scores.mean() - was_duplicated.mean()) <= 0.05


def test_item_predictions_beat_majority_class_baseline(spark, sample_dir):
    [(majority_class, _)] = Counter(
        row[3] for row in split_valid_rows(sample_dir)[0] if row[3] is not None
    ).most_common(1)
    labelled = [
        row[1:]
        for row in collect_tuples(missing_item_prediction(spark, sample_dir))
        if row[1] is not None
    ]
    assert (
        np.mean(
            [
                (actual == predicted) - (actual == majority_class)
                for actual, predicted in labelled
            ]
        )
        >= 0.1
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    lagged_counts = Counter(
        (row[0], row[4].date() + timedelta(days=7))
        for row in split_valid_rows(sample_dir)[0]
    )
    rows = collect_tuples(location_volume_forecast(spark, sample_dir))
    actual, forecast, baseline = np.array(
        [(*row[2:], lagged_counts[row[:2]]) for row in rows]
    ).T
    assert abs(forecast - actual).sum() <= 0.9 * abs(baseline - actual).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_clusters_locations_by_item_mix(spark, sample_dir):
    rows = [
        row
        for split in split_valid_rows(sample_dir)
        for row in split
        if row[3] is not None
    ]
    item_counts = Counter(row[3] for row in rows)
    pair_counts = Counter((row[0], row[3]) for row in rows)
    top_items = sorted(item_counts, key=lambda item: (-item_counts[item], item))[:30]

    locations, sizes, clusters = zip(
        *collect_tuples(location_mix_clusters(spark, sample_dir))
    )
    counts = np.array(
        [[pair_counts[location, item] for item in top_items] for location in locations]
    )
    assert sorted(locations) == sorted(
        {location for location, item in pair_counts if item in top_items} - {None}
    )
    assert list(sizes) == list(counts.sum(axis=1)) and set(clusters) <= set(range(6))

    mixes = counts / counts.sum(axis=1, keepdims=True)
    labels = np.unique(clusters, return_inverse=True)[1]
    centroids = np.array(
        [mixes[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    distances = ((mixes[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 0.65 * ((mixes - mixes.mean(axis=0)) ** 2).sum()


def test_every_eligible_edge_case_row_gets_a_valid_prediction(spark, odd_dir, at_scale):
    train, holdout, null_timestamp_rows = split_valid_rows(odd_dir)
    was_duplicated = dict(
        query(odd_dir, "SELECT detection_oid, count(*) > 1 FROM detections GROUP BY 1")
    )

    scores = collect_tuples(duplicate_risk_scores(spark, odd_dir))
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        (row[2], was_duplicated[row[2]]) for row in holdout
    )
    assert all(0 <= score <= 1 for *_, score in scores)

    predictions = collect_tuples(missing_item_prediction(spark, odd_dir))
    unlabelled = [row for row in train + null_timestamp_rows if row[3] is None]
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        row[2:4] for row in holdout + unlabelled
    )
    assert {row[2] for row in predictions} <= {row[3] for row in train} - {None}

    volumes = collect_tuples(location_volume_forecast(spark, odd_dir))
    actual = Counter((row[0], row[4].date()) for row in holdout)
    locations = {row[0] for row in train} - {None}
    assert to_multiset(row[:3] for row in volumes) == to_multiset(
        (id_, day, actual[id_, day]) for id_ in locations for day in WEEK
    )
    assert all(0 <= forecast < math.inf for *_, forecast in volumes)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (duplicate_risk_scores, "was_duplicated"),
        (missing_item_prediction, "item_name"),
        (location_volume_forecast, "actual"),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job, outcome):
    train = [
        (1, oid % 2, oid, "car" if oid % 2 else "bus", at(oid * 50_000))
        for oid in [*range(9), 1]
    ]
    low_volume = [(1, camera, 100 + camera, "car", CUTOFF) for camera in range(3)]
    high_volume = [
        (1, camera, 100 + camera, "van", CUTOFF + timedelta(days=1))
        for camera in range(3)
    ] * 20
    predictions = [
        to_multiset(
            job(spark, write_tables(tmp_path / name, detections=train + holdout)).drop(
                outcome
            )
        )
        for name, holdout in {"quiet": low_volume, "eventful": high_volume}.items()
    ]
    assert predictions[0] and predictions[0] == predictions[1]


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, detections=[(1, 1, 1, "car", CUTOFF)])
    assert collect_tuples(duplicate_risk_scores(spark, data_dir)) == [(1, False, 0.5)]
    assert collect_tuples(missing_item_prediction(spark, data_dir)) == [
        (1, "car", None)
    ]
    assert collect_tuples(location_volume_forecast(spark, data_dir)) == []
    assert collect_tuples(location_mix_clusters(spark, data_dir)) == [(1, 1, 0)]


@pytest.mark.parametrize(
    "job",
    [
        duplicate_risk_scores,
        missing_item_prediction,
        location_volume_forecast,
        location_mix_clusters,
        duplicate_scenario_discovery,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_tuples(job(spark, empty_dir)) == []


def test_discovers_injected_duplicate_scenarios(spark, tmp_path, either_route):
    originals = [(1, 1, oid, "car", at(0)) for oid in [*range(1, 8), None]]
    duplicates = [
        *[(1, 1, oid, "car", at(20)) for oid in (1, 1, 2, 3)],
        *[(1, 1, oid, "CAR ", at(3_600)) for oid in (4, 5)],
        (1, 2, 6, "car", at(0)),
        (1, 1, 7, "car", at(0)),
        (5, 5, None, "bus", at(9)),
    ]
    data_dir = write_tables(
        tmp_path,
        detections=originals + duplicates,
        cameras=[(1, at(0), 1, "Dome"), (2, at(0), 1, "ptz")],
    )
    scenarios = (
        duplicate_scenario_discovery(spark, data_dir, examples=2)
        .orderBy("scenario_no")
        .collect()
    )
    assert [
        (row.scenario, row.row_count, row.detection_count, row.top_camera_model)
        for row in scenarios
    ] == [
        ("time seconds later", 4, 3, "dome"),
        ("time shifted by whole hours, item respelled", 2, 2, "dome"),
        ("camera changed to a neighbour", 1, 1, "ptz"),
        ("unrelated records without an id", 1, 1, "not found"),
    ]
    examples = json.loads(scenarios[1].examples)
    assert [
        (pair["valid"]["item_name"], pair["rejected"]["item_name"]) for pair in examples
    ] == [("car", "CAR ")] * 2


def test_forecast_spike_cap_can_be_disabled(spark, tmp_path):
    days = [0, 1, 2, 3, *[4] * 96]
    data_dir = write_tables(
        tmp_path,
        detections=[(1, 1, n, "car", at(day * 86_400)) for n, day in enumerate(days)],
    )
    capped, uncapped = (
        location_volume_forecast(spark, data_dir, days=1, spike_cap=cap).first()
        for cap in (3.0, 0)
    )
    weights = [0.5 ** (age / 28) for age in range(5)]
    assert capped["forecast"] == pytest.approx((60 + sum(weights[1:])) / sum(weights))
    assert uncapped["forecast"] == pytest.approx((96 + sum(weights[1:])) / sum(weights))
