"""Tests for resuming the report job from checkpointed stages."""

import pytest

from tallymark import ReportSpec
from tallymark.plans.network import (
    LOCATION_ITEM_KEYS,
    build_enriched_detections_spec_from_dir,
)
from tallymark.plans.staged import StagedRun
from tests.odd_tables import write_rows, write_tables
from tests.support import Stop, at, list_data_files, collect_tuples, stopping_before

STAGES = ["clean", "counts", "report"]
DETECTIONS = [(1, 1, 1, "car", at(0)), (1, 1, 2, "car", at(0)), (1, 1, 3, "bus", at(0))]
REPORT = [("Quay", "car", 2, 1), ("Quay", "bus", 1, 2)]


@pytest.fixture
def attempt(spark, tmp_path):
    spec = build_enriched_detections_spec_from_dir(
        write_tables(tmp_path / "data", locations=[(1, "Quay")], detections=DETECTIONS)
    )

    def run(group_by=LOCATION_ITEM_KEYS, limit=10):
        staged_run = StagedRun(
            spark, spec, ReportSpec(group_by, limit), f"{tmp_path}/work"
        )
        return (
            collect_tuples(staged_run.report(f"{tmp_path}/report")),
            staged_run.executed,
        )

    return run


@pytest.mark.parametrize("stage", STAGES)
def test_interrupted_run_resumes_from_incomplete_stage(attempt, stage):
    with stopping_before(f"{stage}.json"), pytest.raises(Stop):
        attempt()
    assert attempt() == (REPORT, STAGES[STAGES.index(stage) :])


def test_only_invalidated_stages_are_recomputed(attempt, tmp_path):
    assert attempt() == (REPORT, STAGES)
    assert attempt() == (REPORT, [])
    assert attempt(limit=1) == (REPORT[:1], ["report"])

    next(iter(list_data_files(tmp_path / "work" / "counts"))).unlink()
    assert attempt() == (REPORT, ["counts", "report"])
    assert attempt(group_by=LOCATION_ITEM_KEYS[:1]) == (
        [("Quay", 3, 1)],
        ["counts", "report"],
    )

    write_rows(tmp_path / "data" / "locations.parquet", "locations", [(1, "Harbour")])
    assert attempt(group_by=LOCATION_ITEM_KEYS[:1]) == ([("Harbour", 3, 1)], STAGES)
