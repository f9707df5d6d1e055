"""Tests for the data mart: fact counts match the clean table and surrogate keys are stable."""

from datetime import date

import pytest

from tallymark import ConfigError, OutputError
from tallymark.catalog import sql_definition
from tallymark.jobs.mart import Mart, detection_mart_load
from tallymark.jobs.ods import detection_ods_build
from tests.odd_tables import build_detections, write_tables
from tests.support import (
    Stop,
    at,
    to_multiset,
    list_data_files,
    collect_tuples,
    query,
    stopping_before,
)

LATE = at(14 * 86_400)
DETECTIONS = build_detections(
    (5, 1, "van", at(0)),
    (None, 1, None, at(0)),
    (1, 1, "van", LATE),
    (5, 1, "bus", None),
)
FIRST_RUN = [
    (date(2025, 3, 3), 1, 1, 5, "Quay", "van", 1),
    (date(2025, 3, 3), 2, 2, None, "not found", None, 1),
]
SECOND_RUN = [
    (date(2025, 3, 17), 3, 1, 1, "not found", "van", 1),
    (None, 1, 3, 5, "Quay", "bus", 1),
]


def test_facts_match_clean_table_counts_with_contiguous_surrogate_keys(
    spark, odd_dir, at_scale
):
    facts = collect_tuples(detection_mart_load(spark, odd_dir))
    sql = f"""
        SELECT timestamp_detected::DATE, geographical_location_oid, geographical_location, item_name, count(*)
        FROM ({sql_definition(detection_ods_build)}) GROUP BY ALL
    """
    assert to_multiset((row[0], *row[3:]) for row in facts) == to_multiset(
        query(odd_dir, sql)
    )
    for members in (
        {(row[1], row[3]) for row in facts},
        {(row[2], row[5]) for row in facts},
    ):
        assert sorted(key for key, _ in members) == list(
            range(1, len({member for _, member in members}) + 1)
        )


def test_incremental_load_assigns_higher_keys_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", detections=DETECTIONS, locations=[(5, "Quay")]
    )
    output = f"{tmp_path}/out"
    with stopping_before("facts/_commits/000001"), pytest.raises(Stop):
        detection_mart_load(spark, data_dir, output)
    assert to_multiset(Mart(spark, output).read()) == to_multiset(FIRST_RUN)
    assert to_multiset(detection_mart_load(spark, data_dir, output)) == to_multiset(
        FIRST_RUN + SECOND_RUN
    )

    files = list_data_files(output)
    detection_mart_load(spark, data_dir, output)
    with pytest.raises(ConfigError, match="count again"):
        detection_mart_load(spark, data_dir, output, split=date(2025, 3, 10))
    assert list_data_files(output) == files


def test_facts_with_missing_dimension_members_are_not_published(spark, tmp_path):
    output = f"{tmp_path}/out"
    with stopping_before("facts/_commits"), pytest.raises(Stop):
        detection_mart_load(
            spark, write_tables(tmp_path / "data", detections=DETECTIONS[:1]), output
        )
    with pytest.raises(OutputError, match="1 facts"):
        detection_mart_load(
            spark, write_tables(tmp_path / "data", detections=DETECTIONS), output
        )
    assert Mart(spark, output).facts.read().isEmpty()
