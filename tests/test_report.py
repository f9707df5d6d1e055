"""Tests for the report job and the other jobs that write output."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymark import ConfigError, InputError, OutputError, ReportSpec, run_report
from tallymark.jobs.duplicates import duplicate_exception_export
from tallymark.jobs.ods import item_drilldown
from tallymark.jobs.quality import input_column_profile
from tallymark.jobs.reports import daily_top_items_report, item_report, top_items_report
from tallymark.plans.network import (
    LOCATION_ITEM_KEYS,
    clean_table,
    build_enriched_detections_spec_from_dir,
)
from tallymark.plans.report import build_report
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    at,
    to_multiset,
    list_data_files,
    collect_tuples,
    get_physical_plan,
)

SECONDS_PER_DAY = 86_400


def run_item_report(spark, data_dir, output, limit=10, **options):
    inputs = f"{data_dir}/locations.parquet", f"{data_dir}/detections.parquet"
    return collect_tuples(item_report(spark, *inputs, str(output), limit, **options))


def test_item_report_end_to_end(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        locations=[
            (1, "Dock"),
            (1, "Quay"),
            (1, "Quay"),
            (2, "Quay"),
            (None, "Nowhere"),
        ],
        detections=[
            *[(1, 1, 1, "car", at(0))] * 3,
            (1, 1, 1, "van", at(5)),
            (1, 1, 2, "van", None),
            (2, 1, 2, "car", at(9)),
            (7, 1, 3, "car, red", at(0)),
            (None, 1, 4, None, at(0)),
        ],
    )
    expected = [("Quay", "car", 1), ("Nowhere", None, 2), ("not found", "car, red", 3)]
    assert run_item_report(spark, data_dir, tmp_path / "report") == expected


def test_report_accepts_different_types_column_order_and_extra_columns(spark, tmp_path):
    locations = {
        "geographical_location": ["Quay"],
        "geographical_location_oid": pa.array([1], pa.int32()),
    }
    detections = {
        "timestamp_detected": [1_000, 999, 5],
        "item_name": ["van", "car", "car"],
        "detection_oid": ["a", "a", "b"],
        "boxes": [[1.5], [], None],
        "video_camera_oid": [1, 1, 1],
        "geographical_location_oid": [1, 1, 1],
    }
    pq.write_table(pa.table(locations), tmp_path / "locations.parquet")
    pq.write_table(pa.table(detections), tmp_path / "detections.parquet")
    assert run_item_report(spark, tmp_path, tmp_path / "report") == [("Quay", "car", 1)]


@pytest.mark.parametrize(
    ("options", "order"),
    [
        ({}, ["676", "100", "67", "9"]),
        ({"ascending": True}, ["9", "67", "100", "676"]),
        ({"text_order": True}, ["9", "676", "67", "100"]),
        ({"text_order": True, "ascending": True}, ["100", "67", "676", "9"]),
    ],
)
def test_sort_direction_and_lexicographic_order(spark, tmp_path, options, order):
    items = [str(count) for count in (9, 67, 100, 676) for _ in range(count)]
    data_dir = write_tables(
        tmp_path / "data",
        detections=[(1, 1, *oid_and_item, at(0)) for oid_and_item in enumerate(items)],
    )
    assert [
        item
        for _, item, _ in run_item_report(
            spark, data_dir, tmp_path / "report", **options
        )
    ] == order


def test_report_is_always_one_file_with_three_nullable_columns(
    spark, odd_dir, tmp_path
):
    schema = pa.schema(
        {
            "geographical_location": pa.string(),
            "item_name": pa.string(),
            "rank": pa.int32(),
        }
    )
    for limit in (5, 0, -1):
        run_item_report(spark, odd_dir, tmp_path, limit)
        [file] = list_data_files(tmp_path)
        assert pq.read_schema(file).equals(schema)
        assert pq.read_metadata(file).num_rows == max(limit, 0)


def test_report_is_unaffected_by_input_order_and_duplicates(spark, odd_dir, tmp_path):
    duplicated_dir = write_tables(
        tmp_path,
        **{
            name: rows[::-1] * 2
            for name, rows in generate_edge_case_tables(seed=1).items()
        },
    )
    assert collect_tuples(
        top_items_report(spark, duplicated_dir, limit=5_000)
    ) == collect_tuples(top_items_report(spark, odd_dir, limit=500))


def test_report_scans_each_input_once_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        build_report(
            clean_table(spark, small_dir).counts(LOCATION_ITEM_KEYS),
            ReportSpec(LOCATION_ITEM_KEYS),
        )
    )
    assert plan.count("FileScan") == 2
    assert "Python" not in plan and "SinglePartition" not in plan


def test_report_cannot_overwrite_its_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with pytest.raises(OutputError, match="overlaps"):
        run_report(
            spark,
            build_enriched_detections_spec_from_dir(data_dir),
            ReportSpec(LOCATION_ITEM_KEYS),
            data_dir,
        )
    with pytest.raises(OutputError, match="overlaps"):
        duplicate_exception_export(spark, data_dir, f"{data_dir}/detections.parquet")
    assert duplicate_exception_export(
        spark, data_dir, f"{data_dir}/exceptions"
    ).isEmpty()


@pytest.mark.parametrize(
    "arguments",
    [
        (LOCATION_ITEM_KEYS, "10"),
        (LOCATION_ITEM_KEYS, 2.5),
        (LOCATION_ITEM_KEYS, True),
        ((),),
        (("a", "a"),),
        (("count",),),
    ],
)
def test_invalid_report_parameters_are_rejected(arguments):
    with pytest.raises(ConfigError):
        ReportSpec(*arguments)


def test_partial_rerun_leaves_other_day_partitions_untouched(spark, tmp_path):
    output = tmp_path / "daily"
    days = [date(2025, 3, day) for day in (3, 4, 5)]
    before_dir = write_tables(
        tmp_path / "before",
        detections=[(1, 1, day, "car", at(day * SECONDS_PER_DAY)) for day in range(3)],
    )
    after_dir = write_tables(
        tmp_path / "after",
        detections=[(1, 1, day, "bus", at(day * SECONDS_PER_DAY)) for day in range(2)],
    )
    daily_top_items_report(spark, before_dir, str(output))
    first_day_files = list_data_files(output / "day=2025-03-03")

    stored_df = daily_top_items_report(spark, after_dir, str(output), days=days[1:])
    assert to_multiset(stored_df.select("day", "item_name")) == to_multiset(
        [(days[0], "car"), (days[1], "bus")]
    )
    assert (
        first_day_files
        and list_data_files(output / "day=2025-03-03") == first_day_files
    )


def test_full_rerun_drops_stale_day_partitions(spark, tmp_path):
    output = str(tmp_path / "daily")
    original_row = (1, 1, 7, "car", at(SECONDS_PER_DAY))
    daily_top_items_report(
        spark, write_tables(tmp_path / "before", detections=[original_row]), output
    )
    after_dir = write_tables(
        tmp_path / "after", detections=[original_row, (1, 1, 7, "car", at(0))]
    )
    assert collect_tuples(daily_top_items_report(spark, after_dir, output)) == [
        (date(2025, 3, 3), "not found", "car", 1, 1)
    ]


def test_exception_export_is_partitioned_by_source_and_flag_and_overwritten_on_rerun(
    spark, odd_dir, tmp_path
):
    output = tmp_path / "exceptions"
    exported_df = duplicate_exception_export(spark, odd_dir, str(output))
    counts = collect_tuples(exported_df.groupBy("source", "valid_flag").count())
    assert len(counts) == 4
    for source, flag, count in counts:
        assert (
            pq.read_table(output / f"source={source}" / f"valid_flag={flag}").num_rows
            == count
        )

    single_conflict_dir = write_tables(
        tmp_path / "cleaner", locations=[(1, "Dock"), (1, "Quay")]
    )
    assert collect_tuples(
        duplicate_exception_export(spark, single_conflict_dir, str(output))
    ) == [("locations", 1, None, None, None, None, "Dock", "N")]


def test_drilldown_accepts_filter_and_column_parameters(spark, tmp_path):
    detections = [
        (1, 1, 1, "car", at(0)),
        (2, 1, 1, "car", at(1)),
        (2, 1, 2, "bus", at(0)),
    ]
    data_dir = write_tables(tmp_path, locations=[(1, "Quay")], detections=detections)
    assert collect_tuples(
        item_drilldown(
            spark, data_dir, "geographical_location", "not found", ["item_name"]
        )
    ) == [("bus",)]
    with pytest.raises(InputError, match="no column colour"):
        item_drilldown(spark, data_dir, "colour", "red")


def test_column_profile_reports_all_schema_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"geographical_location_oid": ["1"]}), tmp_path / "locations.parquet"
    )
    with pytest.raises(
        InputError,
        match="oid is string, expected bigint; locations.geographical_location is missing",
    ):
        input_column_profile(spark, data_dir)
