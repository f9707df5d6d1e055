"""Tests for filters, projections, counts and previews."""

import pytest

from tallymark import ascending, count_by, filter_equal, preview, select_columns
from tallymark.operators.relational import sum_by
from tallymark.sources.tables import DETECTIONS
from tests.support import to_multiset, collect_tuples, get_physical_plan, table


@pytest.fixture
def rows(spark):
    return table(
        spark, [(2, "a,b"), (1, "car"), (1, "Car"), (3, None)], "id int, item string"
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ({"item": "car"}, [(1, "car")]),
        ({"item": None}, [(3, None)]),
        ({"id": "2"}, [(2, "a,b")]),
        ({"id": "two"}, []),
        ({"id": 1, "item": "Car"}, [(1, "Car")]),
    ],
)
def test_filter_equal(rows, values, expected):
    assert collect_tuples(filter_equal(rows, values)) == expected


def test_filter_and_projection_are_pushed_down(spark, small_dir):
    cars_df = filter_equal(DETECTIONS.read(spark, small_dir), {"item_name": "car"})
    plan = get_physical_plan(select_columns(cars_df, ["detection_oid"]))
    assert (
        "(item_name,car)" in plan
        and "struct<detection_oid:bigint,item_name:string>" in plan
    )


def test_columns_can_be_reordered_and_repeated(rows):
    assert tuple(select_columns(rows, ["item", "id", "item"]).first()) == (
        "a,b",
        2,
        "a,b",
    )


def test_counts_include_null_keys_and_can_be_reaggregated(rows):
    counts_df = count_by(rows.union(rows), ["id", "item"])
    assert to_multiset(counts_df) == to_multiset(
        [(2, "a,b", 2), (1, "car", 2), (1, "Car", 2), (3, None, 2)]
    )
    assert to_multiset(sum_by(counts_df, ["id"])) == to_multiset(
        [(1, 4), (2, 2), (3, 2)]
    )


@pytest.mark.parametrize("limit", [-1, 0, 2, 9])
def test_preview_prints_header_and_returned_rows(rows, capsys, limit):
    rows_by_line = {
        "1,Car": (1, "Car"),
        "1,car": (1, "car"),
        "2,a,b": (2, "a,b"),
        "3,null": (3, None),
    }
    expected_lines = list(rows_by_line)[: max(limit, 0)]
    assert collect_tuples(preview(rows, limit, ascending("id", "item"))) == [
        rows_by_line[line] for line in expected_lines
    ]
    assert capsys.readouterr().out.splitlines() == ["id,item", *expected_lines]


def test_string_filter_on_numeric_column_is_pushed_down(spark, small_dir):
    filtered_df = filter_equal(
        DETECTIONS.read(spark, small_dir), {"video_camera_oid": "42"}
    )
    assert "EqualTo(video_camera_oid,42)" in get_physical_plan(filtered_df)
