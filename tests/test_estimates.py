"""Tests that approximate aggregations stay within tolerance of exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tallymark import ConfigError
from tallymark.jobs import estimates
from tallymark.operators.frequent import find_frequent_groups
from tallymark.sources.tables import DETECTIONS
from tests.odd_tables import write_tables
from tests.support import at, to_multiset, collect_tuples, query, table


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated_rows, exact_rows):
    """Assert that keys match exactly and the estimates in the last column are within tolerance.

    All errors must be within max(20%, 5), and at least 95% of them within max(5%, 2).
    """
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert len(estimated_rows) == len(exact) and estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - exact_value), exact_value)
        for key, exact_value in exact.items()
    ]
    assert all(error <= max(0.2 * exact_value, 5) for error, exact_value in errors)
    assert sum(
        error <= max(0.05 * exact_value, 2) for error, exact_value in errors
    ) >= 0.95 * len(errors)


def test_distinct_detections_per_location(spark, data_dir):
    sql = "SELECT geographical_location_oid, count(*), count(DISTINCT detection_oid) FROM detections GROUP BY 1"
    assert_close(
        collect_tuples(estimates.approx_location_detections(spark, data_dir)),
        query(data_dir, sql),
    )


def test_rolling_camera_reach(spark, data_dir):
    sql = """
        WITH seen AS (
            SELECT DISTINCT item_name, timestamp_detected::DATE AS day, video_camera_oid AS camera
            FROM detections WHERE camera IS NOT NULL AND day IS NOT NULL)
        SELECT ends.item_name, ends.day, count(DISTINCT camera)
        FROM (SELECT DISTINCT item_name, day FROM seen) AS ends
        JOIN seen ON seen.item_name IS NOT DISTINCT FROM ends.item_name AND ends.day - seen.day BETWEEN 0 AND 6
        GROUP BY ALL
    """
    assert_close(
        collect_tuples(estimates.approx_rolling_camera_reach(spark, data_dir)),
        query(data_dir, sql),
    )


def test_incrementally_stored_sketches_support_date_range_queries(
    spark, small_dir, tmp_path
):
    detections_df = DETECTIONS.read(spark, small_dir)
    estimates.store_camera_sketches(
        detections_df.filter("day(timestamp_detected) < 15"), str(tmp_path)
    )
    sketches_df = estimates.store_camera_sketches(
        detections_df.filter("day(timestamp_detected) >= 15"), str(tmp_path)
    )
    sql = """
        SELECT item_name, count(DISTINCT video_camera_oid) FROM detections
        WHERE video_camera_oid IS NOT NULL AND timestamp_detected::DATE BETWEEN '2025-03-10' AND '2025-03-20'
        GROUP BY 1
    """
    reach_df = estimates.estimate_camera_reach_between(
        sketches_df, date(2025, 3, 10), date(2025, 3, 20)
    )
    assert_close(collect_tuples(reach_df), query(small_dir, sql))


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT geographical_location_oid, list_sort(list(date_diff('microsecond', timestamp_detected, received_at)))
        FROM detection_feed WHERE timestamp_detected IS NOT NULL GROUP BY 1
    """
    exact = {
        location: [micros / 1e6 for micros in delays]
        for location, delays in query(data_dir, sql)
    }
    actual = collect_tuples(estimates.approx_feed_delay_quantiles(spark, data_dir))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (location, len(delays)) for location, delays in exact.items()
    )
    for location, row_count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(exact[location], delay) + 1
            max_rank = bisect_right(exact[location], delay)
            tolerance = 0.005 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "is_frequent", ["id < 201", "id >= 20000 - 201", "id % 100 = 0 OR id = 1"]
)
def test_finds_group_just_above_frequency_threshold_regardless_of_row_order(
    spark, is_frequent
):
    df = spark.range(20_000).selectExpr(f"if({is_frequent}, null, id) AS key")
    assert collect_tuples(find_frequent_groups(df, ["key"], 0.01, "rows")) == [
        (None, 201)
    ]


def test_rejects_frequency_threshold_requiring_too_many_counters(spark):
    with pytest.raises(ConfigError):
        find_frequent_groups(spark.range(1), ["id"], 1e-6, "rows")


def test_late_data_merges_into_daily_sketch_and_full_refresh_overwrites_all_days(
    spark, tmp_path
):
    output_path = str(tmp_path / "sketches")
    day = date(2025, 3, 3)
    initial_rows = [
        *((1, camera_id, camera_id, "car", at(0)) for camera_id in range(50)),
        (1, 1, 50, "bus", at(0)),
    ]
    estimates.approx_rolling_camera_reach(
        spark, write_tables(tmp_path / "early", detections=initial_rows), output_path
    )

    late_df = table(spark, [(1, 99, 99, "car", at(5))], DETECTIONS.schema)
    for _ in range(2):
        reach_df = estimates.rolling_camera_reach(
            estimates.store_camera_sketches(late_df, output_path), 7
        )
        assert to_multiset(reach_df) == to_multiset([("car", day, 51), ("bus", day, 1)])

    refresh_dir = write_tables(
        tmp_path / "moved", detections=[(1, 1, 1, "car", at(86_400))]
    )
    assert collect_tuples(
        estimates.approx_rolling_camera_reach(spark, refresh_dir, output_path)
    ) == [("car", date(2025, 3, 4), 1)]
