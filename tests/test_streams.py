"""Streaming jobs produce the same results regardless of micro-batch boundaries, failures and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tallymark import OutputError
from tallymark.catalog import STREAMS, all_jobs, sql_definition
from tests.odd_tables import generate_edge_case_tables, write_rows, write_tables
from tests.support import assert_equals_sql, at, collect_tuples, stopping_before

# Maps each stream to the job whose SQL definition gives its expected final result.
REFERENCE_JOB_NAMES = {
    "ods": "stream_ods_upsert",
    "enrich": "stream_feed_enrich",
    "report": "stream_top_items_report",
    "hourly": "stream_hourly_counts",
    "arrivals": "stream_arrival_counts",
    "alerts": "stream_duplicate_alerts",
    "locations": "stream_location_master",
}


def assert_matches_sql_definition(name, result, data_dir):
    assert_equals_sql(
        result, data_dir, sql_definition(all_jobs()[REFERENCE_JOB_NAMES[name]])
    )


@pytest.mark.parametrize("name", STREAMS)
def test_reordered_input_and_replayed_micro_batch_do_not_change_result(
    spark, odd_dir, tmp_path, retention, name
):
    source = STREAMS[name].source.name
    rows = generate_edge_case_tables(seed=1)[source]
    random.Random(0).shuffle(rows)
    if name == "alerts":
        rows.sort(key=lambda row: (row[2], row[0]))

    def run_stream():
        job = STREAMS[name](spark, odd_dir, f"{tmp_path}/output", f"{tmp_path}/landing")
        job.catch_up()
        retention()
        return job

    write_rows(tmp_path / "landing" / "first.parquet", source, rows[:70])
    run_stream()
    # Clear the commit log to simulate a failure just before the commit, so Spark replays the micro-batch.
    for commit_file in (tmp_path / "output" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_rows(tmp_path / "landing" / "second.parquet", source, rows[70:])
    assert_matches_sql_definition(name, run_stream().result(), odd_dir)


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("ods", "ods/_commits/000001"),
        ("report", "counts/_commits/000001"),
        ("hourly", "counts/_commits/000001"),
        ("alerts", "ids/_commits/000001"),
    ],
)
def test_backfill_resumes_after_mid_batch_failure(
    spark, odd_dir, tmp_path, name, commit
):
    with stopping_before(commit), pytest.raises(StreamingQueryException, match="Stop"):
        STREAMS[name](spark, odd_dir, str(tmp_path)).backfill(increments=2)
    assert_matches_sql_definition(
        name,
        STREAMS[name](spark, odd_dir, str(tmp_path)).backfill(increments=2),
        odd_dir,
    )


def test_processes_file_with_old_modification_time(spark, empty_dir, tmp_path):
    job = STREAMS["locations"](spark, empty_dir, str(tmp_path))
    write_rows(
        tmp_path / "landing" / "fresh.parquet",
        "location_updates",
        [(2, 7, "Quay", at(9))],
    )
    job.catch_up()

    old_file = tmp_path / "landing" / "old.parquet"
    write_rows(old_file, "location_updates", [(1, 8, "Dock", at(0))])
    a_month_ago = old_file.stat().st_mtime - 30 * 86_400
    os.utime(old_file, (a_month_ago, a_month_ago))
    job.catch_up()
    assert sorted(collect_tuples(job.result())) == [(7, "Quay", 2), (8, "Dock", 1)]


def test_rejects_existing_output_without_checkpoint(spark, empty_dir, tmp_path):
    (tmp_path / "ods").mkdir()
    with pytest.raises(OutputError, match="no checkpoint"):
        STREAMS["report"](spark, empty_dir, str(tmp_path))


def test_running_stream_ingests_new_files_and_quarantines_late_deliveries(
    spark, empty_dir, tmp_path
):
    day = 86_400
    event_times = [at(0), at(-0.000001), None, at(2 * day)]
    deliveries = [
        (i, 1, at(day), 7, 1, i, "car", event_time)
        for i, event_time in enumerate(event_times)
    ]
    write_rows(tmp_path / "new.parquet", "detection_feed", deliveries)
    (tmp_path / "landing").mkdir()
    job = STREAMS["hourly"](
        spark, empty_dir, f"{tmp_path}/output", f"{tmp_path}/landing"
    )

    query = job.start(every="200 milliseconds")
    try:
        (tmp_path / "new.parquet").rename(tmp_path / "landing" / "new.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_tuples(job.result())) == [
        (7, at(0), 1, 1),
        (7, at(2 * day), 1, 1),
    ]
    assert sorted(row[0] for row in collect_tuples(job.quarantined())) == [1, 2]


def delivery(delivery_id, day, detection_id=1):
    return delivery_id, 1, at(day * 86_400), 7, 1, detection_id, "car", at(0)


def test_month_late_file_is_counted_by_arrival_time(spark, empty_dir, tmp_path):
    job = STREAMS["arrivals"](spark, empty_dir, str(tmp_path))
    for i, day in enumerate([30, 30, 0]):
        write_rows(
            tmp_path / "landing" / f"{i}.parquet", "detection_feed", [delivery(i, day)]
        )
        job.catch_up()
    assert sorted(collect_tuples(job.result())) == [
        (7, at(0), 1, 0, 0),
        (7, at(30 * 86_400), 2, 2, 0),
    ]


def test_backfill_rerun_ingests_only_new_source_rows(spark, tmp_path):
    def run_backfill(*delivery_ids):
        data_dir = write_tables(
            tmp_path / "data", detection_feed=[delivery(i, i) for i in delivery_ids]
        )
        return sorted(
            row[0]
            for row in collect_tuples(
                STREAMS["enrich"](spark, data_dir, f"{tmp_path}/output").backfill(1)
            )
        )

    assert run_backfill(1) == [1]
    assert run_backfill(1, 2) == [1, 2]


def test_stream_fails_when_out_of_order_delivery_would_change_alert(
    spark, empty_dir, tmp_path
):
    job = STREAMS["alerts"](spark, empty_dir, str(tmp_path))
    write_rows(
        tmp_path / "landing" / "a.parquet",
        "detection_feed",
        [delivery(1, day=1), delivery(3, day=3)],
    )
    job.catch_up()
    write_rows(
        tmp_path / "landing" / "b.parquet",
        "detection_feed",
        [delivery(0, day=0, detection_id=2)],
    )
    job.catch_up()
    write_rows(
        tmp_path / "landing" / "c.parquet", "detection_feed", [delivery(2, day=2)]
    )
    with pytest.raises(
        StreamingQueryException,
        match="delivery 2 landed after a later delivery of detection 1",
    ):
        job.catch_up()
    assert collect_tuples(job.result()) == [(3, 1, "X", 1, 1)]
