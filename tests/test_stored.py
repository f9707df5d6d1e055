"""Tests for merging batches and updates into stored tables, including failure recovery and replays."""

import pyarrow.parquet as pq
import pytest

from tallymark.catalog import sql_definition
from tallymark.jobs.feed import (
    feed_batch_reconciliation,
    feed_duplicate_screening,
    ods_feed_merge,
    report_counts_refresh,
)
from tallymark.jobs.master_updates import location_master_upsert, ods_master_refresh
from tallymark.plans import stored
from tallymark.plans.stored import LiveReport, StoredLocations, StoredOds
from tests.odd_tables import write_rows, write_tables
from tests.support import (
    Stop,
    at,
    to_multiset,
    configured,
    list_data_files,
    executed_plans,
    collect_tuples,
    find_write_plan,
    query,
    get_shuffle_keys,
    stopping_before,
)

LOCATIONS = [(1, "Quay"), (2, "Dock")]
DETECTIONS = [
    (1, 1, 10, "car", at(50)),
    (1, 1, 11, "bus", at(50)),
    (3, 1, 12, "van", at(50)),
]
FEED = [
    (1, 1, at(100), 1, 1, 10, "car", at(50)),
    (2, 1, at(100), 2, 1, 11, "bike", at(40)),
    (3, 1, at(100), 1, 1, 13, "car", at(60)),
    (4, 2, at(200), 1, 1, 11, "car", at(30)),
    (5, 2, at(200), 1, 1, 13, "car", at(60)),
    (6, 2, at(200), 2, 1, 10, "car", at(70)),
]
UPDATES = [
    (1, 1, "Harbour", at(20)),
    (2, 1, "Pier", at(10)),
    (3, 3, "Yard", at(10)),
    (4, 2, "Undated", None),
]

ODS_AFTER_BATCH_1 = [
    (1, 1, 10, "car", at(50), "Quay", None),
    (3, 1, 12, "van", at(50), "not found", None),
    (1, 1, 13, "car", at(60), "Quay", 1),
    (2, 1, 11, "bike", at(40), "Dock", 1),
]
FINAL_ODS = [*ODS_AFTER_BATCH_1[:3], (1, 1, 11, "car", at(30), "Quay", 2)]
COUNT_CHANGES = [
    (1, "Quay", "bus", 0, -1),
    (1, "Dock", "bike", 1, 1),
    (1, "Quay", "car", 2, 1),
    (2, "Dock", "bike", 0, -1),
    (2, "Quay", "car", 3, 1),
]
FINAL_REPORT = [("Quay", "car", 3, 1), ("not found", "van", 1, 2)]


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "locations": LOCATIONS,
        "detections": DETECTIONS,
        "detection_feed": FEED,
        "location_updates": UPDATES,
    }
    return write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_merge_commits_batches_atomically_and_resumes_without_rereading_history(
    spark, data_dir, output, tmp_path
):
    with stopping_before("batch-2"), pytest.raises(Stop):
        ods_feed_merge(spark, data_dir, output)
    assert to_multiset(StoredOds(spark, output).read()) == to_multiset(
        ODS_AFTER_BATCH_1
    )

    (tmp_path / "data" / "detections.parquet").unlink()
    assert to_multiset(ods_feed_merge(spark, data_dir, output)) == to_multiset(
        FINAL_ODS
    )

    files = list_data_files(output)
    assert to_multiset(ods_feed_merge(spark, data_dir, output)) == to_multiset(
        FINAL_ODS
    )
    assert list_data_files(output) == files


def test_merge_builds_comparison_struct_after_shuffle(spark, data_dir, output):
    with executed_plans(spark) as plans:
        assert to_multiset(ods_feed_merge(spark, data_dir, output)) == to_multiset(
            FINAL_ODS
        )
    post_shuffle_plan, pre_shuffle_plan = find_write_plan(plans, "/rows").split(
        "Exchange", 1
    )
    assert (
        "struct(record" in post_shuffle_plan and "struct(record" not in pre_shuffle_plan
    )


def test_counts_are_retracted_after_failure_between_ods_and_counts_commits(
    spark, data_dir, output
):
    with stopping_before("counts/_commits/000002"), pytest.raises(Stop):
        report_counts_refresh(spark, data_dir, output)
    assert collect_tuples(LiveReport(spark, output).read())[:2] == [
        ("Quay", "car", 2, 1),
        ("Dock", "bike", 1, 2),
    ]

    assert to_multiset(report_counts_refresh(spark, data_dir, output)) == to_multiset(
        COUNT_CHANGES
    )
    assert collect_tuples(LiveReport(spark, output).read()) == FINAL_REPORT


def test_replay_writes_missing_report_without_changing_counts(
    spark, data_dir, output, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(stored, "write_report", lambda *_: None)
        report_counts_refresh(spark, data_dir, output)
    counts_files = list_data_files(f"{output}/counts")

    assert to_multiset(report_counts_refresh(spark, data_dir, output)) == to_multiset(
        COUNT_CHANGES
    )
    assert list_data_files(f"{output}/counts") == counts_files
    assert collect_tuples(LiveReport(spark, output).read()) == FINAL_REPORT


def test_counts_merge_shuffles_only_the_incoming_batch(
    spark, data_dir, output, retention, at_scale
):
    with executed_plans(spark) as plans:
        assert to_multiset(
            report_counts_refresh(spark, data_dir, output)
        ) == to_multiset(COUNT_CHANGES)
    assert collect_tuples(LiveReport(spark, output).read()) == FINAL_REPORT
    for folder in ("ods/000002.merged", "counts/000002.merged", "counts/000004.merged"):
        plan_above_base_scan, _ = find_write_plan(plans, folder).split("Bucketed: true")
        assert "Exchange" not in plan_above_base_scan


def test_screening_exports_only_superseding_and_conflicting_deliveries(
    spark, data_dir, output
):
    statuses = dict(
        collect_tuples(
            feed_duplicate_screening(spark, data_dir, output).select(
                "delivery_id", "status"
            )
        )
    )
    assert statuses == {
        1: "identical",
        2: "supersedes",
        3: "new",
        4: "supersedes",
        5: "new",
        6: "conflicting",
    }
    exported_df = spark.read.parquet(output).select("delivery_id", "status")
    assert dict(collect_tuples(exported_df)) == {
        2: "supersedes",
        4: "supersedes",
        6: "conflicting",
    }


def test_master_upsert_recovers_from_failure_and_ignores_duplicate_and_stale_updates(
    spark, data_dir, output, tmp_path
):
    master = StoredLocations(spark, output)
    with stopping_before("updates-"), pytest.raises(Stop):
        location_master_upsert(spark, data_dir, output)
    assert to_multiset(
        row[1:3] for row in collect_tuples(master.table.read())
    ) == to_multiset(LOCATIONS)

    expected = to_multiset(
        [
            (1, "Harbour", at(20), "updated"),
            (2, "Dock", None, "unchanged"),
            (3, "Yard", at(10), "inserted"),
        ]
    )
    assert to_multiset(location_master_upsert(spark, data_dir, output)) == expected
    assert (
        collect_tuples(spark.read.parquet(master.quarantine).drop("label"))
        == UPDATES[3:]
    )

    write_rows(
        tmp_path / "data" / "location_updates.parquet",
        "location_updates",
        [*UPDATES, (9, 1, "Old", at(15))],
    )
    assert to_multiset(location_master_upsert(spark, data_dir, output)) == expected
    assert master.table.written_by(master.table.labels()[2]).isEmpty()


def test_master_refresh_updates_only_names_and_is_idempotent(
    spark, data_dir, output, tmp_path
):
    change_log = [
        (10, 1, "Quay", "Harbour"),
        (11, 1, "Quay", "Harbour"),
        (12, 3, "not found", "Yard"),
    ]
    expected_ods = to_multiset(
        (*row, name, None) for row, (*_, name) in zip(DETECTIONS, change_log)
    )
    assert to_multiset(ods_master_refresh(spark, data_dir, output)) == to_multiset(
        change_log
    )
    assert to_multiset(StoredOds(spark, output).read()) == expected_ods

    write_rows(
        tmp_path / "data" / "location_updates.parquet", "location_updates", UPDATES * 2
    )
    assert ods_master_refresh(spark, data_dir, output).isEmpty()
    assert to_multiset(StoredOds(spark, output).read()) == expected_ods


def test_bulk_rename_rewrites_table_without_shuffling_its_rows(spark, data_dir, output):
    with executed_plans(spark) as plans:
        ods_master_refresh(spark, data_dir, output)
    (base_folder,) = {
        path.split("/")[-2] for path in StoredOds(spark, output).read().inputFiles()
    }
    assert get_shuffle_keys(plans, base_folder) == ["geographical_location_oid"]
    assert get_shuffle_keys(plans, "000000.initial") == [
        "detection_oid",
        "geographical_location_oid",
    ]


def test_small_rename_does_not_rewrite_base_files(
    spark, data_dir, output, tmp_path, either_route
):
    unaffected_rows = [(2, 1, oid, "car", at(50)) for oid in range(20, 40)]
    write_rows(
        tmp_path / "data" / "detections.parquet",
        "detections",
        DETECTIONS + unaffected_rows,
    )
    assert ods_master_refresh(spark, data_dir, output).count() == 3
    ods = StoredOds(spark, output)
    assert ods.table.superseded_folders() == []
    assert to_multiset(
        ods.read().groupBy("geographical_location").count()
    ) == to_multiset([("Harbour", 2), ("Yard", 1), ("Dock", 20)])


def test_merge_rename_and_count_jobs_can_share_output_folder(
    spark, data_dir, output, tmp_path
):
    feed_path = tmp_path / "data" / "detection_feed.parquet"
    write_rows(feed_path, "detection_feed", FEED[:3])
    ods_feed_merge(spark, data_dir, output)
    ods_master_refresh(spark, data_dir, output)

    write_rows(feed_path, "detection_feed", FEED[3:])
    assert collect_tuples(feed_batch_reconciliation(spark, data_dir, output)) == [
        (2, 3, 0, 1, 2, 4, 0)
    ]
    assert collect_tuples(ods_master_refresh(spark, data_dir, output)) == [
        (11, 1, "Quay", "Harbour")
    ]

    report_counts_refresh(spark, data_dir, output)
    assert collect_tuples(LiveReport(spark, output).read()) == [
        ("Harbour", "car", 3, 1),
        ("Yard", "van", 1, 2),
    ]


def test_reconciliation_reports_unmerged_deliveries_as_unaccounted(
    spark, data_dir, output, tmp_path
):
    assert sorted(
        collect_tuples(feed_batch_reconciliation(spark, data_dir, output))
    ) == [
        (1, 3, 1, 1, 1, 4, 0),
        (2, 3, 0, 1, 2, 4, 0),
    ]
    late_deliveries = [
        (7, 1, at(100), 1, 1, 20, "car", at(60)),
        (8, 1, at(100), 1, 1, 21, "car", at(60)),
    ]
    write_rows(
        tmp_path / "data" / "detection_feed.parquet",
        "detection_feed",
        FEED + late_deliveries,
    )
    assert min(collect_tuples(feed_batch_reconciliation(spark, data_dir, output))) == (
        1,
        5,
        1,
        1,
        1,
        4,
        2,
    )


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_reconciled_table_uses_zstd_unless_codec_is_configured(
    spark, data_dir, output, settings, codec
):
    with configured(spark, settings):
        assert feed_batch_reconciliation(spark, data_dir, output).count() == 2
    footers = [pq.read_metadata(path) for path in list_data_files(f"{output}/ods")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}


def test_jobs_succeed_after_superseded_folders_are_deleted(
    spark, data_dir, output, retention
):
    assert to_multiset(ods_feed_merge(spark, data_dir, output)) == to_multiset(
        FINAL_ODS
    )
    assert retention()
    for job in (
        report_counts_refresh,
        feed_batch_reconciliation,
        ods_master_refresh,
        location_master_upsert,
    ):
        expected = to_multiset(query(data_dir, sql_definition(job)))
        if job is ods_master_refresh:
            expected[13, 1, "Quay", "Harbour"] = 1
        for _ in range(2):
            assert to_multiset(job(spark, data_dir, output)) == expected
            retention()
