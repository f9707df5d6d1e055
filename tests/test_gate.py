"""Tests that the data quality gate validates loads by error rate and publishes batches atomically."""

import pytest

from tallymark.jobs.gate import ValidatedFeed, feed_quality_gate
from tests.odd_tables import write_tables
from tests.support import Stop, at, to_multiset, collect_tuples, stopping_before

VALID_DETECTION = (1, 7, 0, " ", at(0))
FEED = [
    *((row_id, 1, at(0), *VALID_DETECTION) for row_id in range(4)),
    (4, 1, at(0), 1, 7, 0, "", at(0)),
    *((row_id, 2, at(0), *VALID_DETECTION) for row_id in range(5, 8)),
    (8, 2, at(0), None, 7, None, None, None),
]
FIRST_BATCH = [
    *((row_id, 1, 7, "", "published") for row_id in range(4)),
    (4, 1, 7, "no_item", "quarantined"),
]
ALL_CHECKS_FAILED_ROW = (
    8,
    2,
    7,
    "no_id,no_item,no_time,unknown_location",
    "quarantined",
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data", detection_feed=FEED, locations=[(1, None), (1, None)]
    )


def test_load_fails_only_above_error_threshold_and_preserves_source_values(
    spark, data_dir, tmp_path
):
    held_rows = [(row_id, 2, 7, "", "held") for row_id in range(5, 8)]
    assert to_multiset(
        feed_quality_gate(spark, data_dir, f"{tmp_path}/out")
    ) == to_multiset([*FIRST_BATCH, *held_rows, ALL_CHECKS_FAILED_ROW])
    assert to_multiset(
        ValidatedFeed(spark, f"{tmp_path}/out").read().drop("faults", "outcome")
    ) == to_multiset(FEED)


def test_rerun_atomically_replaces_only_selected_batch(spark, data_dir, tmp_path):
    output_path = f"{tmp_path}/out"
    initial_rows = collect_tuples(
        feed_quality_gate(spark, data_dir, output_path, allowed_share=0)
    )
    with stopping_before("_commits"), pytest.raises(Stop):
        feed_quality_gate(spark, data_dir, output_path, allowed_share=0.25, batches=[2])
    assert (
        ValidatedFeed(spark, output_path)
        .read()
        .filter("outcome = 'published'")
        .isEmpty()
    )

    second_batch = [
        *((row_id, 2, 7, "", "published") for row_id in range(5, 8)),
        ALL_CHECKS_FAILED_ROW,
    ]
    rerun_df = feed_quality_gate(
        spark, data_dir, output_path, allowed_share=0.25, batches=[2]
    )
    assert to_multiset(rerun_df) == to_multiset(
        [row for row in initial_rows if row[1] == 1] + second_batch
    )
