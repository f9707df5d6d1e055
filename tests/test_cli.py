"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tallymark
from tallymark.catalog import STREAMS, all_jobs
from tallymark.cli import main
from tallymark.jobs.reports import STANDARD_REPORTS
from tests.odd_tables import write_rows
from tests.support import at, list_data_files, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_report_command_accepts_input_paths_output_path_and_limit(small_dir, tmp_path):
    input_paths = f"{small_dir}/locations.parquet", f"{small_dir}/detections.parquet"
    assert main(["report", *input_paths, str(tmp_path), "3"]) == 0
    assert pq.read_table(tmp_path)["rank"].to_pylist() == [1, 2, 3]


@pytest.mark.parametrize(
    "line",
    ["", "report a b c", "report a b c ten", "report a b c 2.5", "job unknown data"],
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert "usage: tallymark" in capsys.readouterr().err


def test_missing_input_fails_with_error_message(small_dir, tmp_path, capsys):
    assert (
        main(
            [
                "report",
                f"{tmp_path}/absent",
                f"{small_dir}/detections.parquet",
                f"{tmp_path}/report",
                "3",
            ]
        )
        == 1
    )
    assert f"error: input {tmp_path}/absent does not exist" in capsys.readouterr().err


def test_config_command_writes_one_file_per_report(small_dir, tmp_path):
    assert (
        main(
            [
                "config",
                str(STANDARD_REPORTS),
                "--set",
                f"data_dir={small_dir}",
                "--set",
                f"output={tmp_path}",
            ]
        )
        == 0
    )
    report_dirs = sorted(file.parent.name for file in list_data_files(tmp_path))
    assert report_dirs == ["quiet_locations", "top_camera_items", "top_items"]


def test_job_command_accepts_parameters_as_options_and_saves_result(
    small_dir, tmp_path
):
    options = ["--keys", "detection_oid", "--limit", "2", "--save", str(tmp_path)]
    assert main(["job", "key_skew_profile", small_dir, *options]) == 0
    assert pq.read_table(tmp_path)["key_column"].to_pylist() == ["detection_oid"] * 2


def test_job_command_rejects_overlapping_save_and_output_paths(
    small_dir, tmp_path, capsys
):
    assert (
        main(
            [
                "job",
                "detection_ods_build",
                small_dir,
                "--output",
                str(tmp_path),
                "--save",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "overlaps" in capsys.readouterr().err


def test_stream_command_processes_files_in_landing_directory(
    spark, empty_dir, tmp_path
):
    command = [
        "stream",
        "locations",
        empty_dir,
        f"{tmp_path}/landing",
        f"{tmp_path}/output",
    ]
    assert main(command) == 1
    write_rows(
        tmp_path / "landing" / "updates.parquet",
        "location_updates",
        [(1, 7, "Quay", at(0))],
    )
    assert main(command) == 0
    assert collect_tuples(
        STREAMS["locations"](spark, empty_dir, f"{tmp_path}/output").result()
    ) == [(7, "Quay", 1)]


def test_readme_lists_every_job():
    readme = (
        Path(tallymark.__file__)
        .parents[1]
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
