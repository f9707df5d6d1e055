"""Tests for Parquet reads and writes, and for scratch storage."""

import pytest

from tallymark import ConfigError, InputError, OutputError
from tallymark.runtime import scratch
from tallymark.runtime.files import compute_files_digest
from tallymark.sources.parquet import (
    read_parquet,
    overwrite_partitions,
    require_disjoint_paths,
    write_parquet,
    write_single_file,
)
from tests.support import to_multiset, configured, list_data_files, table


def test_read_error_identifies_missing_input_or_columns(spark, small_dir, tmp_path):
    with pytest.raises(InputError, match="absent does not exist"):
        read_parquet(spark, f"{tmp_path}/absent")
    with pytest.raises(InputError, match="holds no Parquet data"):
        read_parquet(spark, str(tmp_path))
    with pytest.raises(InputError, match="has no column town, county"):
        read_parquet(
            spark,
            f"{small_dir}/locations.parquet",
            ["town", "geographical_location", "county"],
        )


def test_read_error_identifies_non_parquet_input(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,name\n1,one\n")
    with pytest.raises(InputError, match="rows.csv cannot be read as Parquet"):
        read_parquet(spark, f"{tmp_path}/rows.csv")


@pytest.mark.parametrize("size", [0, 100])
def test_write_single_file_overwrites_previous_output(spark, tmp_path, size):
    write_parquet(spark.range(1_000), str(tmp_path))
    assert write_single_file(spark.range(size), str(tmp_path)).count() == size
    assert len(list_data_files(tmp_path)) == 1


@pytest.mark.parametrize(
    "name",
    ["notes.txt", "locations.parquet", "key=value.txt", "archive/part-0.parquet"],
)
def test_refuses_to_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / "_SUCCESS").touch()
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(exist_ok=True)
    unrelated_file.write_text("keep me")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(OutputError):
            write_parquet(spark.range(1), str(target))
        with pytest.raises(OutputError):
            overwrite_partitions(
                spark.range(1).selectExpr("id", "id AS day"), str(target), ["day"]
            )
    assert unrelated_file.read_text() == "keep me"


def test_dynamic_and_static_partition_overwrite(spark, tmp_path):
    path = str(tmp_path)
    schema = "day int, item string"
    write_parquet(table(spark, [(1, "a"), (2, "b")], schema), path, ["day"])
    assert to_multiset(
        overwrite_partitions(table(spark, [(2, "c")], schema), path, ["day"])
    ) == to_multiset([(1, "a"), (2, "c")])
    assert to_multiset(
        write_parquet(table(spark, [(3, "d")], schema), path, ["day"])
    ) == to_multiset([(3, "d")])


@pytest.mark.parametrize(
    "outputs",
    [["data/in"], ["data"], ["data/in/out"], ["x/../data/in/"], ["out", "out/sub"]],
)
def test_outputs_must_not_overlap_inputs_or_each_other(spark, outputs):
    require_disjoint_paths(spark, ["data/in2", "data/out"], ["data/in"])
    with pytest.raises(OutputError, match="overlaps"):
        require_disjoint_paths(spark, outputs, ["data/in"])


def test_folder_digest_changes_only_when_files_change(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path), mode="append")
    initial_digest = compute_files_digest(spark, [str(tmp_path)])
    assert compute_files_digest(spark, [str(tmp_path)]) == initial_digest
    spark.range(3).write.parquet(str(tmp_path), mode="append")
    assert compute_files_digest(spark, [str(tmp_path)]) != initial_digest


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    # The real setting cannot be changed in a running session.
    monkeypatch.setattr(scratch, "SHARED_FOLDER", "spark.test.sharedFolder")
    with configured(spark, {"spark.test.sharedFolder": str(tmp_path)}):
        retained_df = scratch.materialize(spark.range(3))
        files = list_data_files(tmp_path)
        scratch.delete_materialized(scratch.materialize(spark.range(3)))
        with scratch.scratch_scope():
            scratch.materialize(spark.range(3))
            assert list_data_files(tmp_path).keys() > files.keys()
    assert list_data_files(tmp_path) == files
    assert retained_df.count() == 3


def test_scratch_does_not_fall_back_to_local_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigError, match="every executor can reach"):
        scratch.create_scratch_folder(spark, "test")
