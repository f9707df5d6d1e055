"""Test parsing comma-delimited text into typed columns using a schema."""

import pytest

from tallymark import ConfigError
from tallymark.jobs.text_exports import cast_default_audit, text_lines_typed_load
from tests.odd_tables import write_tables
from tests.support import to_multiset

SCHEMA = "id int, name string, seen boolean"

# The malformed lines are synthetic test data.
LINES = [
    "id,name,seen",
    "1,null,TRUE",
    "0,,false",
    "x,car,",
    '2,"a,b",true',
    "3",
    "",
    None,
]


@pytest.fixture
def data_dir(tmp_path):
    lines = [
        (line_no, "export.txt", line_no, text) for line_no, text in enumerate(LINES, 1)
    ]
    return write_tables(tmp_path / "data", detection_lines=lines)


def test_lines_are_parsed_or_quarantined_and_rerun_overwrites_both_outputs(
    spark, data_dir, tmp_path
):
    output_dir = f"{tmp_path}/output"
    expected = [(2, 1, "null", True), (3, 0, "", False), (4, 0, "car", False)]
    no_header_df = text_lines_typed_load(
        spark, data_dir, output_dir, SCHEMA, has_header=False
    )
    assert to_multiset(no_header_df) == to_multiset([(1, 0, "name", False), *expected])
    assert to_multiset(
        text_lines_typed_load(spark, data_dir, output_dir, SCHEMA)
    ) == to_multiset(expected)

    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "file_name", "line_no", "line_text", "field_count"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        zip(["export.txt"] * 4, range(5, 9), LINES[4:], [4, 1, 1, None])
    )


def test_audit_does_not_count_literal_zero_or_false_as_default(spark, data_dir):
    audit_df = cast_default_audit(spark, data_dir, SCHEMA)
    assert to_multiset(audit_df) == to_multiset(
        [("export.txt", "id", 3, 1), ("export.txt", "seen", 3, 1)]
    )


@pytest.mark.parametrize("schema", ["id integral", "int", "id int, day date"])
def test_rejects_invalid_or_unsupported_schemas(spark, data_dir, schema):
    with pytest.raises(ConfigError):
        text_lines_typed_load(spark, data_dir, schema=schema)
