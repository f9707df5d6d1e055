"""Tests for running the report job from a configuration file."""

import pytest

from tallymark import ConfigError, InputError
from tallymark.plans.config import load_config, run_config
from tests.support import to_multiset, collect_tuples, table

SALES_CONFIG = """
[transactions]
path = "${folder}/sales"
keys = ["till", "receipt"]
keep = "last"
order_by = ["revision"]

[master]
path = "${folder}/shops"
keys = ["id"]
keep = "last"

[clean_table]
path = "${folder}/out/clean"
transaction_keys = ["shop"]

[exceptions]
path = "${folder}/out/exceptions"

[reports.towns]
path = "${folder}/out/towns"
group_by = ["town"]

[reports.quiet_tills]
path = "${folder}/out/quiet_tills"
group_by = ["till"]
where = { town = "Ely" }
ascending = true
show_count = false
limit = 1
"""


@pytest.fixture
def load(tmp_path):
    def load_from_text(config_text):
        (tmp_path / "job.toml").write_text(config_text)
        return load_config(tmp_path / "job.toml", {"folder": str(tmp_path)})

    return load_from_text


@pytest.fixture
def sales(spark, tmp_path):
    rows = [
        (1, 1, 1, "2"),
        (1, 1, 2, "1"),
        (1, 2, 1, "1"),
        (2, 1, 1, "1"),
        (3, 1, 1, "x"),
    ]
    table(
        spark, rows, "till int, receipt int, revision int, shop string"
    ).write.parquet(f"{tmp_path}/sales")
    table(
        spark, [(1, "Bath"), (1, "Ely"), (2, "York")], "id int, town string"
    ).write.parquet(f"{tmp_path}/shops")


def test_config_runs_pipeline_on_custom_dataset(spark, sales, load, tmp_path):
    reports = run_config(spark, load(SALES_CONFIG))
    assert collect_tuples(reports["towns"]) == [("Ely", 3, 1), ("not found", 1, 2)]
    assert collect_tuples(reports["quiet_tills"]) == [(2, 1)]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/clean")) == to_multiset(
        [
            (1, 1, 2, "1", "Ely"),
            (1, 2, 1, "1", "Ely"),
            (2, 1, 1, "1", "Ely"),
            (3, 1, 1, "x", "not found"),
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/exceptions/transactions")
    ) == [(1, 1, 1, "2", "N")]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/exceptions/master")) == [
        (1, "Bath", "N")
    ]


@pytest.mark.parametrize("known", ['["revision"]', '["id"]', '["shop"]', '["till"]'])
def test_rejects_unknown_column_before_writing_output(
    spark, sales, load, tmp_path, known
):
    with pytest.raises(InputError, match="no column colour"):
        run_config(spark, load(SALES_CONFIG.replace(known, '["colour"]')))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("limit = 1", 'limit = "1"', "must be of type int"),
        ("limit = 1", "top = 1", "unknown entry 'top'"),
        ("limit = 1", "limit =", "cannot read"),
        ('keys = ["id"]', "", "needs the entry 'keys'"),
        ('keys = ["id"]', "keys = [1]", "must list column names"),
        ('keep = "last"', 'keep = "newest"', "'first' or 'last'"),
        ("out/quiet_tills", "out/towns", "a path of its own"),
        ("${folder}/shops", "${elsewhere}/shops", "no value for 'elsewhere'"),
    ],
)
def test_invalid_config_raises_descriptive_error(load, old, new, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load(SALES_CONFIG.replace(old, new))
