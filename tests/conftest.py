"""Shared fixtures for the Spark session and test data folders."""

import os
import shutil
from pathlib import Path

import pytest

from tallymark import build_session
from tallymark.sources.keyed_table import KeyedTable
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import AT_SCALE_SETTINGS, to_multiset, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Avoid rendering every plan in full and recompiling the same code each time a stream starts.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # A zone with daylight saving and a half-hour offset exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a job on the given table rows and collects its result. Other tables are empty."""

    def run(job, **tables):
        return to_multiset(job(spark, write_tables(tmp_path / "data", **tables)))

    return run


@pytest.fixture
def at_scale(spark):
    """Force small inputs through the code paths used for very large ones."""
    with configured(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(params=[{}, AT_SCALE_SETTINGS], ids=["small", "at_scale"])
def either_route(request, spark):
    with configured(spark, request.param):
        yield


@pytest.fixture
def retention(monkeypatch):
    """Compact keyed tables after every write, and provide a function that deletes and returns superseded folders."""
    tables, original_init = [], KeyedTable.__init__

    def init_with_compaction(table, *args):
        original_init(table, *args, max_change_sets=1)
        tables.append(table)

    def remove_superseded():
        folders = {
            folder
            for table in tables
            for folder in table.superseded_folders()
            if os.path.exists(folder)
        }
        for folder in folders:
            shutil.rmtree(folder)
        return folders

    monkeypatch.setattr(KeyedTable, "__init__", init_with_compaction)
    return remove_superseded
