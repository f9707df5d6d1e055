"""Helpers for comparing results and inspecting query plans."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.runtime.files import StoragePath

AT_SCALE_SETTINGS = {
    "spark.tallymark.heavyKeyRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before(marker):
    """Raise ``Stop`` just before a step's completion is written to a file whose path contains ``marker``."""
    original_write_text = StoragePath.write_text

    def write_or_raise(path, text):
        if marker in str(path):
            raise Stop(marker)
        original_write_text(path, text)

    with mock.patch.object(StoragePath, "write_text", write_or_raise):
        yield


def at(seconds):
    """Return the naive timestamp ``seconds`` after midnight on 2025-03-03."""
    return datetime(2025, 3, 3) + timedelta(seconds=seconds)


def nulls_last(values):
    """Return a sort key for a tuple that orders None values last."""
    return [(value is None, value) for value in values]


def table(spark, rows, schema):
    """Create a DataFrame from tuples. Using Arrow avoids starting Python workers each time it is evaluated."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        build_arrow_table(rows, to_arrow_schema(schema)), schema
    )


def build_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to ten significant digits."""
    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_equals_sql(result, data_dir, sql):
    """Assert that a DataFrame or Arrow table has the same column names, types and rows as the result of ``sql``."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    with connect_duckdb(data_dir) as connection:
        actual = connection.from_arrow(arrow_table)
        expected = connection.sql(sql)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())


def largest_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        df.withColumn("_partition", spark_partition_id())
        .toArrow()["_partition"]
        .to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Capture the final physical plan of every query run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_id = get_latest_execution_id() + 1
    yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(first_id, get_latest_execution_id() + 1)
    )
    descriptions = (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    plans.extend(
        description.split("== Initial Plan ==")[0] for description in descriptions
    )


def find_write_plan(plans, output_dir):
    """Return the single plan in ``plans`` that wrote to a path ending in ``output_dir``."""
    (plan,) = (
        plan
        for plan in plans
        if re.search(rf"InsertIntoHadoopFsRelationCommand [^,]*{output_dir},", plan)
    )
    return plan


def get_shuffle_keys(plans, output_dir):
    """Return the first hash partitioning column of each shuffle in the plan that wrote ``output_dir``."""
    return re.findall(
        r"Exchange hashpartitioning\([^#]*?(\w+)#", find_write_plan(plans, output_dir)
    )


def list_data_files(directory):
    """Map each Parquet part file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return "NaN" if math.isnan(value) else float(f"{value:.10g}")
