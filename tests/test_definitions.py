"""Tests that every job with a SQL definition returns exactly the result of that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymark.catalog import all_jobs, sql_definition
from tests.support import AT_SCALE_SETTINGS, assert_equals_sql, configured

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if sql_definition(job)}

# Maps each scenario to its data directory fixture name and Spark settings.
SCENARIOS = {
    "sample": ("small_dir", {}),
    "odd_at_scale": ("odd_dir", AT_SCALE_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Yield the data directory and a future per selected job. Jobs run concurrently because query planning dominates runtime."""
    fixture_name, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    module_tests = (test for test in request.session.items if test.path == request.path)
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in module_tests)
    with configured(spark, settings), ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(_run_job, JOBS_WITH_SQL[name], spark, data_dir)
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(scenario, name):
    data_dir, futures = scenario
    assert_equals_sql(
        futures[name].result(), data_dir, sql_definition(JOBS_WITH_SQL[name])
    )


def _run_job(job, spark, data_dir):
    return job(spark, data_dir).toArrow()
