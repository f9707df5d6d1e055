"""Registry of the jobs that run on a data folder, and their reference SQL definitions."""

import inspect
from collections.abc import Callable, Mapping
from functools import cache
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tallymark import jobs, models, streaming
from tallymark.plans import network
from tallymark.streaming import (
    alerts,
    arrivals,
    enrich,
    hourly,
    live_ods,
    live_report,
    locations,
)
from tallymark.streaming.job import StreamJob

Job = Callable[..., DataFrame]

STREAMS: dict[str, type[StreamJob]] = {
    "ods": live_ods.OdsStream,
    "enrich": enrich.EnrichStream,
    "report": live_report.ReportStream,
    "hourly": hourly.HourlyCountStream,
    "arrivals": arrivals.ArrivalStream,
    "alerts": alerts.DuplicateAlertStream,
    "locations": locations.LocationStream,
}


@cache
def all_jobs() -> Mapping[str, Job]:
    """Return all jobs by name: public functions that take ``spark, data_dir`` first and return a DataFrame."""
    modules = [network]
    for package in (jobs, streaming, models):
        modules += (
            import_module(info.name)
            for info in iter_modules(package.__path__, f"{package.__name__}.")
        )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member)
    }


def sql_definition(job: Job, shared_rules: bool = True) -> str | None:
    """Return the DuckDB query equivalent to ``job`` with its default options, over views named after the tables.

    The queries are written for clarity, not speed, and are stored in the ``sql`` folder next to each job's module.
    Sampling, approximation and ML jobs have none. ``shared_rules`` prepends the camera network's shared views.
    """
    sql_path = _sql_dir(job) / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    shared_sql = (
        (_sql_dir(network) / "network_rules.sql").read_text(encoding="utf-8")
        if shared_rules
        else ""
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _sql_dir(obj: object) -> Path:
    return Path(inspect.getfile(obj)).with_name("sql")
