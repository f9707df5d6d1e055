"""TOML configuration for the report job, so it can run on other datasets without code changes."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymark.errors import ConfigError
from tallymark.operators.duplicates import KeepRule
from tallymark.plans.report import run_reports
from tallymark.plans.spec import CleanSpec, InputSpec, ReportSpec

# Allowed fields and their types for each config section. Lists contain column names.
_TOP_LEVEL_FIELDS = {
    "transactions": dict,
    "master": dict,
    "clean_table": dict,
    "exceptions": dict,
    "reports": dict,
}
_INPUT_FIELDS = {
    "path": str,
    "columns": list,
    "keys": list,
    "keep": str,
    "order_by": list,
    "text_order": bool,
}
_EXCEPTIONS_FIELDS = {"path": str}
_CLEAN_TABLE_FIELDS = {"path": str, "transaction_keys": list, "master_keys": list}
_REPORT_FIELDS = {
    "path": str,
    "group_by": list,
    "limit": int,
    "ascending": bool,
    "text_order": bool,
    "show_count": bool,
    "where": dict,
}


@dataclass(frozen=True)
class ConfiguredReport:
    """A report spec with its name and output path."""

    name: str
    path: str
    spec: ReportSpec


@dataclass(frozen=True)
class JobConfig:
    """Configuration for one run. The clean table and the rejected rows are written only if their paths are set."""

    clean: CleanSpec
    reports: tuple[ConfiguredReport, ...]
    clean_path: str | None = None
    exceptions_path: str | None = None


def load_config(
    path: str | Path, variables: Mapping[str, str] | None = None
) -> JobConfig:
    """Load and validate a config file, substituting ``${name}`` placeholders in its paths from ``variables``."""
    try:
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read the configuration {path}: {error}") from error

    def parse_section(
        section: Any, section_name: str, field_types: Mapping[str, type], *required: str
    ) -> dict[str, Any]:
        options = _validate_section(section, section_name, field_types, required)
        if "path" in options:
            options["path"] = _substitute_variables(options["path"], variables or {})
        return options

    def parse_input_spec(section_name: str) -> InputSpec:
        options = parse_section(
            sections[section_name], f"[{section_name}]", _INPUT_FIELDS, "path", "keys"
        )
        return InputSpec(
            path=options.pop("path"),
            columns=options.pop("columns", ()),
            rule=KeepRule(**options),
        )

    def parse_report(name: str) -> ConfiguredReport:
        options = parse_section(
            sections["reports"][name],
            f"[reports.{name}]",
            _REPORT_FIELDS,
            "path",
            "group_by",
        )
        return ConfiguredReport(name, options.pop("path"), ReportSpec(**options))

    sections = parse_section(
        raw_config,
        "the configuration",
        _TOP_LEVEL_FIELDS,
        "transactions",
        "master",
        "reports",
    )
    clean_options = parse_section(
        sections.get("clean_table", {}), "[clean_table]", _CLEAN_TABLE_FIELDS
    )
    clean_path = clean_options.pop("path", None)
    exceptions_path = parse_section(
        sections.get("exceptions", {}), "[exceptions]", _EXCEPTIONS_FIELDS
    ).get("path")
    reports = tuple(map(parse_report, sections["reports"]))
    if len({report.path for report in reports}) < len(reports):
        raise ConfigError("every report needs a path of its own")
    clean_spec = CleanSpec(
        parse_input_spec("transactions"), parse_input_spec("master"), **clean_options
    )
    return JobConfig(clean_spec, reports, clean_path, exceptions_path)


def run_config(spark: SparkSession, config: JobConfig) -> dict[str, DataFrame]:
    """Write every configured report and return the written DataFrames, keyed by report name."""
    specs_by_path = {report.path: report.spec for report in config.reports}
    results_by_path = run_reports(
        spark, config.clean, specs_by_path, config.clean_path, config.exceptions_path
    )
    return {report.name: results_by_path[report.path] for report in config.reports}


def _validate_section(
    section: Any,
    section_name: str,
    field_types: Mapping[str, type],
    required: tuple[str, ...],
) -> dict[str, Any]:
    if not isinstance(section, dict):
        raise ConfigError(f"{section_name} must be a section")
    for name in required:
        if not section.get(name):
            raise ConfigError(f"{section_name} needs the entry {name!r}")
    for name, value in section.items():
        if name not in field_types:
            raise ConfigError(
                f"{section_name} has the unknown entry {name!r}; known are {', '.join(field_types)}"
            )
        if type(value) is not field_types[name]:
            raise ConfigError(
                f"{name!r} in {section_name} must be of type {field_types[name].__name__}, not {value!r}"
            )
        if isinstance(value, list) and not all(
            isinstance(element, str) for element in value
        ):
            raise ConfigError(
                f"{name!r} in {section_name} must list column names, not {value!r}"
            )
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in section.items()
    }


def _substitute_variables(path: str, variables: Mapping[str, str]) -> str:
    try:
        return Template(path).substitute(variables)
    except (KeyError, ValueError) as error:
        raise ConfigError(
            f"cannot fill in the path {path}: no value for {error}"
        ) from error
