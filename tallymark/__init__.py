"""Master and transaction reporting on Spark: flag duplicates, look up master data, count, rank and write."""

from tallymark.errors import ConfigError, InputError, OutputError, TallymarkError
from tallymark.functions.ordering import ascending, descending
from tallymark.functions.parsing import parse_or_default
from tallymark.operators.duplicates import KeepRule, flag_duplicates, keep_valid
from tallymark.operators.lookup import Master
from tallymark.operators.ranking import rank_rows, top_rows
from tallymark.operators.relational import (
    count_by,
    filter_equal,
    preview,
    select_columns,
)
from tallymark.plans.clean import CleanTable, clean_master
from tallymark.plans.report import run_report, run_reports
from tallymark.plans.spec import CleanSpec, InputSpec, ReportSpec
from tallymark.runtime.session import build_session
from tallymark.sources.parquet import (
    read_parquet,
    read_parquet_salted,
    write_parquet,
    write_single_file,
)
from tallymark.sources.text_lines import TextLines

__all__ = [
    "CleanSpec",
    "CleanTable",
    "ConfigError",
    "InputError",
    "InputSpec",
    "KeepRule",
    "Master",
    "OutputError",
    "ReportSpec",
    "TallymarkError",
    "TextLines",
    "ascending",
    "build_session",
    "clean_master",
    "count_by",
    "descending",
    "filter_equal",
    "flag_duplicates",
    "keep_valid",
    "parse_or_default",
    "preview",
    "rank_rows",
    "read_parquet",
    "read_parquet_salted",
    "run_report",
    "run_reports",
    "select_columns",
    "top_rows",
    "write_parquet",
    "write_single_file",
]
