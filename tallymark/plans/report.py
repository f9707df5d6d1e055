"""The report pipeline: clean two inputs, then aggregate, rank and write the results."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tallymark.functions.ordering import concat_as_text, ascending, descending
from tallymark.operators.duplicates import FLAG, exceptions, flag_duplicates
from tallymark.operators.ranking import RANK, top_rows
from tallymark.operators.relational import COUNT, count_by, filter_equal, sum_by
from tallymark.plans.clean import CleanTable
from tallymark.plans.spec import CleanSpec, InputSpec, ReportSpec
from tallymark.runtime.scratch import materialize
from tallymark.sources.parquet import (
    read_parquet,
    require_disjoint_paths,
    require_columns,
    write_parquet,
    write_single_file,
)

_log = logging.getLogger(__name__)


def get_report_sort_order(report: ReportSpec) -> list[Column]:
    """Return the sort expressions that rank a report's groups by count."""
    count_key = concat_as_text(COUNT) if report.text_order else COUNT
    return [
        *(ascending if report.ascending else descending)(count_key),
        *ascending(*report.group_by),
    ]


def build_report(counts_df: DataFrame, report: ReportSpec) -> DataFrame:
    """Return a report's ranked rows. ``counts_df`` must be grouped by at least the columns the report needs."""
    counts_df = filter_equal(counts_df, report.where)
    if counts_df.columns != [*report.group_by, COUNT]:
        counts_df = sum_by(counts_df, report.group_by)
    ranked_df = top_rows(counts_df, get_report_sort_order(report), report.limit)
    # A rank is never 0. This only marks the column nullable, because consumers expect all report columns to be.
    ranked_df = ranked_df.withColumn(RANK, nullif(col(RANK), lit(0)))
    return ranked_df if report.show_count else ranked_df.drop(COUNT)


def write_report(
    counts_df: DataFrame, report: ReportSpec, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with the report as a single Parquet file and return the written DataFrame."""
    report_df = write_single_file(build_report(counts_df, report), output_path)
    _log.info("wrote the report by %s to %s", ", ".join(report.group_by), output_path)
    return report_df


def run_report(
    spark: SparkSession, spec: CleanSpec, report: ReportSpec, output_path: str
) -> DataFrame:
    """Run the full pipeline for one report and return the written DataFrame."""
    return run_reports(spark, spec, {output_path: report})[output_path]


def run_reports(
    spark: SparkSession,
    spec: CleanSpec,
    reports: Mapping[str, ReportSpec],
    clean_path: str | None = None,
    exceptions_path: str | None = None,
) -> dict[str, DataFrame]:
    """Clean the inputs once and write each report in ``reports``, which is keyed by output path.

    If ``clean_path`` is set, the clean table is also written. If ``exceptions_path`` is set, each input's rejected
    rows are written there, partitioned by flag. Columns and paths are validated before anything is written.
    """
    table = CleanTable.read(spark, spec)
    report_columns = list(
        dict.fromkeys(
            name for report in reports.values() for name in report.needed_columns
        )
    )
    require_columns(table.columns, report_columns, "the clean table")
    require_disjoint_paths(
        spark,
        [path for path in (*reports, clean_path, exceptions_path) if path],
        spec.paths,
    )

    if exceptions_path:
        _write_exceptions(spark, spec.transactions, f"{exceptions_path}/transactions")
        _write_exceptions(spark, spec.master, f"{exceptions_path}/master")
    counts_df = (
        count_by(write_parquet(table.rows(), clean_path), report_columns)
        if clean_path
        else table.counts(report_columns)
    )
    if len(reports) > 1:
        counts_df = materialize(counts_df)
    return {
        output_path: write_report(counts_df, report, output_path)
        for output_path, report in reports.items()
    }


def _write_exceptions(spark: SparkSession, source: InputSpec, output_path: str) -> None:
    flagged_df = flag_duplicates(
        read_parquet(spark, source.path, source.columns), source.rule
    )
    write_parquet(exceptions(flagged_df), output_path, partition_by=[FLAG])
