"""Top-N and bottom-N reports."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymark.functions.text import normal_form
from tallymark.functions.times import to_calendar_date
from tallymark.operators.duplicates import KeepRule
from tallymark.operators.ranking import RANK, get_top_n_per_group
from tallymark.operators.relational import COUNT
from tallymark.plans.config import load_config, run_config
from tallymark.plans.network import (
    LATEST_REGISTRATION,
    LOCATION_ITEM_KEYS,
    clean_table,
    build_detections_input_spec,
    build_enriched_detections_spec,
    build_enriched_detections_spec_from_dir,
)
from tallymark.plans.report import (
    build_report,
    get_report_sort_order,
    run_report,
    write_report,
)
from tallymark.plans.spec import DEFAULT_LIMIT, CleanSpec, InputSpec, ReportSpec
from tallymark.plans.staged import StagedRun
from tallymark.runtime.scratch import materialize
from tallymark.sources.parquet import write_parquet, write_single_file
from tallymark.sources.tables import (
    CAMERA_ID,
    CAMERA_MODEL,
    CAMERAS,
    DETECTED_AT,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATIONS,
    resolve_output_folder,
    get_table_path,
)

STANDARD_REPORTS = Path(__file__).with_name("standard_reports.toml")


def item_report(
    spark: SparkSession,
    master_path: str,
    transaction_path: str,
    output: str,
    limit: int,
    *,
    ascending: bool = False,
    text_order: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the main job: write the ``limit`` most frequent (location, item) pairs to a single Parquet file.

    ``ascending`` ranks the least frequent first, and ``text_order`` sorts the counts lexicographically. If
    ``work_dir`` is set, the job checkpoints its stages there and resumes from them on restart.
    """
    clean_spec = build_enriched_detections_spec(master_path, transaction_path)
    report_spec = ReportSpec(
        LOCATION_ITEM_KEYS, limit, ascending, text_order, show_count=False
    )
    if work_dir:
        return StagedRun(spark, clean_spec, report_spec, work_dir).report(output)
    return run_report(spark, clean_spec, report_spec, output)


def top_items_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the most frequently detected (location, item) pairs."""
    return item_report(spark, *_resolve_report_paths(spark, data_dir, output), limit)


def bottom_items_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the least frequently detected (location, item) pairs that have at least one detection."""
    return item_report(
        spark, *_resolve_report_paths(spark, data_dir, output), limit, ascending=True
    )


def top_items_report_text_order(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the top-N report with counts sorted as strings, to validate a migration from reports ranked that way."""
    return item_report(
        spark, *_resolve_report_paths(spark, data_dir, output), limit, text_order=True
    )


def report_order_comparison(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Compare the top-N ranks under numeric and lexicographic ordering to show the impact of a migration.

    A rank is null if the pair does not appear in that report.
    """
    counts_df = materialize(clean_table(spark, data_dir).counts(LOCATION_ITEM_KEYS))
    numeric_order_df = build_report(counts_df, ReportSpec(LOCATION_ITEM_KEYS, limit))
    text_order_df = build_report(
        counts_df, ReportSpec(LOCATION_ITEM_KEYS, limit, text_order=True)
    ).withColumnRenamed(RANK, "text_order_rank")
    combined_df = numeric_order_df.unionByName(text_order_df, allowMissingColumns=True)
    return combined_df.groupBy(*LOCATION_ITEM_KEYS, COUNT).agg(
        *(F.min(rank).alias(rank) for rank in (RANK, "text_order_rank"))
    )


def merged_label_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the top-N report with item labels normalized for case and whitespace."""
    report_spec = ReportSpec((LOCATION, "normal_form"), limit)
    counts_df = (
        clean_table(spark, data_dir)
        .counts(LOCATION_ITEM_KEYS)
        .withColumn("normal_form", normal_form(col(ITEM)))
    )
    return write_report(
        counts_df, report_spec, resolve_output_folder(spark, data_dir, output)
    )


def camera_model_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the most frequent (camera model, item) pairs by running the main job with cameras as the master table."""
    camera_spec = InputSpec(
        CAMERAS.path(data_dir), LATEST_REGISTRATION, CAMERAS.columns
    )
    clean_spec = CleanSpec(
        build_detections_input_spec(DETECTIONS.path(data_dir)), camera_spec
    )
    return run_report(
        spark,
        clean_spec,
        ReportSpec((CAMERA_MODEL, ITEM), limit),
        resolve_output_folder(spark, data_dir, output),
    )


def brand_returns_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Count order lines by brand and return flag by running the main job on TPC-H data with a composite key."""
    first_shipped_rule = KeepRule(
        ("l_orderkey", "l_linenumber"),
        "first",
        ("l_shipdate", "l_partkey", "l_returnflag"),
    )
    clean_spec = CleanSpec(
        InputSpec(
            get_table_path(data_dir, "lineitem"),
            first_shipped_rule,
            (*first_shipped_rule.keys, *first_shipped_rule.order_by),
        ),
        InputSpec(
            get_table_path(data_dir, "part"),
            KeepRule(("p_partkey",), "last"),
            ("p_partkey", "p_brand"),
        ),
        transaction_keys=("l_partkey",),
    )
    report_spec = ReportSpec(("p_brand", "l_returnflag"), limit)
    return run_report(
        spark, clean_spec, report_spec, resolve_output_folder(spark, data_dir, output)
    )


def configured_reports_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the input once, write the reports listed in ``standard_reports.toml``, and return their union."""
    folders = {
        "data_dir": data_dir,
        "output": resolve_output_folder(spark, data_dir, output),
    }
    reports_by_name = run_config(spark, load_config(STANDARD_REPORTS, folders))
    labeled_dfs = (
        report_df.withColumn("report_name", lit(name))
        for name, report_df in reports_by_name.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select("report_name", RANK, LOCATION, CAMERA_ID, ITEM, COUNT)


def report_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the top-N report in two runs: the first stops after cleaning, and the second resumes from its checkpoint."""
    folder = resolve_output_folder(spark, data_dir, output)
    clean_spec = build_enriched_detections_spec_from_dir(data_dir)
    report_spec = ReportSpec(LOCATION_ITEM_KEYS, limit)
    StagedRun(spark, clean_spec, report_spec, f"{folder}/stages").clean()
    return StagedRun(spark, clean_spec, report_spec, f"{folder}/stages").report(
        f"{folder}/report"
    )


def top_items_per_location(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write the most frequently detected items for each location."""
    counts_df = clean_table(spark, data_dir).counts(LOCATION_ITEM_KEYS)
    top_items_df = get_top_n_per_group(
        counts_df, [LOCATION], get_report_sort_order(ReportSpec((ITEM,))), limit
    )
    return write_parquet(top_items_df, resolve_output_folder(spark, data_dir, output))


def daily_top_items_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write daily top-N reports partitioned by ``day``. If ``days`` is given, overwrite only those partitions.

    Deduplication runs across all days, because records for the same detection can fall on different days.
    """
    output = resolve_output_folder(spark, data_dir, output)
    counts_df = clean_table(spark, data_dir).counts(
        ["day", *LOCATION_ITEM_KEYS], {"day": to_calendar_date(col(DETECTED_AT))}
    )
    day_filter = col("day").isin(*days) if days else col("day").isNotNull()
    reports_df = get_top_n_per_group(
        counts_df.filter(day_filter),
        ["day"],
        get_report_sort_order(ReportSpec(LOCATION_ITEM_KEYS)),
        limit,
    )
    if not days:
        return write_parquet(reports_df, output, ["day"])

    # Overwrite each requested partition even if it is now empty, so that no stale report remains.
    reports_df = materialize(reports_df)
    for day in days:
        write_single_file(
            reports_df.filter(col("day") == day).drop("day"),
            f"{output}/day={day.isoformat()}",
        )
    return (
        spark.read.schema(reports_df.schema).parquet(output).select(reports_df.columns)
    )


def _resolve_report_paths(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[str, str, str]:
    return (
        LOCATIONS.path(data_dir),
        DETECTIONS.path(data_dir),
        resolve_output_folder(spark, data_dir, output),
    )
