"""Jobs that flag duplicates and export them for investigation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymark.operators.duplicates import (
    CONFLICTING,
    FLAG,
    IDENTICAL,
    VALID,
    KeepRule,
    exceptions,
    flag_duplicates,
)
from tallymark.operators.sampling import sample_per_stratum
from tallymark.plans.network import (
    EARLIEST_DETECTION,
    LAST_DETECTION,
    LAST_LOCATION,
    SIGHTING_KEYS,
)
from tallymark.runtime.scratch import materialize
from tallymark.sources.parquet import write_parquet
from tallymark.sources.tables import (
    CAMERA_ID,
    DETECTED_AT,
    DETECTION_ID,
    DETECTIONS,
    ITEM,
    LOCATION,
    LOCATION_ID,
    LOCATIONS,
    resolve_output_folder,
)

SOURCE = "source"


def location_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a duplicate flag to every location row, marking the last record per id as valid."""
    return flag_duplicates(LOCATIONS.read(spark, data_dir), LAST_LOCATION)


def detection_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a duplicate flag to every detection row, marking the earliest record per id as valid."""
    return flag_duplicates(DETECTIONS.read(spark, data_dir), EARLIEST_DETECTION)


def detection_flags_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a duplicate flag to every detection row, for sources where the last record per id is valid."""
    return flag_duplicates(DETECTIONS.read(spark, data_dir), LAST_DETECTION)


def detection_flags_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keep-last flags by comparing whole records as comma-separated text, for validating a migration."""
    return flag_duplicates(
        DETECTIONS.read(spark, data_dir),
        KeepRule((DETECTION_ID,), "last", text_order=True),
    )


def sighting_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sightings (camera, item and time) that were sent under multiple ids, and include the retained id."""
    lowest_id_rule = KeepRule(SIGHTING_KEYS, "first", (DETECTION_ID, LOCATION_ID))
    return flag_duplicates(
        DETECTIONS.read(spark, data_dir), lowest_id_rule, kept=[DETECTION_ID]
    )


def duplicate_exception_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the rejected rows of both inputs, partitioned by source and flag."""
    rejected_df = exceptions(_flag_input_duplicates(spark, data_dir)).select(
        SOURCE, *DETECTIONS.columns, LOCATION, FLAG
    )
    return write_parquet(
        rejected_df,
        resolve_output_folder(spark, data_dir, output),
        partition_by=[SOURCE, FLAG],
    )


def exception_review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejected detections for manual review, stratified by location and flag."""
    flagged_df = flag_duplicates(
        DETECTIONS.read(spark, data_dir), EARLIEST_DETECTION, copy_number_as="copy_no"
    )
    sample_df = sample_per_stratum(
        materialize(exceptions(flagged_df)), [LOCATION_ID, FLAG], size, seed
    )
    return sample_df.select(
        LOCATION_ID,
        FLAG,
        "sample_no",
        "stratum_rows",
        CAMERA_ID,
        DETECTION_ID,
        ITEM,
        DETECTED_AT,
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per input: rows by flag, and valid rows by whether the other input has their location."""
    sources = (DETECTIONS.name, LOCATIONS.name)
    count_exprs = (
        count_if((col(SOURCE) == source) & (col(FLAG) == flag)).alias(
            f"{source}_{flag}"
        )
        for source in sources
        for flag in (VALID, IDENTICAL, CONFLICTING)
    )
    location_counts = (
        _flag_input_duplicates(spark, data_dir).groupBy(LOCATION_ID).agg(*count_exprs)
    )
    is_matched = least(*(col(f"{source}_{VALID}") for source in sources)) > 0

    summary_structs = []
    for source in sources:
        valid, identical, conflicting = (
            col(f"{source}_{flag}") for flag in (VALID, IDENTICAL, CONFLICTING)
        )
        measures = {
            "input_rows": valid + identical + conflicting,
            "y_rows": valid,
            "x_rows": identical,
            "n_rows": conflicting,
            "matched_rows": when(is_matched, valid),
            "unmatched_rows": when(~is_matched, valid),
        }
        totals = (
            zeroifnull(F.sum(measure)).alias(name) for name, measure in measures.items()
        )
        summary_structs.append(struct(lit(source).alias(SOURCE), *totals))
    return location_counts.agg(array(*summary_structs).alias("lines")).select(
        inline("lines")
    )


def _flag_input_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    detections = detection_duplicate_flags(spark, data_dir).withColumn(
        SOURCE, lit(DETECTIONS.name)
    )
    locations = location_duplicate_flags(spark, data_dir).withColumn(
        SOURCE, lit(LOCATIONS.name)
    )
    return detections.unionByName(locations, allowMissingColumns=True)
