"""The report job split into checkpointed stages, so an interrupted run can resume."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallymark.operators.relational import count_by
from tallymark.plans.clean import CleanTable
from tallymark.plans.report import write_report
from tallymark.plans.spec import CleanSpec, ReportSpec
from tallymark.runtime.files import StoragePath, compute_files_digest
from tallymark.sources.parquet import (
    read_parquet,
    require_disjoint_paths,
    require_columns,
    write_parquet,
)

_log = logging.getLogger(__name__)


class StagedRun:
    """A single attempt of a resumable report job. Running a stage first completes its upstream stages.

    A completed stage writes a manifest to ``work_dir`` with its parameters and the digests of its input and output
    files. A stage is skipped only if all three still match, so partial, corrupt or stale output is recomputed.
    ``executed`` lists the stages that actually ran in this attempt.
    """

    def __init__(
        self, spark: SparkSession, spec: CleanSpec, report: ReportSpec, work_dir: str
    ):
        self._spark = spark
        self._spec = spec
        self._report = report
        self._work_dir = work_dir
        self._table = CleanTable.read(spark, spec)
        self._files_of: dict[str, str] = {}
        self.executed: list[str] = []
        require_columns(self._table.columns, report.needed_columns, "the clean table")
        require_disjoint_paths(spark, [work_dir], spec.paths)

    def clean(self) -> DataFrame:
        """Run the first stage, which writes the clean table."""
        inputs = {
            "parameters": asdict(self._spec),
            "read": compute_files_digest(self._spark, self._spec.paths),
        }
        path = f"{self._work_dir}/clean"
        return self._stage(
            "clean", path, inputs, lambda: write_parquet(self._table.rows(), path)
        )

    def counts(self) -> DataFrame:
        """Run the second stage, which writes the counts per group."""
        clean_df = self.clean()
        group_by = self._report.needed_columns
        inputs = {"parameters": group_by, "read": self._files_of["clean"]}
        path = f"{self._work_dir}/counts"
        return self._stage(
            "counts",
            path,
            inputs,
            lambda: write_parquet(count_by(clean_df, group_by), path),
        )

    def report(self, output_path: str) -> DataFrame:
        """Run the final stage, which writes the report to ``output_path``."""
        require_disjoint_paths(
            self._spark, [output_path], [self._work_dir, *self._spec.paths]
        )
        counts_df = self.counts()
        inputs = {"parameters": asdict(self._report), "read": self._files_of["counts"]}
        return self._stage(
            "report",
            output_path,
            inputs,
            lambda: write_report(counts_df, self._report, output_path),
        )

    def _stage(
        self,
        name: str,
        path: str,
        inputs: dict[str, object],
        write_output: Callable[[], DataFrame],
    ) -> DataFrame:
        manifest = StoragePath(self._spark, f"{self._work_dir}/receipts/{name}.json")

        def build_manifest() -> str:
            self._files_of[name] = compute_files_digest(self._spark, [path])
            return json.dumps(
                {**inputs, "wrote": self._files_of[name]},
                indent=2,
                sort_keys=True,
                default=str,
            )

        if (
            manifest.exists()
            and StoragePath(self._spark, path).exists()
            and manifest.read_text() == build_manifest()
        ):
            _log.info("stage %s is finished; skipping it", name)
            return read_parquet(self._spark, path)
        output_df = write_output()
        manifest.write_text(build_manifest())
        self.executed.append(name)
        return output_df
