"""Command-line interface: ``python -m tallymark {report,config,job,stream} ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tallymark.catalog import STREAMS, Job, all_jobs
from tallymark.errors import TallymarkError
from tallymark.jobs.reports import item_report
from tallymark.plans.config import load_config, run_config
from tallymark.runtime.session import build_session
from tallymark.sources.parquet import require_disjoint_paths, write_parquet
from tallymark.sources.tables import resolve_output_folder

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps a job parameter's type annotation to its add_argument() keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 2 for usage errors and 1 for file or parameter errors."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymark").setLevel(logging.INFO)
    try:
        args.command(build_session(args.cluster, dict(args.conf)), args)
    except TallymarkError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Each job's options are derived from its function signature."""
    parser = argparse.ArgumentParser(
        prog="tallymark", description="Master and transaction reporting on Spark."
    )
    parser.add_argument(
        "--cluster", metavar="URL", help="the Spark master URL, such as local[8]"
    )
    _add_key_value_argument(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    report = add_command("report", _report)
    report.add_argument("master_path", help="the Parquet file or folder of locations")
    report.add_argument(
        "transaction_path", help="the Parquet file or folder of detections"
    )
    report.add_argument(
        "output", help="the folder for the report; an earlier report there is replaced"
    )
    report.add_argument("limit", type=int, metavar="N", help="the number of rows")
    report.add_argument(
        "--ascending", action="store_true", help="rank the least detected first"
    )
    report.add_argument(
        "--text-order",
        action="store_true",
        help="compare counts as text, so that 9 outranks 676",
    )
    report.add_argument(
        "--work-dir", help="store the stages here, and resume from them after a stop"
    )

    config = add_command("config", _run_config_command)
    config.add_argument("file", help="a TOML file on this machine")
    _add_key_value_argument(
        config, "--set", "the value for ${NAME} in the file's paths"
    )

    jobs = add_command("job", _run_job_command).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            jobs.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    stream = add_command("stream", _run_stream_command)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("data_dir", help="the folder that holds the masters")
    stream.add_argument("landing", help="the folder in which Parquet files arrive")
    stream.add_argument("output", help="the folder for results and the checkpoint")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often: '1 minute'",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    return parser


def _report(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the top N location-item pairs by detection count to a single Parquet file."""
    options = {
        "ascending": given.ascending,
        "text_order": given.text_order,
        "work_dir": given.work_dir,
    }
    report_df = item_report(
        spark,
        given.master_path,
        given.transaction_path,
        given.output,
        given.limit,
        **options,
    )
    report_df.show(truncate=False)


def _run_config_command(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the reports defined in a configuration file, for any master and transaction data."""
    run_config(spark, load_config(given.file, dict(given.set)))


def _run_job_command(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a job on a data folder and show the first rows of its result."""
    options = {name: getattr(given, name) for name in _get_job_options(given.job)}
    if given.save:
        folders = filter(None, (given.save, options.get("output")))
        require_disjoint_paths(
            spark,
            [
                resolve_output_folder(spark, given.data_dir, folder)
                for folder in folders
            ],
            [],
        )
    result_df = given.job(spark, given.data_dir, **options)
    (write_parquet(result_df, given.save) if given.save else result_df).show(
        truncate=60
    )


def _run_stream_command(spark: SparkSession, given: argparse.Namespace) -> None:
    """Process the files that have arrived in a landing folder since the last run."""
    job = STREAMS[given.name](spark, given.data_dir, given.output, given.landing)
    job.start(given.every, given.max_files).awaitTermination()


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir", help="the folder that holds each table as NAME.parquet"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result here as Parquet"
    )
    for name, param in _get_job_options(job).items():
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=param.default,
            help="default: %(default)s",
            **kwargs,
        )


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    """Return the parameters of ``job`` after ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    # argparse shows this function's name in its "invalid assignment value" error.
    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=VALUE",
        help=help_text,
    )
