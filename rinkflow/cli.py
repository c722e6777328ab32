"""Command-line interface: `python -m rinkflow <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from rinkflow.jobs import JOBS


def _parse_int_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


# argparse settings by job parameter type. Parameters of other types are only available from Python.
OPTION_TYPES: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    int | None: {"type": _parse_int_or_all, "metavar": "NUMBER|all"},
    float | None: {"type": float},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build one subcommand per job, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="rinkflow", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="DIR", help="a new Parquet folder for the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if (
            parameter.default is not parameter.empty
            and parameter.annotation in OPTION_TYPES
        ):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **OPTION_TYPES[parameter.annotation],
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rinkflow").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"rinkflow {job_name}").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    result_df = jobs[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if num_rows:
        result_df.show(num_rows, truncate=False)
