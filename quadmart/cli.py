"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from quadmart.jobs import all_jobs
from quadmart.runtime.session import build_session
from quadmart.streaming.runner import TriggerConfig

_ARGUMENT_CONVERTERS = {
    int: int,
    float: float,
    Decimal: Decimal,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job selected by ``argv`` and print its result or write it as Parquet."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    num_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quadmart").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadmart", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    converter = _ARGUMENT_CONVERTERS.get(parameter.annotation, str)
    if parameter.annotation is TriggerConfig:
        command.add_argument(
            "--files-per-batch", type=int, help="most files in a micro-batch"
        )
        command.add_argument(
            "--interval", help="keep running, and look for files this often"
        )
    elif parameter.annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is parameter.empty or parameter.name == "target":
        command.add_argument(flag, type=converter, required=True)
    else:
        command.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )
