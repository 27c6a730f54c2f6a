"""CLI: ``salesmart JOB SOURCE [options]`` runs a job and prints or saves its result."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from string import Template

from salesmart.errors import SalesmartError
from salesmart.jobs import JOBS
from salesmart.operators.conform import NullPolicy
from salesmart.scratch import temporary_steps
from salesmart.session import build_session
from salesmart.sources.database import Connection, Database
from salesmart.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)


def read_connection(path: str) -> Connection:
    """Load database settings from JSON, expanding ``${NAME}`` environment variables in options."""
    try:
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        options = {
            name: Template(str(value)).substitute(os.environ)
            for name, value in settings.pop("options", {}).items()
        }
        return Connection(**settings, options=options)
    except KeyError as error:
        raise argparse.ArgumentTypeError(f"{path} needs the variable {error}") from None
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from None


def _parse_location(text: str) -> str | Connection:
    return read_connection(text) if text.endswith(".json") else text


# Maps each job parameter to its CLI type converter and help text.
_PARAMETERS = {
    "source": (
        _parse_location,
        "a folder, a pattern of .csv files or a database's .json settings",
    ),
    "target": (
        _parse_location,
        "the folder to write to; some jobs also take .json settings",
    ),
    "connection": (read_connection, "a database's .json settings"),
    "delivery": (str, "a name for the delivery, by which a rerun recognises it"),
    "rebuild": (
        bool,
        "replace all tables, with new ids and without sales from elsewhere",
    ),
    "file_ids": (
        lambda text: [*map(int, text.split(","))],
        "the files' ids, parted by commas",
    ),
    "namespace": (str, "the namespace of Spark's catalog to publish in"),
    "date_format": (str, "how the files write dates (default: %(default)s)"),
    "nulls": (NullPolicy, "keep, fill or fail (default: keep)"),
    "pace": (
        lambda text: TriggerConfig(interval=text),
        "keep running, with a batch every '1 minute', say",
    ),
    "sql": (str, "the statement to run"),
    "places": (int, "the length of each list (default: %(default)s)"),
    "segments": (int, "the number of segments (default: %(default)s)"),
    "test_days": (int, "the latest days to hold out (default: %(default)s)"),
    "test_months": (int, "the latest months to hold out (default: %(default)s)"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return exit code 1 if its data is missing or fails validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )

    job = JOBS[args.job]
    spark = build_session(f"salesmart {args.job}")
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    for arg_name in ("source", "target"):
        if isinstance(job_kwargs.get(arg_name), Connection):
            job_kwargs[arg_name] = Database(spark, job_kwargs[arg_name])
    try:
        with temporary_steps(spark):
            result = job(spark, **job_kwargs)
            if args.output:
                result.write.parquet(args.output)
            else:
                result.show(args.show, truncate=False)
    except (FileNotFoundError, SalesmartError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "salesmart", description="Run a job on retail sales tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_parameter(command, parameter)
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="or print this many of its rows"
        )
        command.add_argument(
            "--quiet", action="store_true", help="log only warnings and errors"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    converter, help_text = _PARAMETERS[parameter.name]
    if parameter.name == "source":
        command.add_argument("source", type=converter, help=help_text)
    elif converter is bool:
        command.add_argument(f"--{parameter.name}", action="store_true", help=help_text)
    else:
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=converter,
            help=help_text,
            default=parameter.default,
            required=parameter.default is parameter.empty,
        )
