"""Command-line interface with one subcommand per job and the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import SparkSession

from lendloom.catalog import Job, get_all_jobs, get_job_domain, get_job_summary
from lendloom.plans.offers.rules import TakeupWindow
from lendloom.session import build_session
from lendloom.sources.namespace import Namespace
from lendloom.sources.store import TableStore

# argparse settings for each parameter type. Parameters of other types can only be set from Python.
OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    tuple[date, date]: {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    },
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+", "metavar": "DATE"},
    TakeupWindow: {"type": TakeupWindow, "choices": list(TakeupWindow)},
}


def _get_job_options(job: Job) -> dict[str, dict[str, Any]]:
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and name != "output"
            and param_type in OPTION_TYPES
        ):
            options[name] = {**OPTION_TYPES[param_type], "default": parameter.default}
    return options


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendloom", description="Run a lending analytics job on Spark."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        command = commands.add_parser(
            name,
            help=f"[{get_job_domain(job)}] {get_job_summary(job)}",
            description=job.__doc__,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="the folder of the raw tables, or catalog:NAMESPACE"
        )
        command.add_argument(
            "--output",
            help="the folder for the job's tables; without it nothing is kept",
        )
        command.add_argument(
            "--expose",
            metavar="NAMESPACE",
            help="name all tables of the output in the catalog",
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        for option, settings in _get_job_options(job).items():
            command.add_argument(
                f"--{option.replace('_', '-')}", help="default: %(default)s", **settings
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. If it writes no tables itself, ``--output`` saves its result under the job's name."""
    job = args.job
    if args.expose and not args.output:
        raise ValueError("--expose needs --output")
    options = {name: getattr(args, name) for name in _get_job_options(job)}
    if "output" in inspect.signature(job).parameters:
        result = job(spark, args.data_dir, output=args.output, **options)
    else:
        result = job(spark, args.data_dir, **options)
        if args.output:
            result = TableStore(spark, args.output).publish(job.__name__, result)
    if args.expose:
        Namespace(spark, args.expose, args.output).expose_all()
    if args.show:
        result.show(args.show, truncate=False)


def main() -> None:
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendloom").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
