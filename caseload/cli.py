"""Run any job from the command line: `python -m caseload <job> <folder> [options]`.

CLI options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import DataError
from caseload.plans import (
    cohort,
    environment,
    holdout,
    ingest,
    modelling,
    quality,
    revisions,
    robustness,
    stages,
    stored_model,
    study,
)
from caseload.streaming import cases, monitors

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    study,
    ingest,
    quality,
    cohort,
    environment,
    stages,
    revisions,
    modelling,
    robustness,
    holdout,
    stored_model,
    cases,
    monitors,
)


def find_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="caseload", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as new Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for the selected job, excluding the Spark session."""
    parsed, job_kwargs = vars(args), {}
    for parameter in _get_job_parameters(args.job):
        if dataclasses.is_dataclass(parameter.default):
            names = (field.name for field in dataclasses.fields(parameter.default))
            job_kwargs[parameter.name] = parameter.annotation(
                *(parsed[name] for name in names)
            )
        else:
            job_kwargs[parameter.name] = parsed[parameter.name]
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run a job and print the first rows of its result. Return 1 if it raises `DataError`."""
    parser = build_parser(modules)
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_arguments(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseload").setLevel(logging.INFO)
    spark = _start_session(args.conf)
    try:
        result_df = args.job(spark, **job_kwargs)
    except DataError as error:
        log.error("%s", error)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.show, truncate=60)
    return 0


def _start_session(settings: Sequence[str]) -> SparkSession:
    builder = SparkSession.builder.appName("caseload").config(
        "spark.ui.enabled", "false"
    )
    for setting in settings:
        key, _, value = setting.partition("=")
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif default is not parameter.empty:
        _add_option(parser, name, parameter.annotation, default)
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(_format_flag(name), required=True)
    else:
        parser.add_argument(name)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Sequence:
        kwargs = {"nargs": "*"}
    elif get_origin(annotation) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": next(iter(get_args(annotation)), annotation)}
    parser.add_argument(
        _format_flag(name), default=default, help="default: %(default)s", **kwargs
    )


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
