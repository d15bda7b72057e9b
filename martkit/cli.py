"""The command line: `martkit JOB --source FOLDER [--target FOLDER]`, for any job of any package.

A job's other parameters are given as TOML, in a file or one at a time:

    martkit dim_customers --source raw --target marts --set settings.as_of=2025-06-01T00:00:00Z
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from martkit.plans.builds import FAILED
from martkit.plans.warehouse import Warehouse
from martkit.quality.audit import DEVIATES
from martkit.quality.checks import FAIL
from martkit.session import create_session, resolve_output_folder
from martkit.sources.tables import Table

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "marts",
    "lifecycle",
    "quality",
    "metrics",
    "analytics",
    "extracts",
    "incremental",
    "streaming",
    "forecasts",
)


def discover_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [
        importlib.import_module(f"martkit.{package}.jobs") for package in packages
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_job_arguments(job: Job, toml_documents: Sequence[str]) -> dict[str, Any]:
    """Parse a job's keyword arguments from TOML. Later documents override earlier ones, field by field."""
    parameters = inspect.signature(job).parameters
    type_hints = get_type_hints(job)
    arguments = {}
    configurable_params = [
        name for name in parameters if name not in ("spark", "source", "target")
    ]
    for document in toml_documents:
        for name, value in tomllib.loads(document).items():
            if name not in configurable_params:
                raise ValueError(
                    f"{job.__name__} has no parameter {name!r}; it has {configurable_params or 'none'}"
                )
            arguments[name] = _coerce_value(
                value, type_hints[name], arguments.get(name, parameters[name].default)
            )
    return arguments


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> int:
    jobs = discover_jobs(packages)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.job is None:
        for name, job in jobs.items():
            print(f"{name:38}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.job not in jobs:
        parser.error(
            f"there is no job called {options.job!r}; run without arguments for the list"
        )
    if options.source is None:
        parser.error("--source is required")

    job = jobs[options.job]
    signature = inspect.signature(job)
    try:
        arguments = parse_job_arguments(
            job, [*(file.read_text() for file in options.config), *options.set]
        )
        if options.target:
            arguments["target"] = options.target
        signature.bind(None, options.source, **arguments)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{options.job}: {error}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("martkit").setLevel(logging.INFO)
    spark = create_session(options.master)
    if "target" in signature.parameters:
        arguments["target"] = resolve_output_folder(spark, options.target)
        print(f"target: {arguments['target']}")
    result_df = job(spark, options.source, **arguments)
    if options.save:
        result_df = Table(spark, options.save).overwrite(result_df)
    result_df.show(options.show, truncate=60)
    if not options.strict:
        return 0
    if "is_published" in result_df.columns:
        return int(not result_df.where("NOT is_published").isEmpty())
    test_results_df = Warehouse(
        spark, options.source, arguments.get("target")
    ).test_results()
    return int(
        _has_failures(result_df if "status" in result_df.columns else test_results_df)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martkit", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    add = parser.add_argument
    add("job", nargs="?", help="the job to run; leave it out to list them all")
    add("--source", help="the folder that holds the raw tables")
    add(
        "--target",
        help="the folder for the job's tables (default: a new one under spark.checkpoint.dir)",
    )
    add(
        "--config",
        action="append",
        default=[],
        type=Path,
        help="a TOML file of parameters",
    )
    add(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one parameter, as a line of TOML",
    )
    add(
        "--save",
        metavar="TABLE",
        help="also store the job's result as a table at this path",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    add(
        "--strict",
        action="store_true",
        help="exit with 1 if a test fails or a release is withheld",
    )
    add("--master", help="the Spark master, unless spark-submit sets it")
    return parser


def _coerce_value(value: Any, kind: Any, base: Any = None) -> Any:
    """Coerce a TOML value to type `kind`. A TOML table overrides only the given fields of the dataclass `base`."""
    if isinstance(kind, UnionType):
        kind = get_args(kind)[0]
    if dataclasses.is_dataclass(kind):
        type_hints = get_type_hints(kind)
        has_base = isinstance(base, kind)
        fields = {
            name: _coerce_value(item, type_hints.get(name), getattr(base, name, None))
            for name, item in dict(value).items()
        }
        return dataclasses.replace(base, **fields) if has_base else kind(**fields)
    origin_type = get_origin(kind) or kind
    type_args = get_args(kind) or (None,)
    if origin_type is Mapping:
        return {
            type_args[0](name): _coerce_value(item, type_args[-1])
            for name, item in dict(value).items()
        }
    if origin_type in (tuple, Sequence):
        return tuple(
            _coerce_value(item, type_args[0])
            for item in (value if isinstance(value, list) else [value])
        )
    if isinstance(kind, type) and type(value) is not kind:
        raise TypeError(f"{value!r} is not a {kind.__name__}")
    return value


def _has_failures(report: DataFrame) -> bool:
    return not report.where(report["status"].isin(FAIL, FAILED, DEVIATES)).isEmpty()
