"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from reelkeep import plans, streaming
from reelkeep.session import build_session
from reelkeep.workspace import temporary_steps

# A job takes the SparkSession first, followed by one of these directory parameters.
_FOLDER_PARAMS = {
    "data_dir": "the folder that holds the inputs",
    "catalog_dir": "the folder of a loaded catalogue",
    "backup_dir": "the folder that holds the snapshots",
}
_HELP = _FOLDER_PARAMS | {
    "target": "where the job keeps what it stores; default: a new shared folder",
    "every": "keep running and look for files this often, for example '1 minute'",
}


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    is_public = not function.__name__.startswith("_")
    return is_public and any(
        leading_params == ["spark", dir_param] for dir_param in _FOLDER_PARAMS
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return ``add_argument`` kwargs for a scalar, optional or sequence type annotation."""
    arg_type, *_ = get_args(annotation) or [annotation]
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    nargs = "+" if get_origin(annotation) is Sequence else None
    return {"type": _instant if arg_type is datetime else arg_type, "nargs": nargs}


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    kwargs = _get_argparse_kwargs(parameter.annotation)
    if parameter.default is parameter.empty:
        subparser.add_argument(name, help=_HELP.get(name), **kwargs)
    else:
        option = f"--{name.replace('_', '-')}"
        help_text = _HELP.get(name, "default: %(default)s")
        subparser.add_argument(
            option, default=parameter.default, help=help_text, **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="reelkeep", description="Run one catalogue job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelkeep").setLevel(logging.INFO)
    spark = build_session()
    with temporary_steps(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(50, truncate=60)
