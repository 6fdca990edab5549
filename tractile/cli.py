"""Command-line interface: ``python -m tractile JOB ...``. Options are derived from each job's function signature."""

import argparse
import importlib
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tractile import models, plans, streaming
from tractile.workspace import get_session, new_scratch_path

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: types.ModuleType) -> Jobs:
    """Return a module's jobs by name: the public functions it defines whose first parameter is ``spark``."""
    module_functions = (
        (name, job)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
    )
    return {
        name: job
        for name, job in module_functions
        if name[0] != "_" and list(inspect.signature(job).parameters)[:1] == ["spark"]
    }


def discover_jobs() -> Jobs:
    """Import every module in the job packages and return their jobs by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def inclusive_range(text: str) -> range:
    """Parse a string such as '2016-2023' or '2020' into a range that includes both endpoints."""
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def _argument_settings(annotation) -> dict:
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Sequence:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    return (
        {"type": inclusive_range, "metavar": "FIRST-LAST"}
        if annotation is range
        else {"type": annotation}
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tractile", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            settings = _argument_settings(parameter.annotation)
            default = parameter.default
            if default is inspect.Parameter.empty:
                subparser.add_argument(parameter.name, **settings)
                continue
            display_default = (
                f"{default[0]}-{default[-1]}" if isinstance(default, range) else default
            )
            help_text = None if default is None else f"default: {display_default}"
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=default,
                help=help_text,
                **settings,
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    spark = get_session()
    for name in options.keys() & {"output", "warehouse"}:
        options[name] = options[name] or new_scratch_path(spark, job.__name__)
        print(f"Writing to {options[name]}")
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
