"""Command-line interface: ``python -m gridlens JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from gridlens.plans import (
    countries,
    feeds,
    loads,
    models,
    oil,
    power,
    store,
    streams,
    telemetry,
)
from gridlens.session import build_session
from gridlens.sources.feed import Feed
from gridlens.storage.table import publish

JOB_MODULES = (loads, feeds, store, countries, power, oil, telemetry, models, streams)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="gridlens", description="Energy analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="publish the result here instead of showing it"
        )
        subparser.add_argument("--local-cores", type=int, help="run on this machine")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **_get_argument_options(parameter)
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if parameter.annotation in (int, float):
        return {"type": parameter.annotation}
    if parameter.annotation == tuple[int, int]:
        return {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}
    if parameter.annotation in (Sequence[str] | None, Sequence[Feed | str]):
        return {"nargs": "+"}
    return {}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then publish its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridlens").setLevel(logging.INFO)
    result_df = job(build_session(options.pop("local_cores")), **options)
    if output:
        publish(result_df, output)
    else:
        result_df.show(truncate=40)
