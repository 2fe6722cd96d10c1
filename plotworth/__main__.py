"""Run any job from the command line: python -m plotworth JOB INPUT [options]."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from plotworth.plans import (
    answers,
    build,
    buildings,
    cities,
    delivery,
    estimates,
    imports,
    land,
    maps,
    models,
    refresh,
    sales,
    streams,
    surface,
)
from plotworth.session import build_session
from plotworth.sources.layers import Window

JOB_MODULES = (
    build,
    delivery,
    answers,
    imports,
    sales,
    land,
    surface,
    estimates,
    maps,
    cities,
    buildings,
    models,
    refresh,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the job modules' public functions whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _argparse_kwargs(default: object) -> dict:
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, datetime.date):
        return {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if isinstance(default, Window):
        return {
            "type": lambda text: Window(*map(float, text.split(","))),
            "metavar": "W,S,E,N",
        }
    return {}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an argument or option for each job parameter."""
    parser = argparse.ArgumentParser(prog="plotworth", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            if param.default is inspect.Parameter.empty:
                subparser.add_argument(param.name)
            else:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    **_argparse_kwargs(param.default),
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table, not the screen",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the requested job and show or save its result."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plotworth").setLevel(logging.INFO)
    result_df = job(build_session(), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
