"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from dataclasses import is_dataclass
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from loanloom import plans
from loanloom.session import start_session

_HELPER_MODULES = ("inputs", "sql")

logger = logging.getLogger(__name__)


def discover_jobs(
    modules: Iterable[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions whose first parameters are `spark` and `data_dir`, searching `plans` by default."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name not in _HELPER_MODULES
    )
    return {
        name: function
        for module in modules
        or (import_module(f"{plans.__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _json_value(text: str):
    return json.loads(
        Path(text[1:]).read_text(encoding="utf-8") if text.startswith("@") else text
    )


def _get_arg_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    if parameter.annotation in (str, str | None):
        return str
    if is_dataclass(parameter.annotation):
        return lambda text: parameter.annotation(**_json_value(text))
    return _json_value


def build_parser(modules: Iterable[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job from `discover_jobs`."""
    parser = argparse.ArgumentParser(
        "loanloom",
        epilog="Options other than names and paths take JSON, or @FILE to read it from a file.",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default whatever the Spark configuration names",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument("--save", help="a new folder for the whole result, as Parquet")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs(modules).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=_get_arg_converter(parameter),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, modules: Iterable[ModuleType] = ()) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job, master, show_rows, output_dir = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    try:
        result = job(start_session(job.__name__, master), **options)
        if output_dir:
            result.write.parquet(output_dir)
            result = result.sparkSession.read.parquet(output_dir)
        result.show(show_rows)
    except (FileNotFoundError, LookupError, RuntimeError, ValueError) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
