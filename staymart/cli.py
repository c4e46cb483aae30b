"""Command-line interface: `python -m staymart <job> <data_dir> [options]`.

A job's options are the keyword parameters of its function in `staymart.jobs`.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from staymart import jobs
from staymart.session import build_session
from staymart.sources.flat_files import write_csv, write_json
from staymart.sources.tables import write_table

WRITERS = {"parquet": write_table, "csv": write_csv, "json": write_json}
# Option value converters, keyed by parameter type. Lists and mappings are passed as JSON.
_CONVERTERS = {str: str, str | None: str, int: int, date: date.fromisoformat}

Jobs = dict[str, Callable[..., DataFrame]]


def find_jobs() -> Jobs:
    """Discover all jobs in `staymart.jobs` and return them keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if not module_info.ispkg:
            jobs_by_name |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `offered`, which defaults to `find_jobs()`."""
    parser = argparse.ArgumentParser(prog="staymart")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or find_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result here"
        )
        subparser.add_argument(
            "--format", choices=WRITERS, default="parquet", help="for --save"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run one job, and save its result or print the first rows."""
    options = vars(build_parser(offered).parse_args(argv))
    job, path, file_format, num_rows = map(
        options.pop, ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    try:
        result = job(build_session(), options.pop("data_dir"), **options)
        if path:
            WRITERS[file_format](result, path)
        else:
            result.show(num_rows, truncate=False)
    except (OSError, ValueError) as error:
        raise SystemExit(f"staymart: {error}") from error


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is bool:
        kwargs = {"action": "store_true"}
    elif parameter.annotation in _CONVERTERS:
        kwargs = {"type": _CONVERTERS[parameter.annotation]}
    else:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    flag = "--" + parameter.name.replace("_", "-")
    is_required = parameter.default is parameter.empty
    parser.add_argument(flag, default=argparse.SUPPRESS, required=is_required, **kwargs)
