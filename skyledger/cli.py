"""Load, audit and query a warehouse of daily weather per city."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame

from skyledger.functions.dates import utc_now
from skyledger.jobs import ALL_JOBS
from skyledger.session import session_builder
from skyledger.sources import exports

_WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "parquet": lambda df, output_dir: df.write.parquet(output_dir),
    "csv": exports.write_csv,
    "json": exports.write_json,
}

_OPTION_TYPES = {
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "*"},
}

# These are optional in notebooks, but scheduled jobs must set their inputs and outputs explicitly.
_REQUIRED_OPTIONS = {
    "warehouse_dir": "the warehouse to write to, which is created if need be",
    "export_dir": "a new folder for the files",
    "url_template": "the address of the weather service",
    "run_date": "the last day of the run's window, as yyyy-mm-dd",
    "city": "the city's exact name",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`. Exceptions propagate, so failures exit with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    job = options["job"]
    spark = session_builder(f"skyledger {job.__name__}").getOrCreate()
    result_df = _call_with_options(job, options | {"spark": spark})
    if options["output"]:
        _WRITERS[options["format"]](result_df, options["output"])
    elif options["show"]:
        result_df.show(options["show"], truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in ALL_JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder to read: plain tables or a warehouse"
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=_WRITERS, default="parquet", help="of --output"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in _get_parameters(func).items():
        param_type = parameter.annotation
        if name in ("spark", "data_dir"):
            continue
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if isinstance(param_type, UnionType):
            param_type, _none_type = get_args(param_type)
        if name in _REQUIRED_OPTIONS:
            option_kwargs = {"required": True, "help": _REQUIRED_OPTIONS[name]}
        elif name == "load_time":
            option_kwargs = {"default": utc_now(), "help": "default: now, in UTC"}
        elif param_type == Sequence[str]:
            option_kwargs = {"help": "default: all"}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        type_kwargs = _OPTION_TYPES.get(param_type, {"type": param_type})
        parser.add_argument(
            f"--{name.replace('_', '-')}", **type_kwargs, **option_kwargs
        )


def _call_with_options(func: Callable, options: dict[str, Any]) -> Any:
    """Call `func` with the options in its signature, building dataclass arguments recursively."""
    kwargs = {}
    for name, parameter in _get_parameters(func).items():
        is_dataclass = dataclasses.is_dataclass(parameter.annotation)
        kwargs[name] = (
            _call_with_options(parameter.annotation, options)
            if is_dataclass
            else options[name]
        )
    return func(**kwargs)


def _get_parameters(func: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(func, eval_str=True).parameters)
