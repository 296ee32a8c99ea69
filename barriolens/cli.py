"""Command-line interface: ``barriolens <job> <data folder> [options]``. Options come from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from barriolens.catalog import all_jobs
from barriolens.session import build_session

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_options(target: Callable) -> dict[str, tuple[Any, Any]]:
    """Return the type and default of each optional parameter of a job or settings class."""
    type_hints = get_type_hints(target)
    params = inspect.signature(target).parameters.values()
    return {
        param.name: (type_hints[param.name], param.default)
        for param in params
        if param.default is not param.empty
    }


def _parse_weight(text: str) -> tuple[str, int]:
    key, _, value = text.rpartition("=")
    return key, int(value)


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, time_defaults: Mapping[str, date]
) -> None:
    for name, (arg_type, default) in _get_options(target).items():
        flag = name.replace("_", "-")
        common_kwargs = {
            "default": time_defaults.get(name, default),
            "help": "default: %(default)r",
        }
        if get_origin(arg_type) is UnionType:
            (arg_type,) = set(get_args(arg_type)) - {NoneType}
            if default is not None:
                unset_kwargs = {
                    "action": "store_const",
                    "const": None,
                    "default": default,
                    "help": f"leave {flag} unset",
                }
                parser.add_argument(f"--no-{flag}", dest=name, **unset_kwargs)
        if dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type, time_defaults)
        elif arg_type is bool:
            parser.add_argument(f"--{flag}", action="store_true")
        elif get_origin(arg_type) is Mapping:
            parser.add_argument(
                f"--{flag}",
                nargs="+",
                type=_parse_weight,
                metavar="KEY=N",
                **common_kwargs,
            )
        elif get_origin(arg_type) is Sequence:
            parser.add_argument(
                f"--{flag}", nargs="+", type=get_args(arg_type)[0], **common_kwargs
            )
        else:
            parser.add_argument(
                f"--{flag}", type=_TYPE_PARSERS.get(arg_type, arg_type), **common_kwargs
            )


def _extract_arguments(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def get_value(name: str, arg_type: Any) -> Any:
        if dataclasses.is_dataclass(arg_type):
            return arg_type(**_extract_arguments(arg_type, args))
        return (
            dict(getattr(args, name))
            if get_origin(arg_type) is Mapping
            else getattr(args, name)
        )

    return {
        name: get_value(name, arg_type)
        for name, (arg_type, _) in _get_options(target).items()
    }


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``as_of`` and ``run_at`` default to ``now``."""
    parser = argparse.ArgumentParser(
        prog="barriolens", description="Run a listing or community job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the stored tables")
        subparser.add_argument(
            "--result-dir", help="save the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        _add_options(subparser, job, {"as_of": now.date(), "run_at": now})
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("barriolens").setLevel(logging.INFO)
    parser = build_parser(datetime.now(UTC).replace(tzinfo=None, microsecond=0))
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        result_df = args.job(spark, args.data_dir, **_extract_arguments(args.job, args))
    except ValueError as error:
        parser.error(str(error))
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
        result_df = spark.read.schema(result_df.schema).parquet(args.result_dir)
    if args.show:
        result_df.show(args.show, truncate=40)
