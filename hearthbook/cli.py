"""Run a job from a shell or a scheduler. Options map to the job function's parameters.

The default period is based on the current date, so scheduled runs need no date arguments.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType

from hearthbook import jobs, period
from hearthbook.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then write or display its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthbook").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="hearthbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*jobs.ALL_JOBS, *jobs.OPERATIONS):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    type_hints = typing.get_type_hints(job)
    period_defaults = period.get_period_defaults(datetime.now(UTC).date())
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        default = parameter.default
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=(
                period_defaults.get(default, default)
                if isinstance(default, date | tuple)
                else default
            ),
            help=None if required else "default: %(default)s",
            **_get_argument_options(type_hints[parameter.name]),
        )
    subparser.add_argument("--output", help="a new folder for the result as Parquet")


def _get_argument_options(type_hint) -> dict:
    """Return the ``add_argument`` options for parsing a value of the given type."""
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _PARSERS.get(type_hint, type_hint)}
