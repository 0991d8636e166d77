"""Command-line interface: `tieout JOB --source FOLDER [options]`. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tieout.catalog import JOBS
from tieout.session import build_session
from tieout.sources.store import Store
from tieout.sources.tables import Tables

# Required so that a scheduled job never falls back to a scratch directory or the library's default business date.
_REQUIRED = {
    "target": "folder that the job writes its tables to",
    "as_of": "the business date, as yyyy-MM-dd",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    job_name, source_dirs, output_dir, num_rows = (
        options.pop(key) for key in ("job", "source", "output", "show")
    )
    spark_conf = dict(options.pop("set"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)

    spark = build_session(settings=spark_conf)
    result = JOBS[job_name](spark, Tables(spark, *source_dirs), **options)
    if output_dir:
        result = Store(spark, output_dir).replace(job_name, result)
    result.show(num_rows)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile a ledger with statements on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--source",
            action="append",
            required=True,
            help="folder of tables; of several, the first to hold one wins",
        )
        subparser.add_argument(
            "--output",
            help="folder in which to store the returned rows, under the job's name",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: %(default)s)"
        )
        subparser.add_argument(
            "--set",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="override a Spark setting",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option per job parameter. Keyword-only parameters are meant for other jobs and are skipped."""
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name in _REQUIRED:
            parser.add_argument(
                flag,
                required=True,
                help=_REQUIRED[name],
                **_argparse_options_for_type(hints[name]),
            )
        elif (
            name not in ("spark", "source")
            and parameter.kind is not parameter.KEYWORD_ONLY
        ):
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options_for_type(hints[name]),
            )


def _argparse_options_for_type(hint: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments that parse a value of the hinted type."""
    if isinstance(hint, UnionType):
        (hint,) = set(get_args(hint)) - {NoneType}
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Sequence:
        return {"nargs": "*"}
    return {"type": date.fromisoformat if hint is date else hint}
