"""Command-line interface for running scheduled jobs and ad hoc queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from larder.commands import JOBS, Inputs, MissingInput
from larder.plans.mart import NotLoaded
from larder.quality.sizes import SizeCheckFailed
from larder.registry import discover_queries
from larder.session import build_session
from larder.warehouse import Warehouse

log = logging.getLogger(__name__)

_SOURCE_HELP = {
    field.name: field.metadata["help"]
    for field in dataclasses.fields(Inputs)
    if field.metadata
}
_OPTION_TYPES = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the size check fails or a dependency is not loaded."""
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except MissingInput as exc:
        parser.error(str(exc))
    except (SizeCheckFailed, NotLoaded) as exc:
        log.error("The job was blocked: %s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the queries.").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser("query", help="Run a query on a snapshot.")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--snapshot", required=True, help="folder with the input tables as Parquet"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name, param in _get_job_options(job).items():
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            job_parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs,
                **_OPTION_TYPES[param.annotation],
            )
        if "warehouse" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--warehouse", required=True, help="root folder of the zones and tables"
            )
            job_parser.add_argument(
                "--database", default="larder", help="catalog database of the tables"
            )
        for name, description in _SOURCE_HELP.items():
            job_parser.add_argument(f"--{name}", help=description)
        job_parser.set_defaults(run=_run_job, job=job)
    return parser


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return {
        param.name: param for param in parameters if param.kind is param.KEYWORD_ONLY
    }


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:32} {inspect.getdoc(query)}")


def _run_query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](build_session(), options.snapshot)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job_kwargs = {
        name: getattr(options, name) for name in _get_job_options(options.job)
    }
    if "warehouse" in options:
        job_kwargs["warehouse"] = Warehouse.open(
            spark, options.warehouse, options.database
        )
    options.job(
        Inputs(spark, **{name: getattr(options, name) for name in _SOURCE_HELP}),
        **job_kwargs,
    )
