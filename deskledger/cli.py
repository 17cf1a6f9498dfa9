"""The command line: `python -m deskledger refresh`, `refresh-feeds`, `report` and `query`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deskledger.functions.times import EASTERN
from deskledger.plans.answers import write_answers
from deskledger.plans.feed_refresh import refresh_undeclared_feeds
from deskledger.plans.refresh import RefreshOptions, refresh_csv_folders
from deskledger.queries import (
    calls,
    changes,
    feeds,
    models,
    publishing,
    quality,
    reports,
)
from deskledger.session import build_session
from deskledger.sinks.files import FORMATS, write_table
from deskledger.sources.feeds import read_feed_folder

_QUERIES = {
    name: function
    for module in (reports, calls, changes, quality, feeds, publishing, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh_csv_folders(
        spark,
        args.snapshots,
        args.deltas,
        args.output,
        args.months,
        args.format,
        args.catalog_schema,
        answer_folder=args.report,
        options=RefreshOptions(
            zone=args.zone,
            strict_times=args.strict_times,
            short_times=args.short_times,
            verify=args.verify,
            run_id=args.run_id,
        ),
    )


def _refresh_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    files = read_feed_folder(spark, args.feeds)
    refresh_undeclared_feeds(
        files, args.output, args.table, args.format, args.catalog_schema, args.zone
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    write_answers(spark, args.catalog_schema, args.output, args.format)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    write_table(
        _QUERIES[args.name](spark, args.tables), args.output, args.name, args.format
    )


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to write the tables"
    )
    output_options.add_argument("--format", choices=FORMATS, default="csv")
    refresh_options = argparse.ArgumentParser(add_help=False, parents=[output_options])
    refresh_options.add_argument(
        "--catalog-schema",
        metavar="SCHEMA",
        help="also publish the tables in this schema",
    )
    refresh_options.add_argument(
        "--zone",
        default=EASTERN,
        help="time zone of the written times (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="deskledger", description="Refresh and report on contact-centre data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    command = subparsers.add_parser(
        "refresh", parents=[refresh_options], help="apply CSV deltas to CSV snapshots"
    )
    command.add_argument(
        "--snapshots", required=True, metavar="FOLDER", help="holds TABLE.csv"
    )
    command.add_argument(
        "--deltas", required=True, metavar="FOLDER", help="holds TABLE_delta_YYYYMM.csv"
    )
    command.add_argument(
        "--months",
        metavar="YYYYMM,...",
        help="apply only these (default: all that are found)",
    )
    command.add_argument(
        "--strict-times", action="store_true", help="fail on unreadable time text"
    )
    command.add_argument(
        "--short-times",
        action="store_true",
        help="also read times without seconds and bare dates",
    )
    command.add_argument(
        "--verify",
        action="store_true",
        help="count the written rows against the delivered ones",
    )
    command.add_argument(
        "--run-id", help="a retry with the same id keeps the tables that are finished"
    )
    command.add_argument(
        "--report",
        metavar="FOLDER",
        help="also write the report and all its answers here",
    )
    command.set_defaults(run=_refresh)

    command = subparsers.add_parser(
        "refresh-feeds", parents=[refresh_options], help="refresh many feeds in one job"
    )
    command.add_argument(
        "--feeds",
        required=True,
        metavar="FOLDER",
        help="holds FEED/initial and FEED/delta",
    )
    command.add_argument(
        "--table",
        action="append",
        default=[],
        help="also write this table with a column per header name (repeatable)",
    )
    command.set_defaults(run=_refresh_feeds)

    command = subparsers.add_parser(
        "report",
        parents=[output_options],
        help="define the report view and write its answers",
    )
    command.add_argument(
        "--catalog-schema",
        required=True,
        metavar="SCHEMA",
        help="holds the published tables",
    )
    command.set_defaults(run=_report)

    command = subparsers.add_parser(
        "query",
        parents=[output_options],
        help="write the result of a ready-made query",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
            for name, query in _QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", choices=_QUERIES, metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--tables", required=True, metavar="FOLDER", help="holds the Parquet tables"
    )
    command.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, logging its progress and key checks to standard error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _refresh and args.report and not args.catalog_schema:
        parser.error(
            "the report is a view over published tables, so --report needs --catalog-schema"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("deskledger").setLevel(logging.INFO)
    args.run(build_session(), args)
