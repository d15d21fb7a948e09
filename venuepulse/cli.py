"""Command-line interface to run stages, erase users, browse published outputs or run a predefined query."""

import argparse
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from venuepulse.jobs.erase import erase
from venuepulse.jobs.serve import Dashboard, Source
from venuepulse.jobs.stages import STAGES, run_stage
from venuepulse.queries.catalog import QUERIES, format_query_guide
from venuepulse.runtime.session import open_session
from venuepulse.settings import Settings, SettingsError, read_config
from venuepulse.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then stop the Spark session even if the command fails."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("venuepulse").setLevel(logging.INFO)
    try:
        conf = read_config(options.config) if options.config else {}
        with open_session(f"venuepulse {options.command}", conf) as spark:
            options.action(spark, options)
    except SettingsError as error:
        parser.error(str(error))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = Settings.of(spark)
    for stage in options.stages:
        run_stage(spark, stage, settings)


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    erase(Lake(spark, Settings.of(spark).root), spark.read.parquet(options.users))


def _run_browse(spark: SparkSession, options: argparse.Namespace) -> None:
    dashboard = Dashboard.open(spark, Settings.of(spark), options.source)
    if options.category is None:
        _write_or_show(dashboard.category_menu().orderBy("category"), options)
    elif options.name is None:
        _write_or_show(dashboard.name_menu(options.category).orderBy("name"), options)
    else:
        _write_or_show(
            dashboard.chart(options.name, options.category).orderBy(
                "week", "business_id"
            ),
            options,
        )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(QUERIES[options.name](spark, options.tables), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="venuepulse", description="Weekly activity of local businesses, on Spark."
    )
    parser.add_argument(
        "-c",
        "--config",
        help="TOML file of Spark settings, on top of those from spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser("run", help="run stages in the given order")
    run_parser.add_argument("stages", nargs="+", type=str.lower, choices=list(STAGES))
    run_parser.set_defaults(action=_run)

    erase_parser = subparsers.add_parser(
        "erase", help="remove users from the cleaned and aggregated zones"
    )
    erase_parser.add_argument(
        "users", help="a Parquet table with the user_id of everyone to erase"
    )
    erase_parser.set_defaults(action=_run_erase)

    browse_parser = subparsers.add_parser(
        "browse",
        help="list the categories, the names in one, or a name's weekly series",
    )
    browse_parser.add_argument("category", nargs="?")
    browse_parser.add_argument("name", nargs="?")
    browse_parser.add_argument("--source", choices=get_args(Source), default="storage")
    browse_parser.set_defaults(action=_run_browse)

    query_parser = subparsers.add_parser(
        "query",
        help="run a ready-made query on a folder of input tables",
        epilog=format_query_guide(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("tables", help="the folder of the input tables")
    query_parser.set_defaults(action=_run_query)

    for subparser in (browse_parser, query_parser):
        subparser.add_argument(
            "-o", "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "-n",
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
    return parser
