"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kinlake import catalog
from kinlake.analytics import reports
from kinlake.config import ConfigError, Deployment
from kinlake.plans.backfill import backfill
from kinlake.plans.daily import run_daily
from kinlake.plans.refine import restore_warehouse
from kinlake.plans.snapshot import run_users_snapshot
from kinlake.records.files import FileStore
from kinlake.runtime import build_session
from kinlake.schemas import WAREHOUSE_ACTIVITY, WAREHOUSE_IMPACT
from kinlake.streaming.sinks import Target

REPORTS = {
    "avg_time_after_notification": (
        reports.avg_time_after_notification,
        WAREHOUSE_IMPACT,
    ),
    "top_notification_content": (reports.top_notification_content, WAREHOUSE_IMPACT),
    "notification_success_rate": (reports.notification_success_rate, WAREHOUSE_IMPACT),
    "top_spenders": (reports.top_spenders, WAREHOUSE_ACTIVITY),
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kinlake").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(args.master), args)
    except (ConfigError, FileNotFoundError) as error:
        raise SystemExit(f"kinlake: {error}") from error
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _cmd_daily_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the daily pipeline for one date: extract, clean, build gold tables, load and back up."""
    deployment = Deployment.load(spark, args.config)
    return run_daily(
        deployment.sources(),
        deployment.lake(),
        deployment.warehouse(),
        args.day,
        args.cutoff,
    )


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reprocess a historical date range."""
    deployment = Deployment.load(spark, args.config)
    return backfill(
        deployment.sources(),
        deployment.lake(),
        deployment.warehouse(),
        args.first,
        args.last,
    )


def _cmd_users_snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take an undated snapshot and create the warehouse user table if it does not exist."""
    deployment = Deployment.load(spark, args.config)
    return (
        run_users_snapshot(
            deployment.sources(), deployment.lake(), deployment.warehouse()
        )
        .groupBy()
        .count()
    )


def _cmd_restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore the warehouse from the backup for a run date."""
    deployment = Deployment.load(spark, args.config)
    return restore_warehouse(deployment.lake(), deployment.warehouse(), args.day)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a standard report on the warehouse."""
    warehouse = Deployment.load(spark, args.config).warehouse()
    warehouse.attach()
    report, table = REPORTS[args.name]
    return report(warehouse.read(table))


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the warehouse."""
    return Deployment.load(spark, args.config).warehouse().sql(args.statement)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of source tables."""
    query = catalog.get_all_queries()[args.name]
    parsers = _parameters(query)
    raw_params = dict(assignment.partition("=")[::2] for assignment in args.set)
    if unknown := raw_params.keys() - parsers.keys():
        raise SystemExit(
            f"{args.name} takes no {', '.join(sorted(unknown))}; it takes: {', '.join(parsers) or 'none'}"
        )
    return query(
        spark,
        args.data,
        **{name: parsers[name](value) for name, value in raw_params.items()},
    )


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job that processes new files in a directory of source tables."""
    return catalog.discover_queries("streaming")[args.name](
        spark, args.data, Target(args.target, args.every)
    )


def _cmd_ingest_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest all files in an upload directory, preserving their names, and list the file store."""
    store = FileStore(spark, args.store)
    store.ingest_folder(args.data)
    return store.listing()


def _print_queries() -> None:
    for area in catalog.AREAS:
        print(f"{area}:")
        for name, query in catalog.discover_queries(area).items():
            print(f"  {name}({', '.join(_parameters(query))})\n      {query.__doc__}")


def _parameters(query: catalog.Query) -> dict[str, Callable[[str], object]]:
    parsers = {
        date: date.fromisoformat,
        datetime: _parse_timestamp,
        int: int,
        str | None: str,
    }
    return {
        name: parsers[hint]
        for name, hint in inspect.get_annotations(query).items()
        if hint in parsers
    }


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="List the ready-made queries with their parameters."
    )

    def add_command(
        name: str, handler: Command, uses_data_dir: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if uses_data_dir:
            subparser.add_argument(
                "--data",
                required=True,
                help="folder of <table>.parquet source tables, or of uploads",
            )
        else:
            subparser.add_argument(
                "--config",
                required=True,
                help="TOML file that names the stores and folders",
            )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows to show (default: %(default)s)"
        )
        return subparser

    daily_parser = add_command("daily-run", _cmd_daily_run)
    daily_parser.add_argument("--day", type=date.fromisoformat, required=True)
    daily_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="default: the UTC midnight that ends the day",
    )

    backfill_parser = add_command("backfill", _cmd_backfill)
    backfill_parser.add_argument("--first", type=date.fromisoformat, required=True)
    backfill_parser.add_argument("--last", type=date.fromisoformat, required=True)

    add_command("users-snapshot", _cmd_users_snapshot)
    add_command("restore", _cmd_restore).add_argument(
        "--day", type=date.fromisoformat, required=True
    )
    add_command("report", _cmd_report).add_argument("name", choices=REPORTS)
    add_command("sql", _cmd_sql).add_argument("statement")

    query_parser = add_command("query", _cmd_query, uses_data_dir=True)
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    stream_parser = add_command("stream", _cmd_stream, uses_data_dir=True)
    stream_parser.add_argument(
        "name", choices=catalog.discover_queries("streaming"), metavar="name"
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '1 minute'",
    )

    ingest_parser = add_command("ingest-folder", _cmd_ingest_folder, uses_data_dir=True)
    ingest_parser.add_argument(
        "--store", required=True, help="folder of the file store"
    )
    return parser
