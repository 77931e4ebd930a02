"""Command-line interface to build, validate, publish and query a lakehouse."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses.loans import summarise_last_twelve_months
from banklake.analyses.reconciliation import reconcile_contracts
from banklake.errors import BanklakeError
from banklake.functions.dates import REPORTING_DATE
from banklake.jobs import exports
from banklake.jobs.loads import take_in_load
from banklake.jobs.loan_book import build_loan_book
from banklake.jobs.migration import backfill_contacted_overdue
from banklake.jobs.publish import publish
from banklake.jobs.refresh import JOBS, refresh
from banklake.jobs.release import release_check
from banklake.jobs.star import build_star_schema
from banklake.jobs.training import train_models
from banklake.plans import tables
from banklake.plans.bank import Bank
from banklake.queries import all_queries
from banklake.reports.catalog import REPORTS, report
from banklake.session import start_session
from banklake.sources.csv_files import export_for_spreadsheet, write_csv
from banklake.sources.lakehouse import DERIVED_LAYERS, Lakehouse
from banklake.sources.raw import RawData
from banklake.sources.scratch import materialize, tidy_run
from banklake.streaming.deliveries import (
    TriggerConfig,
    track_app_health,
    track_card_spend,
    upsert_transactions,
)

STREAMS = {
    "transactions": upsert_transactions,
    "card-spend": track_card_spend,
    "app-health": track_app_health,
}

Command = Callable[[SparkSession, Namespace], None]


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=args.width)


def _create_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.lake, args.prefix)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Build the lakehouse layers from the raw files, resuming any interrupted run."""
    _show(
        refresh(
            RawData(spark, args.raw),
            _create_lakehouse(spark, args),
            args.reporting_date,
            only=args.job,
        ),
        args,
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Rebuild missing or stale tables and run the acceptance checks; exit with an error if any check fails."""
    checks = materialize(
        release_check(
            RawData(spark, args.raw),
            _create_lakehouse(spark, args),
            args.reporting_date,
        ),
        "checks",
    )
    _show(checks, args)
    failed_checks = [row.check_name for row in checks.filter("NOT passed").collect()]
    if failed_checks:
        raise BanklakeError(f"failed checks: {', '.join(sorted(failed_checks))}")


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the models on the stored layers, save their scores and show evaluation metrics."""
    _show(train_models(_create_lakehouse(spark, args)).drop("formula"), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy layers to a second warehouse through CSV files and reconcile them."""
    target = Lakehouse(spark, args.target, args.target_prefix)
    layers = args.layer or DERIVED_LAYERS
    _show(
        publish(
            _create_lakehouse(spark, args),
            target,
            layers,
            overwrite=args.overwrite,
            keep_csv=args.keep_csv,
        ),
        args,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the overdue amount under collection in the stored executive view."""
    backfill_contacted_overdue(_create_lakehouse(spark, args))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder of new movements, sessions or customer records, and show the customers flagged as changed."""
    _show(
        take_in_load(_create_lakehouse(spark, args), RawData(spark, args.raw)).filter(
            "is_changed"
        ),
        args,
    )


def _build_star_schema(spark: SparkSession, args: Namespace) -> None:
    """Write the star schema for the dashboards and show its control totals."""
    _show(
        build_star_schema(
            Bank(spark, args.raw or args.lake), _create_lakehouse(spark, args)
        ),
        args,
    )


def _build_loan_book(spark: SparkSession, args: Namespace) -> None:
    """Write month-end balances for each loan and show the latest loan book KPIs."""
    lake = _create_lakehouse(spark, args)
    build_loan_book(Bank(spark, args.raw or args.lake), lake)
    _show(lake[tables.LOAN_BOOK_KPIS].orderBy("month", ascending=False), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as raw files arrive."""
    trigger_config = TriggerConfig(args.files_per_batch, args.interval)
    date_kwargs = (
        {} if args.name == "app-health" else {"reporting_date": args.reporting_date}
    )
    STREAMS[args.name](
        RawData(spark, args.raw),
        _create_lakehouse(spark, args),
        trigger_config,
        **date_kwargs,
    ).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Show analyst reports over the stored layers, stopping at the first error."""
    lake = _create_lakehouse(spark, args)
    for name in args.names:
        print(f"{name}: {REPORTS[name].question}")
        _show(report(lake, name), args)
    if args.csv:
        export_for_spreadsheet(report(lake, args.names[-1]), args.csv)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a management or audit report to CSV."""
    read_table = _create_lakehouse(spark, args).up_to_date
    if args.name == "recommended-base":
        exports.export_recommended_base(
            read_table(tables.EXECUTIVE_CUSTOMERS), args.path
        )
    elif args.name == "portfolio":
        portfolio = summarise_last_twelve_months(
            read_table(tables.CONTRACTS),
            read_table(tables.PROFILE),
            args.reporting_date,
        )
        exports.export_portfolio(portfolio, args.path)
    else:
        exports.export_findings(
            reconcile_contracts(
                read_table(tables.CONTRACTS), read_table(tables.INSTALMENTS)
            ),
            args.path,
        )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL files (one statement each) against the stored layers, stopping at the first error."""
    _create_lakehouse(spark, args).attach()
    for file in args.files:
        result = spark.sql(file.read_text(encoding="utf-8"))
        _show(result, args)
    if args.csv:
        write_csv(result, args.csv)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against the raw files or the stored layers."""
    result = all_queries()[args.name](spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _list_superseded_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of superseded table versions for cleanup by a retention policy."""
    lake = _create_lakehouse(spark, args)
    for table in lake.tables():
        for version_path in lake.superseded(table):
            print(version_path)


def _list(kind: str) -> None:
    descriptions = {
        "jobs": {name: ", ".join(map(str, job.tables)) for name, job in JOBS.items()},
        "queries": {
            name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
        },
        "reports": {name: entry.question for name, entry in REPORTS.items()},
    }
    for name, description in descriptions[kind].items():
        print(f"{name}: {description}")


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=200,
        help="most rows to print (default: %(default)s)",
    )
    common_parser.add_argument(
        "--width",
        type=int,
        default=40,
        help="most characters per printed cell (default: %(default)s)",
    )
    raw_parser = ArgumentParser(add_help=False)
    raw_parser.add_argument(
        "--raw", required=True, help="folder with one <table>.parquet per raw table"
    )
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", required=True, help="root folder of the stored layers"
    )
    lake_parser.add_argument(
        "--prefix", default="", help="put before the layers' names in the catalog"
    )
    date_parser = ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--reporting-date",
        type=date.fromisoformat,
        default=REPORTING_DATE,
        help="default: %(default)s",
    )

    parser = ArgumentParser(prog="banklake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parent_parsers: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            parents=[*parent_parsers, common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("refresh", _refresh, raw_parser, lake_parser, date_parser)
    command.add_argument(
        "--job",
        action="append",
        choices=JOBS,
        metavar="JOB",
        help="only this job; repeatable",
    )

    add_command("check", _check, raw_parser, lake_parser, date_parser)
    add_command("load", _load, raw_parser, lake_parser)
    for name, handler in (
        ("star", _build_star_schema),
        ("loan-book", _build_loan_book),
    ):
        add_command(name, handler, lake_parser).add_argument(
            "--raw", help="derive it from these raw files instead of the stored layers"
        )
    add_command("train", _train, lake_parser)
    add_command("backfill", _backfill, lake_parser)
    add_command("superseded", _list_superseded_versions, lake_parser)

    command = add_command("stream", _stream, raw_parser, lake_parser, date_parser)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--interval",
        help="keep running and look for files this often, e.g. '5 minutes'",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most files to take at a time"
    )

    command = add_command("publish", _publish, lake_parser)
    command.add_argument(
        "--target", required=True, help="root folder of the second warehouse"
    )
    command.add_argument(
        "--target-prefix",
        default="published_",
        help="its catalog prefix (default: %(default)s)",
    )
    command.add_argument(
        "--layer",
        action="append",
        choices=DERIVED_LAYERS,
        help="only this layer; repeatable",
    )
    command.add_argument(
        "--overwrite",
        action="store_true",
        help="replace tables that the target already has",
    )
    command.add_argument(
        "--keep-csv", action="store_true", help="keep the CSV files under <target>/_csv"
    )

    command = add_command("report", _report, lake_parser)
    command.add_argument("names", nargs="+", choices=REPORTS, metavar="REPORT")
    command.add_argument(
        "--csv", help="also write the last report to this file, for spreadsheets"
    )

    command = add_command("export", _export, lake_parser, date_parser)
    command.add_argument(
        "name", choices=("recommended-base", "portfolio", "reconciliation")
    )
    command.add_argument(
        "path", help="the CSV file; for the reconciliation, a new folder"
    )

    command = add_command("sql", _sql, lake_parser)
    command.add_argument("files", nargs="+", type=Path)
    command.add_argument("--csv", help="also write the last result to this new folder")

    command = add_command("query", _query)
    command.add_argument("name", choices=all_queries(), metavar="QUERY")
    command.add_argument(
        "--raw",
        "--lake",
        dest="source",
        required=True,
        help="the raw folder or a lakehouse's root",
    )
    command.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of printing it",
    )

    command = subparsers.add_parser(
        "list", help="Describe the jobs, queries or reports."
    )
    command.add_argument("kind", choices=("jobs", "queries", "reports"))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list(args.kind)
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("banklake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(args.master)
    try:
        with tidy_run(spark):
            args.run(spark, args)
    except BanklakeError as error:
        print(f"banklake: {error}", file=sys.stderr)
        return 1
    return 0
