"""The command line: one subcommand per load. Sizing and the master come from ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starwright.history.replay import replay_history
from starwright.model import MONEY, SOURCE_TABLES, WAREHOUSE_TABLES
from starwright.plans import warehouse
from starwright.plans.extracts import Extracts, open_extracts
from starwright.plans.publishing import TextTooWide, publish_star
from starwright.plans.reporting import log
from starwright.plans.sales import StoredSales
from starwright.plans.shop_database import read_shop_source
from starwright.plans.staging import ExtractRefused
from starwright.quality.star import check_star
from starwright.reports.export import export_sales
from starwright.session import create_session_builder
from starwright.sources.jdbc import Database
from starwright.sources.tables import Tables, read_parquet_folder

EXIT_DATA_REJECTED = 3
"""The exit status when the data is at fault: a refused extract or a failed audit."""

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the star's missing tables."""
    warehouse.ensure_tables(_build_layers(spark, args).warehouse)


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enter the folder's tables in a catalog that is new or has lost them."""
    for layer in _build_layers(spark, args):
        for name in layer.adopt():
            print(layer.qualify(name))


def reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the star, its price history included, and recreate it empty."""
    warehouse.reset_tables(_build_layers(spark, args).warehouse)


def ingest_web(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the web source and add it to the operational store as a snapshot."""
    warehouse.ingest_web(
        _read_source_tables(spark, args), _build_layers(spark, args), args.run_time
    )


def ingest_store(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Validate and stage the store source, and replace its operational tables."""
    try:
        warehouse.ingest_store(
            _read_source_tables(spark, args), _build_layers(spark, args), args.run_time
        )
    except ExtractRefused as refusal:
        log.error("%s", refusal)
        return EXIT_DATA_REJECTED
    return None


def update_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a list of track prices to the operational store; the next build versions them."""
    schema = f"track_id bigint, unit_price {MONEY}"
    changes = spark.read.csv(
        args.changes, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    warehouse.update_prices(_build_layers(spark, args), changes)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the dimensions, the bridge and the web facts up to date."""
    warehouse.build_web(
        _build_layers(spark, args), args.run_date, not args.erase_other_channels
    )


def add_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the store's new days and sales to the star."""
    layers = _build_layers(spark, args)
    warehouse.add_channel(layers.warehouse, layers.ods)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild an empty star, keys included, from a folder of stamped history."""
    replay_history(
        open_extracts(spark, args.extracts), _build_layers(spark, args).warehouse
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Check the star's keys, links and versions."""
    findings = check_star(_build_layers(spark, args).warehouse).collect()
    for table, rule, checked, violations in findings:
        print(f"{table}: {rule}: {violations} violations in {checked}")
    return (
        EXIT_DATA_REJECTED if any(finding.violations for finding in findings) else None
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Copy the star into a relational database, for a dashboard tool."""
    try:
        publish_star(
            _build_layers(spark, args).warehouse,
            _build_database(spark, args.target, args),
            args.strict,
        )
    except TextTooWide as refusal:
        log.error("%s", refusal)
        return EXIT_DATA_REJECTED
    return None


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the CSV export of all stored sales."""
    layers = _build_layers(spark, args)
    export_sales(StoredSales(layers.ods, layers.warehouse), args.target)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no table uses any more, for a retention policy. No load may be running."""
    for layer in _build_layers(spark, args):
        for name, spec in (SOURCE_TABLES | WAREHOUSE_TABLES).items():
            for folder in (
                layer.ensure(spec).superseded_folders() if name in layer else []
            ):
                print(folder)


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a one-call job over a folder of stamped history."""
    _run_job(spark, args, args.extracts)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report or a model over the stored facts."""
    layers = _build_layers(spark, args)
    _run_job(spark, args, StoredSales(layers.ods, layers.warehouse))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="starwright", description="Build and maintain a sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--folder", required=True, help="shared folder for the layers' files"
    )
    stored.add_argument(
        "--name",
        default="shop",
        help="prefix of the layers' namespaces (default: shop)",
    )
    connected = argparse.ArgumentParser(add_help=False)
    connected.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    connected.add_argument(
        "--connections", type=int, default=8, help="connections per table (default: 8)"
    )
    running = argparse.ArgumentParser(add_help=False)
    running.add_argument(
        "function", help="for example reports.revenue.daily_revenue_trend"
    )
    running.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print the first rows)",
    )

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    for command in (init, adopt, reset):
        add(command, stored)
    for command in (ingest_web, ingest_store):
        ingest = add(command, stored, connected)
        ingest.add_argument(
            "source",
            help="JDBC URL of the shop's database, or a folder of <table>.parquet",
        )
        now = datetime.now().replace(microsecond=0)
        ingest.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=now,
            help="load stamp (default: now)",
        )
    add(update_prices, stored).add_argument(
        "changes", help="CSV with the header track_id,unit_price"
    )
    building = add(build, stored)
    building.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    building.add_argument(
        "--erase-other-channels",
        action="store_true",
        help="keep only the web's facts and days",
    )
    add(add_store, stored)
    add(replay, stored).add_argument(
        "extracts", help="folder of stamped <table>.parquet"
    )
    add(audit, stored)
    publishing = add(publish, stored, connected)
    publishing.add_argument("target", help="JDBC URL")
    publishing.add_argument(
        "--strict",
        action="store_true",
        help="refuse text that is too wide; by default it is null",
    )
    add(export, stored).add_argument("target", help="folder for the CSV files")
    add(superseded, stored)
    add(report, stored, running)
    add(job, running).add_argument("extracts", help="folder of stamped <table>.parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Tables are kept in the Hive metastore, so that the next command finds them."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or create_session_builder().enableHiveSupport().getOrCreate()
    )
    return args.command(spark, args) or 0


def _run_job(spark: SparkSession, args: argparse.Namespace, extracts: Extracts) -> None:
    result = pkgutil.resolve_name(f"starwright.{args.function}")(spark, extracts)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_layers(spark: SparkSession, args: argparse.Namespace) -> warehouse.Layers:
    return warehouse.Layers.under(spark, args.name, args.folder)


def _build_database(
    spark: SparkSession, url: str, args: argparse.Namespace
) -> Database:
    options = (
        json.loads(args.jdbc_options.read_text(encoding="utf-8"))
        if args.jdbc_options
        else {}
    )
    return Database(spark, url, options, args.connections)


def _read_source_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.source.startswith("jdbc:"):
        return read_shop_source(_build_database(spark, args.source, args))
    return read_parquet_folder(spark, args.source)
