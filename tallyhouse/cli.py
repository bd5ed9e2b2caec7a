"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import LoadError
from tallyhouse.functions.text import quoted
from tallyhouse.learning import jobs as learning
from tallyhouse.plans import bulk_load, loads, provision
from tallyhouse.plans.medallion import MART, LayeredBuild
from tallyhouse.plans.models import AnalyticsSchema
from tallyhouse.plans.partitions import DailyOrders, date_range, read_orders_between
from tallyhouse.plans.refresh import CDC_TABLES, IncrementalMart
from tallyhouse.plans.sample import write_sample
from tallyhouse.plans.sync import sync_database, sync_warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.documents import read_document_files
from tallyhouse.sources.formats import FORMATS
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lake import WAREHOUSE_SCHEMA, Lake
from tallyhouse.sources.shop import ParquetSource, Shop, Source, Target
from tallyhouse.streaming.ingest import BronzeOrderVersions, PaymentFiles
from tallyhouse.streaming.mart import LiveMart
from tallyhouse.streaming.orders import (
    OrderUpsertJob,
    StalledOrdersJob,
    StatusCountsJob,
)
from tallyhouse.streaming.payments import OrderPaymentJoinJob, PaymentWindowsJob
from tallyhouse.tables import BASE_TABLES, FEEDS, ITEMS, ORDER_CHANGES, PAYMENT_CHANGES

QUERY_PACKAGES = (
    "marts",
    "plans",
    "sources",
    "functions",
    "quality",
    "analytics",
    "streaming",
    "learning",
)
TABLES = {spec.name: spec for spec in BASE_TABLES}

MODELS = {
    "delivery_risk": learning.run_delivery_risk,
    "freight": learning.run_freight,
    "categories": learning.run_categories,
    "segments": learning.run_segments,
    "recommendations": learning.run_recommendations,
    "anomalies": learning.run_anomalies,
}

# Maps each Parquet streaming job to its factory and input tables.
STREAMS = {
    "order_versions": (lambda lake, shop: BronzeOrderVersions(lake), [ORDER_CHANGES]),
    "live_orders": (
        lambda lake, shop: OrderUpsertJob(lake, shop.orders),
        [ORDER_CHANGES],
    ),
    "status_counts": (
        lambda lake, shop: StatusCountsJob(lake, shop.orders),
        [ORDER_CHANGES],
    ),
    "stalled_orders": (lambda lake, shop: StalledOrdersJob(lake), [ORDER_CHANGES]),
    "payment_windows": (lambda lake, shop: PaymentWindowsJob(lake), [PAYMENT_CHANGES]),
    "payment_matches": (
        lambda lake, shop: OrderPaymentJoinJob(lake, shop.orders),
        [ORDER_CHANGES, PAYMENT_CHANGES],
    ),
    "live_mart": (LiveMart, [ITEMS]),
}

_DAY = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--source": {
        "required": True,
        "help": "a folder of <table>.parquet, a jdbc: URL, or lake:<layer>",
    },
    "--folder": {"required": True, "help": "the folder of the input files"},
    "--lake": {"required": True, "help": "the root folder of the lake"},
    "--warehouse": {
        "metavar": "JDBC_URL",
        "help": "publish to this database instead of the lake",
    },
    "--database": {
        "metavar": "JDBC_URL",
        "help": "also create the tables in this database and fill them",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file that maps each JDBC URL to its options",
    },
    "--tables": {"nargs": "+", "choices": TABLES, "default": list(TABLES)},
    "--run-id": {"help": "names the run; give the same name again to resume it"},
    "--strict": {"action": "store_true", "help": "stop at unreadable purchase times"},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "the stamp for audit columns; now by default",
    },
    "--day": _DAY,
    "--first": _DAY,
    "--last": _DAY,
    "--schema": {"default": "analytics", "help": "the catalog schema to publish in"},
    "--select": {
        "metavar": "MODEL",
        "help": "build only this model and those it needs",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '1 minute'; else stop when done",
    },
    "--job": {"required": True, "choices": [*STREAMS, PaymentFiles.name]},
    "--model": {"required": True, "choices": MODELS},
    "--rate": {"type": float, "default": 0.1},
    "--seed": {"type": int, "default": 1},
    "--output": {"help": "a new folder for the whole result, as Parquet"},
    "--lake-root": {
        "help": "the lake in which to replace the query's table, if it keeps one"
    },
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--at-once": {"type": int, "default": 3, "metavar": "RUNS"},
    "--sql": {
        "help": "a query over the origin's tables, to extract instead of one whole table"
    },
    "--table": {
        "help": "the table to extract; by default the one named like the target"
    },
    "--columns": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "the target's columns; all by default",
    },
    "--key": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "replace rows by these columns, not all rows",
    },
    "--times": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "text columns to store as timestamps",
    },
    "origin": {
        "help": "the JDBC URL of the source database, or a folder of <table>.parquet"
    },
    "url": {"help": "the JDBC URL of the warehouse"},
    "destination": {"help": "a folder that does not exist yet"},
    "dataset": {"help": "<layer>/<schema>/<table>"},
    "name": {},
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@command(
    "--folder", "--lake", "--tables", "--load-time", "--database", "--jdbc-options"
)
def load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate the source tables and load them from a landing directory of CSV exports."""
    lake = Lake(spark, args.lake)
    file_names = [bulk_load.export_name(TABLES[name]) for name in args.tables]
    report = bulk_load.load_exports(
        lake, args.folder, file_names, load_time=args.load_time
    )
    if args.database:
        bulk_load.copy_to_database(lake, _build_database(spark, args, args.database))
    return report


@command("name", "--folder", "--lake")
def load_seed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a lookup table, such as category_translation, from the CSV file of the same name."""
    if args.name in TABLES:
        return bulk_load.load_seed(
            Lake(spark, args.lake), args.folder, TABLES[args.name]
        )
    return bulk_load.load_undeclared_seed(
        Lake(spark, args.lake), args.folder, args.name
    )


@command("name", "--folder", "--lake")
def load_json(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a directory of JSON profiles into a bronze dataset, quarantining invalid records."""
    return loads.store_documents(
        Lake(spark, args.lake), read_document_files(spark, args.folder), args.name
    )


@command("--source", "--lake", "--tables", "--jdbc-options")
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Snapshot source tables into bronze."""
    pipeline = LayeredBuild(_build_source(spark, args), Lake(spark, args.lake))
    pipeline.bronze([TABLES[name] for name in args.tables])
    return pipeline.bronze_report()


@command("--source", "--lake", "--tables", "--warehouse", "--jdbc-options")
def replicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage source tables in bronze and overwrite the corresponding warehouse tables."""
    pipeline = LayeredBuild(_build_source(spark, args), Lake(spark, args.lake))
    for name in args.tables:
        pipeline.replicate(
            TABLES[name],
            _build_target(spark, args, name, WAREHOUSE_SCHEMA, TABLES[name].key),
        )
    return pipeline.log.read()


@command("--source", "--lake", "--tables", "--warehouse", "--jdbc-options")
def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage source tables in bronze and upsert them by key into the typed warehouse tables."""
    pipeline = LayeredBuild(_build_source(spark, args), Lake(spark, args.lake))
    destination = (
        _build_database(spark, args, args.warehouse)
        if args.warehouse
        else pipeline.lake
    )
    for name in args.tables:
        pipeline.upsert(TABLES[name], destination.warehouse(TABLES[name]))
    return pipeline.log.read()


@command(
    "name",
    "origin",
    "--sql",
    "--table",
    "--key",
    "--columns",
    "--times",
    "--lake",
    "--warehouse",
    "--jdbc-options",
)
def load_query(spark: SparkSession, args: Namespace) -> None:
    """Stage a custom table or SQL query result in bronze and load it into the warehouse table `name`."""
    lake = Lake(spark, args.lake)
    df = _extract(spark, args)
    database = _build_database(spark, args, args.warehouse) if args.warehouse else None
    print(
        f"{loads.load_extract(lake, df, args.name, args.key, args.times, database, args.columns)} rows loaded"
    )


@command("url", "--source", "--lake", "--tables", "--jdbc-options")
def create_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop, recreate and load a database's warehouse tables, with their keys, column lengths and audit defaults."""
    tables = [TABLES[name] for name in args.tables]
    return provision.create_warehouse(
        _build_source(spark, args), _build_database(spark, args, args.url), tables
    )


@command("url", "--tables", "--jdbc-options")
def describe_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the definition and value count of each column in a database's warehouse tables."""
    return provision.describe_warehouse(
        _build_database(spark, args, args.url), [TABLES[name] for name in args.tables]
    )


@command("--source", "--lake", "--warehouse", "--jdbc-options", "--run-id", "--strict")
def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the bronze, silver and gold layers, and publish the monthly mart."""
    pipeline = LayeredBuild(
        _build_source(spark, args), Lake(spark, args.lake), args.run_id, args.strict
    )
    pipeline.run(_build_target(spark, args, MART, "gold"))
    return pipeline.log.read()


@command(
    "--source --folder", "--lake", "--schema", "--select", "--strict", "--jdbc-options"
)
def models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the analytics views and tables to the catalog from files, a lake layer or a database snapshot."""
    schema = AnalyticsSchema.over(
        _build_source(spark, args), Lake(spark, args.lake), args.schema, args.strict
    )
    return schema.report(schema.build(args.select))


@command("--source", "--lake", "--tables", "--warehouse", "--jdbc-options")
def sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert pending change feed batches into the warehouse."""
    source = _build_source(spark, args)
    lake = Lake(spark, args.lake)
    feeds = {spec: feed for spec, feed in FEEDS.items() if spec.name in args.tables}
    if args.warehouse:
        return sync_database(
            source, lake, _build_database(spark, args, args.warehouse), feeds
        )
    return sync_warehouse(source, lake, feeds)


@command("--source", "--lake", "--day", "--warehouse", "--jdbc-options")
def load_day(spark: SparkSession, args: Namespace) -> None:
    """Load orders for a single purchase date."""
    _build_daily_orders(spark, args).load_day(
        read_orders_between(_build_source(spark, args), args.day, args.day), args.day
    )


@command("--source", "--lake", "--first", "--last", "--warehouse", "--jdbc-options")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill orders for a range of purchase dates."""
    orders = read_orders_between(_build_source(spark, args), args.first, args.last)
    _build_daily_orders(spark, args).backfill(orders, args.first, args.last)


@command(
    "--source",
    "--lake",
    "--first",
    "--last",
    "--at-once",
    "--warehouse",
    "--jdbc-options",
)
def load_days(spark: SparkSession, args: Namespace) -> None:
    """Load a range of purchase dates concurrently, with a separate run for each date."""
    _build_daily_orders(spark, args).load_separately(
        _build_source(spark, args), date_range(args.first, args.last), args.at_once
    )


@command("--source", "--lake", "--last", "--warehouse", "--jdbc-options")
def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the purchase dates that have no run or whose latest run did not succeed."""
    return _build_daily_orders(spark, args).catch_up(
        Shop(_build_source(spark, args)).orders, args.last
    )


@command("--source", "--lake", "--warehouse", "--jdbc-options")
def rerun(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload the purchase dates affected by the order change feed."""
    shop = Shop(_build_source(spark, args))
    return _build_daily_orders(spark, args).rerun_changed(
        shop.orders, shop.read(ORDER_CHANGES)
    )


@command("--source", "--lake", "--jdbc-options")
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the change feeds to the stored mart, rewriting only the affected months."""
    shop = Shop(_build_source(spark, args))
    mart = IncrementalMart(Lake(spark, args.lake), shop)
    mart.refresh({spec: shop.read(FEEDS[spec]) for spec in CDC_TABLES})
    return mart.read()


@command("--job", "--folder", "--lake", "--every")
def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    lake = Lake(spark, args.lake)
    source = ParquetSource(spark, args.folder)
    if args.job in STREAMS:
        job_factory, tables = STREAMS[args.job]
        job = job_factory(lake, Shop(source))
        streams = map(source.stream, tables)
    else:
        job = PaymentFiles(lake)
        streams = [job.watch(args.folder)]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(*streams, **trigger).awaitTermination()
    return job.read()


@command("--model", "--source", "--lake", "--jdbc-options")
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model and save it with its scores and evaluation metrics."""
    return MODELS[args.model](Shop(_build_source(spark, args)), Lake(spark, args.lake))


@command("--source", "--lake", "--rate", "--seed", "--jdbc-options")
def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a consistent sample of the shop tables, which other commands can read as lake:sample."""
    write_sample(
        Shop(_build_source(spark, args)), Lake(spark, args.lake), args.rate, args.seed
    )


@command("name", "--lake")
def last_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the steps and row counts for the latest run of a job, such as layered_build or daily_orders."""
    lake = Lake(spark, args.lake)
    return lake.run_log(args.name, max(lake.run_ids(args.name), default=None)).read()


@command("dataset", "--lake", "--folder", "--format")
def put(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a dataset with rows from Parquet, CSV or JSON Lines files."""
    dataset = Lake(spark, args.lake).dataset(
        *_resolve_dataset_name(args), file_format=args.format
    )
    print(f"{loads.put_files(dataset, args.folder)} rows stored")


@command("dataset", "--lake", "--folder", "--key")
def republish(spark: SparkSession, args: Namespace) -> None:
    """Rewrite an unkeyed dataset, applying the changes from a directory of Parquet files."""
    dataset = _open_dataset(spark, args)
    if not args.key or isinstance(dataset, KeyedTable):
        raise ValueError(
            "name a dataset that has no key of its own, and give the --key that changes are matched by"
        )
    print(
        f"{loads.republish(dataset, spark.read.parquet(args.folder), args.key)} rows stored"
    )


@command("dataset", "destination", "--lake", "--format")
def get(spark: SparkSession, args: Namespace) -> None:
    """Export a dataset to a new directory as plain files."""
    print(
        f"{loads.get_files(_open_dataset(spark, args), args.destination, args.format)} rows written"
    )


@command("dataset", "--lake")
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first rows of a dataset."""
    return _open_dataset(spark, args).read()


@command("dataset", "--lake")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a dataset fragmented by appends and upserts. Do not run concurrently with the job that writes it."""
    print(f"{_open_dataset(spark, args).compact()} rows rewritten")


@command("dataset", "--lake")
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List a dataset's obsolete files and directories without deleting them."""
    for path in _open_dataset(spark, args).superseded():
        print(path)


@command("name", "--folder", "--output", "--lake-root")
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query over a directory of Parquet tables. Use `list` to see the available queries."""
    queries = discover_queries()
    if args.name not in queries:
        sys.exit(f"unknown query {args.name!r}; `list` shows them all")
    options = {"lake_root": args.lake_root} if args.lake_root else {}
    if options.keys() - inspect.signature(queries[args.name]).parameters.keys():
        sys.exit(f"{args.name} keeps no table; use --output to save its result")
    result = queries[args.name](spark, args.folder, **options)
    return result.write.parquet(args.output) if args.output else result


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    return {
        name: query_fn
        for module in (
            import_module(f"tallyhouse.{package}.queries") for package in QUERY_PACKAGES
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its report. Exit with an error message if the request is rejected."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn)}")
        return
    try:
        report = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (LoadError, ValueError, FileNotFoundError) as exc:
        sys.exit(f"refused: {exc}")
    if report is not None:
        report.show(50, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="Lake, warehouse loads and sales marts on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the queries and what each returns."
    ).set_defaults(run=None)
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for arg_names in map(str.split, options):
            subparser.add_argument(*arg_names, **_OPTIONS[arg_names[0]])
    return parser


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        return _build_database(spark, args, args.source)
    if args.source.startswith("lake:"):
        return Lake(spark, args.lake).layer(args.source.removeprefix("lake:"))
    return ParquetSource(spark, args.source)


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.sql and args.table:
        raise ValueError("give either --sql or --table")
    table = args.table or args.name
    if not args.origin.startswith("jdbc:"):
        return ParquetSource(spark, args.origin).query(
            args.sql or f"SELECT * FROM {quoted(table)}"
        )
    database, (schema, _, table) = _build_database(
        spark, args, args.origin
    ), table.rpartition(".")
    return (
        database.query(args.sql, args.key)
        if args.sql
        else database.table(table, schema, args.key).read()
    )


def _build_target(
    spark: SparkSession,
    args: Namespace,
    table: str,
    schema: str,
    key: Sequence[str] = (),
) -> Target:
    if args.warehouse:
        return _build_database(spark, args, args.warehouse).table(table, schema, key)
    return Lake(spark, args.lake).dataset("warehouse", table, schema)


def _resolve_dataset_name(args: Namespace) -> tuple[str, str, str]:
    if args.dataset.count("/") != 2:
        raise ValueError("name the dataset as <layer>/<schema>/<table>")
    layer, schema, table = args.dataset.split("/")
    return layer, table, schema


def _open_dataset(spark: SparkSession, args: Namespace) -> Dataset | KeyedTable:
    return Lake(spark, args.lake).open(*_resolve_dataset_name(args))


def _build_daily_orders(spark: SparkSession, args: Namespace) -> DailyOrders:
    database = _build_database(spark, args, args.warehouse) if args.warehouse else None
    return DailyOrders(Lake(spark, args.lake), database)


def _build_database(spark: SparkSession, args: Namespace, url: str) -> Database:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(spark, url, options.get(url, {}))
