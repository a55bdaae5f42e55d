"""The `parcelstar` CLI, with one subcommand per job. Locations are paths or Hadoop URIs."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelstar.catalog import discover_queries, parameters, parse_query_arguments
from parcelstar.ingest.load import load_raw_tables, load_report
from parcelstar.ml.features import TrainingData
from parcelstar.ml.models import ModelStore
from parcelstar.ml.serving import predict_single_order
from parcelstar.ml.training import train_and_publish
from parcelstar.ml.tuning import tune_and_publish
from parcelstar.plans.dashboard import Dashboard
from parcelstar.plans.plain_tables import PlainTables
from parcelstar.plans.refresh import Deployment
from parcelstar.session import build_session
from parcelstar.sources.csv_exports import CsvFiles
from parcelstar.sources.raw import RawTables
from parcelstar.sources.tables import Table
from parcelstar.streaming.arrivals import start_csv_ingest_stream, loads_by_day
from parcelstar.streaming.job import StreamJob
from parcelstar.warehouse.build import describe_models, expose_marts, rebuild_warehouse
from parcelstar.warehouse.marts import Warehouse
from parcelstar.warehouse.staging import register_staging_views

Command = Callable[[Namespace], DataFrame | None]

LOCATIONS = {
    "exports": "folder with <table>.csv or <table>/*.csv",
    "raw": "folder of the raw tables",
    "warehouse": "folder of the mart tables",
    "models": "folder of the saved models",
    "dashboard": "folder of the published reports",
    "plain": "folder for the <table>.parquet that other tools read",
    "table": "folder of one stored table",
    "root": "folder for raw tables, warehouse, models and dashboard",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, display or write its result, and return the exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelstar").setLevel(logging.INFO)
    try:
        result = options.command(options)
    except (AnalysisException, FileNotFoundError, LookupError, ValueError) as error:
        print(f"parcelstar: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return 0


def _load(options: Namespace) -> DataFrame:
    """Load CSV exports into the raw tables, overwriting existing data."""
    exports = _exports(options)
    counts = load_raw_tables(exports, options.raw, latest_only=not options.keep_repeats)
    return load_report(exports, counts)


def _watch(options: Namespace) -> DataFrame:
    """Append new files matching <table>/*.csv to the raw tables."""
    job = StreamJob(_session(options), options.raw, options.every)
    file_stream = CsvFiles.arrivals(job.spark, options.exports)
    start_csv_ingest_stream(job, file_stream, CsvFiles.arrived).awaitTermination()
    return loads_by_day(job)


def _build(options: Namespace) -> DataFrame:
    """Rebuild the star schema from the raw tables."""
    warehouse = Warehouse(_session(options), options.warehouse)
    rebuild_warehouse(RawTables(warehouse.spark, options.raw), warehouse)
    return describe_models(warehouse)


def _train(options: Namespace) -> DataFrame:
    """Train the delivery time models and publish the best one."""
    spark = _session(options)
    data = TrainingData.from_marts(Warehouse(spark, options.warehouse))
    publish = tune_and_publish if options.tune else train_and_publish
    return publish(data, ModelStore(spark, options.models))


def _predict(options: Namespace) -> None:
    """Predict delivery days for a single order using the published model."""
    model = ModelStore(_session(options), options.models).load()
    days = predict_single_order(
        model, options.state, options.category, options.weight, options.freight
    )
    print(f"{days} days")


def _publish(options: Namespace) -> DataFrame:
    """Compute and store the dashboard's reports."""
    spark = _session(options)
    dashboard = Dashboard(spark, options.dashboard)
    return dashboard.refresh(
        Warehouse(spark, options.warehouse), options.as_of
    ).overview()


def _refresh(options: Namespace) -> DataFrame:
    """Run load, build, train and publish, resuming any interrupted run."""
    exports = _exports(options)
    deployment = Deployment(exports.spark, options.root)
    deployment.refresh(exports, options.as_of)
    return deployment.state_summary()


def _export(options: Namespace) -> DataFrame:
    """Publish the raw tables and the stored marts as plain Parquet for other tools."""
    spark = _session(options)
    sources = RawTables(spark, options.raw), Warehouse(spark, options.warehouse)
    return PlainTables(spark, options.plain).publish(*sources).describe()


def _sql(options: Namespace) -> DataFrame:
    """Run Spark SQL over the staging views and the stored marts."""
    spark = _session(options)
    register_staging_views(RawTables(spark, options.raw))
    expose_marts(Warehouse(spark, options.warehouse))
    return spark.sql(options.statement)


def _compact(options: Namespace) -> None:
    """Compact a table's small files and list its current and obsolete directories."""
    table = Table(_session(options), options.table).compact()
    for state, folders in [
        ("current", table.folders()),
        ("obsolete", table.obsolete_folders()),
    ]:
        for folder in folders:
            print(state, folder)


def _query(options: Namespace) -> DataFrame:
    """Run a named query on the source tables."""
    query = discover_queries().get(options.name)
    if query is None:
        raise LookupError(
            f"There is no query {options.name}; `parcelstar list` shows them all"
        )
    arguments = parse_query_arguments(query, dict(options.set))
    return query(_session(options), options.raw, **arguments)


def _list(options: Namespace) -> None:
    """Show the named queries with their parameters."""
    for name, query in discover_queries().items():
        print(
            f"{name}({', '.join(parameters(query))})\n    {query.__doc__.splitlines()[0]}"
        )


def _session(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _exports(options: Namespace) -> CsvFiles:
    return CsvFiles.in_folder(_session(options), options.exports, dict(options.file))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="parcelstar", description="Order and delivery analytics on Spark"
    )
    parser.add_argument("--master", help="Spark master, if spark-submit doesn't set it")
    _add_key_value_option(parser, "--conf", "NAME=VALUE", "a Spark setting")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, command: Command, *locations: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(location, help=LOCATIONS[location])
        return subparser

    load = add_command("load", _load, "exports", "raw")
    load.add_argument(
        "--keep-repeats", action="store_true", help="keep all records of a key"
    )
    watch = add_command("watch", _watch, "exports", "raw")
    watch.add_argument(
        "--every", help="keep running and look at this interval, as in '1 minute'"
    )
    add_command("build", _build, "raw", "warehouse")
    train = add_command("train", _train, "warehouse", "models")
    train.add_argument(
        "--tune", action="store_true", help="search the tree models' settings"
    )
    predict = add_command("predict", _predict, "models")
    predict.add_argument("--state", required=True, help="the customer's state")
    predict.add_argument("--category", required=True, help="the product's category")
    predict.add_argument("--weight", type=float, help="the product's weight in grams")
    predict.add_argument("--freight", type=float, help="the order's freight charge")
    publish = add_command("publish", _publish, "warehouse", "dashboard")
    refresh = add_command("refresh", _refresh, "exports", "root")
    add_command("export", _export, "raw", "warehouse", "plain")
    add_command("sql", _sql, "raw", "warehouse").add_argument("statement")
    add_command("compact", _compact, "table")
    query = add_command("query", _query)
    query.add_argument("name", help="a name that `parcelstar list` shows")
    query.add_argument("raw", help=LOCATIONS["raw"])
    _add_key_value_option(query, "--set", "NAME=VALUE", "a parameter of the query")
    add_command("list", _list)

    for subparser in (load, refresh):
        _add_key_value_option(
            subparser,
            "--file",
            "TABLE=NAME",
            "a table's file name or pattern in the folder",
        )
    for subparser in (publish, refresh):
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="count recency from this day"
        )
    return parser


def _add_key_value_option(
    parser: ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def parse_pair(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}, not {text!r}")
        return name, value

    parser.add_argument(
        flag,
        type=parse_pair,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )
