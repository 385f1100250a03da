"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Each function in ``COMMANDS`` is a subcommand, and its parameters are the subcommand's options.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog.compaction import compact_table
from tillhouse.catalog.crawler import LOG_FOLDER, Policy, crawl
from tillhouse.catalog.discovery import discover_tables
from tillhouse.catalog.governance import create_role_views
from tillhouse.catalog.registry import Layer, table_name
from tillhouse.functions.times import utc_now
from tillhouse.marts.gold import GOLD
from tillhouse.operators.snapshots import snapshot_changes
from tillhouse.plans.customer_marts import (
    rebuild_silver,
    run_customer_marts,
    run_gold_crawl,
    run_gold_mart,
)
from tillhouse.plans.daily_report import run_daily_report
from tillhouse.plans.erasure import run_erasure
from tillhouse.plans.incremental_marts import run_incremental_marts
from tillhouse.plans.ingestion import run_bronze_ingest
from tillhouse.plans.lake import run_lake
from tillhouse.plans.sales_load import backfill_month, run_sales_load
from tillhouse.plans.steps import StepFailed
from tillhouse.reporting.export import unload
from tillhouse.reporting.results import ResultStore, resolve_query
from tillhouse.sales.feed import SUPPLY_SALES, Feed
from tillhouse.session import build_session
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.streaming.clicks import match_clicks_to_orders
from tillhouse.streaming.orders import alert_on_card_velocity, keep_customer_totals
from tillhouse.streaming.runner import StreamOptions, file_stream
from tillhouse.streaming.sales import stream_sales_load
from tillhouse.streaming.tickets import track_tickets
from tillhouse.streaming.touches import count_hourly_engagement, store_touches

log = logging.getLogger("tillhouse")

ANALYSIS_PACKAGES = [
    "analytics",
    "catalog",
    "marts",
    "models",
    "plans",
    "reporting",
    "sales",
]
# Maps each streaming job to its entry point and source tables.
STREAMS = {
    "touches": (store_touches, "campaign_touches"),
    "engagement": (count_hourly_engagement, "campaign_touches"),
    "velocity": (alert_on_card_velocity, "shop_orders"),
    "totals": (keep_customer_totals, "shop_orders"),
    "clicks": (match_clicks_to_orders, "campaign_touches", "shop_orders"),
    "tickets": (track_tickets, "support_items"),
}


def sales_load(
    spark: SparkSession,
    stage: str,
    target: str,
    database: str = "sales",
    run_ts: str | None = None,
    prefix: str = SUPPLY_SALES.prefix,
    pattern: str = SUPPLY_SALES.pattern,
    archive_prefix: str = SUPPLY_SALES.archive_prefix,
) -> None:
    """Load and archive a feed's staged sales files. --run-ts is in UTC; an interrupted run is completed first."""
    run_time = datetime.fromisoformat(run_ts) if run_ts else utc_now()
    log.info("run time %s", run_time.isoformat())
    run_sales_load(
        spark,
        stage,
        Layer(database, target),
        run_time,
        source=Feed(prefix, pattern, archive_prefix),
    )


def sales_stream(
    spark: SparkSession,
    stage: str,
    target: str,
    database: str = "sales",
    interval: str | None = None,
    prefix: str = SUPPLY_SALES.prefix,
    pattern: str = SUPPLY_SALES.pattern,
) -> None:
    """Load sales files as they land: every --interval, such as '1 minute', or once until caught up."""
    layer = Layer(database, target)
    source = Feed(prefix, pattern)
    stream_sales_load(
        spark, stage, layer, options=StreamOptions(interval), source=source
    )


def sales_backfill(
    spark: SparkSession, stage: str, target: str, month: str, database: str = "sales"
) -> None:
    """Rebuild one --month (yyyy-MM) of the processed sales table from the archive."""
    backfill_month(
        spark, stage, Layer(database, target), date.fromisoformat(f"{month}-01")
    )


def _load_jdbc_properties(file_path: str | None) -> dict[str, str] | None:
    return json.loads(Path(file_path).read_text("utf-8")) if file_path else None


def ingest(
    spark: SparkSession,
    env: str,
    relational: str,
    keyvalue: str,
    database: str,
    path: str,
    connection: str | None = None,
) -> None:
    """Ingest both sources into bronze and register their tables. --connection is a JSON file of JDBC properties."""
    run_bronze_ingest(
        spark,
        env,
        relational,
        keyvalue,
        Layer(database, path),
        _load_jdbc_properties(connection),
    )


def _lake_layers(env: str, path: str) -> tuple[Layer, Layer, Layer]:
    return tuple(
        Layer(f"{name}_{env}", f"{path}/{name}")
        for name in ("bronze", "silver", "gold")
    )


def lake(
    spark: SparkSession,
    env: str,
    relational: str,
    keyvalue: str,
    path: str,
    connection: str | None = None,
) -> None:
    """Rebuild the databases bronze_<env>, silver_<env> and gold_<env> under --path from both sources."""
    revisions = run_lake(
        spark,
        env,
        relational,
        keyvalue,
        _lake_layers(env, path),
        _load_jdbc_properties(connection),
    )
    log.info("%d gold figures revised", revisions.count())


def erase(spark: SparkSession, env: str, path: str, requests: str) -> None:
    """Erase the customers in the Parquet --requests from the lake under --path; fails if any remain in an old copy."""
    audit_report = run_erasure(_lake_layers(env, path), spark.read.parquet(requests))
    log.info("%d tables proved clean", audit_report.count())


def changes(
    spark: SparkSession, earlier: str, later: str, keys: str, database: str, path: str
) -> None:
    """Diff two Parquet snapshots on the comma-separated --keys and publish the result as 'snapshot_changes'."""
    diff = snapshot_changes(
        spark.read.parquet(earlier), spark.read.parquet(later), keys.split(",")
    )
    Layer(database, path).publish("snapshot_changes", diff)


def silver(
    spark: SparkSession, input_db: str, output_db: str, target_path: str
) -> None:
    """Build the silver tables from bronze."""
    rebuild_silver(spark, input_db, Layer(output_db, target_path))


def gold(
    spark: SparkSession, mart: str, input_db: str, output_db: str, target_path: str
) -> None:
    """Build one gold mart from silver."""
    run_gold_mart(spark, mart, input_db, output_db, target_path)


def marts(
    spark: SparkSession,
    bronze_db: str,
    silver_db: str,
    silver_path: str,
    gold_db: str,
    gold_path: str,
) -> None:
    """Build silver and then all five gold marts."""
    run_customer_marts(
        spark, bronze_db, Layer(silver_db, silver_path), Layer(gold_db, gold_path)
    )


def marts_incremental(
    spark: SparkSession,
    bronze_db: str,
    silver_db: str,
    silver_path: str,
    gold_db: str,
    gold_path: str,
) -> None:
    """Incrementally load new bronze files into silver and update all five gold marts."""
    run_incremental_marts(
        spark, bronze_db, Layer(silver_db, silver_path), Layer(gold_db, gold_path)
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    location: str,
    database: str = "streams",
    bronze_db: str = "bronze",
    interval: str | None = None,
) -> None:
    """Run a streaming --job (touches, engagement, velocity, totals, clicks or tickets) on --inbox/<table> folders."""
    run_job, *tables = STREAMS[job]
    inputs = [
        file_stream(spark, f"{inbox}/{table}", SCHEMAS[table]) for table in tables
    ]
    if run_job is keep_customer_totals:
        inputs.append(spark.table(table_name(bronze_db, "shop_customers")))
    run_job(*inputs, Layer(database, location), StreamOptions(interval))


def crawl_bronze(spark: SparkSession, database: str, path: str) -> None:
    """Register each Parquet, CSV or JSON dataset under --path, apply schema changes, and log skipped files."""
    log.info(
        "%d findings logged",
        crawl(spark, [path], database, Policy.UPDATE, f"{path}/{LOG_FOLDER}").count(),
    )


def crawl_gold(spark: SparkSession, database: str, path: str) -> None:
    """Register new gold datasets and log changes to existing ones."""
    log.info(
        "%d differences logged", run_gold_crawl(spark, Layer(database, path)).count()
    )


def discover(spark: SparkSession, folder: str, database: str, path: str) -> None:
    """Infer the tables and column types in a folder of unknown layout and publish them as 'discovered_columns'."""
    Layer(database, path).publish("discovered_columns", discover_tables(spark, folder))


def compact(spark: SparkSession, table: str) -> None:
    """Compact the small files of a partitioned catalog table into larger ones."""
    compact_table(spark, table)


def grant(
    spark: SparkSession, grants: str, source_db: str, tables: str, view_db: str
) -> None:
    """Create role views over the comma-separated --tables, as defined by the catalog table --grants."""
    create_role_views(spark.table(grants), source_db, tables.split(","), view_db)


def report(spark: SparkSession, bronze_db: str, location: str) -> str:
    """Write the daily HTML report and print its path."""
    return run_daily_report(spark, bronze_db, location).path


def query(
    spark: SparkSession, sql: str, location: str, database: str = "default"
) -> str:
    """Run SQL, store the result and print its execution id."""
    return ResultStore(spark, location).execute(sql, database)


def export(
    spark: SparkSession,
    sql: str,
    location: str,
    database: str = "default",
    query_id: str | None = None,
) -> str:
    """Export a SQL query's result as CSV files and print the query id."""
    return unload(resolve_query(spark, sql, database), location, query_id)


def discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in analyses by name: functions with a docstring and the signature ``(spark, data_dir)``."""
    packages = [import_module(f"tillhouse.{name}") for name in ANALYSIS_PACKAGES]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__doc__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def analyze(
    spark: SparkSession, analysis: str, data_dir: str, database: str, path: str
) -> None:
    """Run an --analysis on a folder of raw tables and publish its result; 'analyze --help' lists the analyses."""
    Layer(database, path).publish(
        analysis, discover_analyses()[analysis](spark, data_dir)
    )


COMMANDS = [
    sales_load,
    sales_stream,
    sales_backfill,
    ingest,
    lake,
    erase,
    changes,
    silver,
    gold,
    marts,
    marts_incremental,
    stream,
    crawl_bronze,
    crawl_gold,
    discover,
    compact,
    grant,
    report,
    query,
    export,
    analyze,
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Jobs of the retail lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    choices = {"job": STREAMS, "mart": GOLD, "analysis": discover_analyses()}
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.description, subparser.formatter_class = (
            command.__doc__,
            argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                choices=choices.get(name),
                metavar=name.upper(),
            )
    summaries = (
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in choices["analysis"].items()
    )
    subparsers.choices["analyze"].epilog = "\n".join(summaries)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status; a failed step is logged by name."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    try:
        result = command(
            spark or build_session(f"tillhouse {command.__name__}"), **options
        )
    except StepFailed as error:
        log.error("%s", error)
        return 1
    if result:
        print(result)
    return 0
