"""Sales load job: read landed CSV files, quarantine invalid records, upsert sales lines and archive the files."""

from datetime import date, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.catalog.registry import Layer
from tillhouse.functions.times import time_literal
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.sales import feed
from tillhouse.sales.feed import SUPPLY_SALES, Feed
from tillhouse.sales.warehouse import SalesBatch, SalesWarehouse
from tillhouse.scratch import release, unique_name
from tillhouse.sources.stage import list_files, move_files
from tillhouse.sources.storage import Folder


def _list_landed_files(
    spark: SparkSession, stage: str, source: Feed, run_ts: datetime
) -> DataFrame:
    """List the files under the feed's prefix, each with a ``selected`` flag and its ``archive_name``."""
    files_df = list_files(spark, stage, source.prefix).withColumn(
        "run_ts", time_literal(run_ts)
    )
    return files_df.withColumns(
        {"selected": source.is_loaded(), "archive_name": source.archive_name()}
    )


def _run_load_steps(
    job: Job, stage: str, warehouse: SalesWarehouse, source: Feed, run_ts: datetime
) -> None:
    run_id = run_ts.isoformat()
    with job.step("list"):
        files_df = warehouse.claim_files(
            _list_landed_files(warehouse.spark, stage, source, run_ts), run_id
        )
    if not warehouse.processed.has(run_id):
        with job.step("read"):
            batch = SalesBatch(files_df.filter("selected"), stage)
            feed.define_views(batch.typed.withColumn("run_ts", time_literal(run_ts)))
        with job.step("quarantine"):
            warehouse.quarantine(batch, run_id, run_ts)
        with job.step("merge"):
            warehouse.merge(batch, run_id, run_ts)
    with job.step("archive"):
        move_files(files_df, stage, col("archive_name"))


def run_sales_load(
    spark: SparkSession,
    stage: str,
    target: Layer,
    run_ts: datetime,
    progress: ProgressCallback | None = None,
    source: Feed = SUPPLY_SALES,
) -> SalesWarehouse:
    """Load the ``source`` feed's landed files from ``stage`` into ``target``, then archive them.

    The file list is fixed at the start of the run, so files that land later are left for the next run and are never
    archived unread. Call again to resume after a failure: completed steps are skipped, and a call with a different
    ``run_ts`` finishes the interrupted run first to avoid loading its files twice. Multiple feeds can share a
    target as long as each run has a unique timestamp.
    """
    job = Job("sales load", progress)
    warehouse = SalesWarehouse(spark, target)
    run_markers = Folder(spark, f"{target.path}/_sales_runs")
    current_run_id = quote(run_ts.isoformat())
    if not run_markers.exists(f"started/{current_run_id}"):
        run_markers.create_text(f"started/{current_run_id}", source.prefix)
    if run_markers.read_text(f"started/{current_run_id}") != source.prefix:
        raise ValueError(f"Another feed has been loaded with the run time {run_ts}")
    unfinished_runs = set(run_markers.names("started")).difference(
        run_markers.names("finished")
    )
    for run_id in sorted(
        unfinished_runs, key=lambda name: (name == current_run_id, name)
    ):
        if run_id == current_run_id or warehouse.files.has(unquote(run_id)):
            _run_load_steps(
                job, stage, warehouse, source, datetime.fromisoformat(unquote(run_id))
            )
            run_markers.create_text(f"finished/{run_id}", "")
    return warehouse


def archive_landing(
    spark: SparkSession, stage: str, run_ts: datetime, source: Feed = SUPPLY_SALES
) -> int:
    """Move all files under the feed's prefix to the archive folder for ``run_ts`` and return the file count."""
    return move_files(
        _list_landed_files(spark, stage, source, run_ts), stage, col("archive_name")
    )


def backfill_month(
    spark: SparkSession, stage: str, target: Layer, month: date
) -> DataFrame:
    """Rebuild one order month of the processed table from the archive, and return its rows.

    All runs are replayed with their original file names and timestamps. Other months, the error table and the
    archive are not modified.
    """
    warehouse = SalesWarehouse(spark, target)
    month_prefix = month.isoformat()[:8]
    files_df = warehouse.files.read().filter("selected")
    files_df = files_df.withColumns(
        {"landed_as": col("file_name"), "file_name": col("archive_name")}
    )
    month_filter = col("order_date").cast("string").startswith(month_prefix)
    archived_batch = SalesBatch(files_df, stage, month_filter)
    lineage_df = files_df.select("file_name", "landed_as", "run_ts")
    df = lookup_join(
        archived_batch.typed, lineage_df, "file_name", spread_by="file_row_number"
    )
    rebuilt_df = feed.replay_runs(
        feed.latest_valid_records(
            df.withColumn("file_name", col("landed_as")), "run_ts"
        )
    )
    days = [day for day in warehouse.processed.slices() if day.startswith(month_prefix)]
    warehouse.processed.write(rebuilt_df, unique_name("backfill"), days)
    release(archived_batch.stored)
    return warehouse.processed.read().filter(month_filter)
