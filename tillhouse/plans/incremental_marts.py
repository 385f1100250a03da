"""Incrementally update silver and gold from new bronze files, with the same result as a full rebuild.

Only new keys are appended to silver, and pending rows are overwritten last, so every step is idempotent.
An interrupted run can simply be restarted; a job's bookmark advances only on success.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tillhouse.catalog.registry import Layer, table_name
from tillhouse.functions.times import month_of
from tillhouse.marts.gold import GOLD, monthly_sales, price_trends_from_monthly_sales
from tillhouse.marts.pending import (
    LOADED,
    REJECTED,
    WAITING,
    with_line_state,
    with_order_state,
)
from tillhouse.marts.silver import (
    SILVER,
    clean_customers,
    clean_lines,
    clean_orders,
    current_tickets,
    flat_touches,
)
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import repartition_unless_skewed
from tillhouse.plans.bookmarks import TableBookmark
from tillhouse.plans.customer_marts import gold_bookmark, pending_layer, silver_bookmark
from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.scratch import materialize, temporary_results
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import finish_replacements

# Marts that can be computed independently for each customer.
PER_CUSTOMER_MARTS = ("purchase_behavior", "omni_channel_engagement", "fraud_detection")
# Above this fraction of affected customers, filtering to their rows shuffles more data than a full rebuild.
MAX_RECOMPUTE_FRACTION = 0.5


def _read_or_empty(layer: Layer, table: str, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    spark = template_df.sparkSession
    if not spark.catalog.tableExists(layer.name(table)):
        return template_df.limit(0)
    spark.catalog.refreshTable(layer.name(table))
    return spark.table(layer.name(table))


def _exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``existing_df``, skipping row groups outside the incoming key range.

    Only the key column is compared. Usually few keys already exist, in which case the full rows need no shuffle.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    matched_keys_df = (
        existing_df.filter(col(key).between(min_key, max_key))
        .select(key)
        .join(df, key, "left_semi")
    )
    matched_keys_df = materialize(matched_keys_df, "repeated")
    return (
        df
        if matched_keys_df.isEmpty()
        else df.join(matched_keys_df, key, "left_anti").select(df.columns)
    )


def _append_new_rows(
    layer: Layer,
    table: str,
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Transform and append the rows of the materialized ``df`` whose ``key`` is not yet in the table."""
    if not df.sparkSession.catalog.tableExists(layer.name(table)):
        layer.publish(table, transform(df))
        return
    existing_df = _read_or_empty(layer, table, df)
    transform(_exclude_existing_keys(df, existing_df, key)).select(
        existing_df.columns
    ).write.insertInto(layer.name(table))


class _SilverUpdater:
    """Loads unprocessed bronze files into silver, with one method per silver table."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_db: str,
        silver: Layer,
        bookmark: TableBookmark,
        complete_tables: Collection[str],
    ):
        self._spark = spark
        self._silver = silver
        self._mark = bookmark
        self._complete = complete_tables
        self._pending = pending_layer(silver)
        self._bronze_db = bronze_db

    def _add_together(self, *append_args: tuple) -> None:
        """Run ``_append_new_rows`` on several tables concurrently."""

        def append_rows(args: tuple) -> None:
            with temporary_results():
                _append_new_rows(*args)

        run_concurrently(self._spark, append_rows, append_args)

    def silver_customers(self) -> None:
        _append_new_rows(
            self._silver,
            "silver_customers",
            self._mark.unseen("shop_customers"),
            "customer_id",
            clean_customers,
        )

    def silver_orders(self) -> None:
        new_df = self._mark.unseen("shop_orders")
        customers_df = self._spark.table(self._silver.name("silver_customers"))
        batch_df = new_df.unionByName(
            _read_or_empty(self._pending, "waiting_orders", new_df)
        )
        state = col("state")
        # Duplicate orders are rare, and checking the keys is much cheaper than shuffling full rows to deduplicate.
        has_unique_keys = (
            batch_df.groupBy("order_id").count().filter("count > 1").isEmpty()
        )
        deduped_df = batch_df if has_unique_keys else batch_df.distinct()
        orders_df = materialize(
            with_order_state(deduped_df, customers_df, self._complete, batch_df),
            "orders",
        )
        transform = partial(clean_orders, customers=customers_df)
        self._add_together(
            (
                self._silver,
                "silver_orders",
                orders_df.filter(state == LOADED),
                "order_id",
                transform,
            ),
            (
                self._pending,
                "rejected_orders",
                orders_df.filter(state == REJECTED).select("order_id"),
                "order_id",
            ),
        )
        self._pending.publish(
            "waiting_orders", orders_df.filter(state == WAITING).drop("state")
        )

    def silver_lines(self) -> None:
        orders_df = self._spark.table(self._silver.name("silver_orders"))
        run_number = lit(self._mark.run)
        products_df = self._spark.table(table_name(self._bronze_db, "products"))
        source_df = self._mark.unseen("order_lines")
        new_df = source_df.withColumn("arrived_run", run_number)
        batch_df = new_df.unionByName(
            _read_or_empty(self._pending, "waiting_lines", new_df)
        )
        grouped_lines = repartition_unless_skewed(batch_df, "order_id").groupBy(
            source_df.columns
        )
        deduped_df = grouped_lines.agg(F.min("arrived_run").alias("arrived_run"))
        rejected_df = _read_or_empty(self._pending, "rejected_orders", orders_df)
        lines_df = materialize(
            with_line_state(
                deduped_df,
                orders_df,
                rejected_df,
                products_df,
                self._complete,
                batch_df,
            ),
            "lines",
        )
        state = col("state")
        settled_df = lines_df.filter(state != WAITING).select(
            "line_id", "order_id", state, "arrived_run"
        )
        transform = partial(clean_lines, silver_orders=orders_df, products=products_df)
        self._add_together(
            (
                self._silver,
                "silver_lines",
                lines_df.filter(state == LOADED),
                "line_id",
                transform,
            ),
            (
                self._pending,
                "settled_lines",
                settled_df.withColumn("settled_run", run_number),
                "line_id",
            ),
        )
        self._pending.publish(
            "waiting_lines", lines_df.filter(state == WAITING).drop("state")
        )

    def silver_tickets(self) -> None:
        new_df = current_tickets(self._mark.unseen("support_items"))
        versions_df = new_df.unionByName(
            _read_or_empty(self._silver, "silver_tickets", new_df)
        )
        self._silver.publish(
            "silver_tickets", keep_latest(versions_df, ["ticket_id"], ["export_date"])
        )

    def silver_touches(self) -> None:
        _append_new_rows(
            self._silver,
            "silver_touches",
            self._mark.unseen("campaign_touches"),
            "touch_id",
            flat_touches,
        )


def update_silver(
    spark: SparkSession,
    bronze_db: str,
    silver: Layer,
    tables: Collection[str] = tuple(SILVER),
    complete_tables: Collection[str] = (),
    progress: ProgressCallback | None = None,
) -> None:
    """Load unprocessed bronze files into ``silver_customers`` and ``tables``, which must be the same in every run.

    An order stays pending until its customer arrives, and a line until its order and product arrive, with no timeout
    (see ``pending_layer``). Rows never wait for late-arriving data from the bronze tables in ``complete_tables``.
    """
    job = Job("incremental silver", progress)
    bookmark = silver_bookmark(spark, bronze_db, silver, tables)
    if bookmark.replaced():
        raise ValueError(
            f"{', '.join(bookmark.replaced())} did not just grow, so silver needs a full run"
        )
    for layer in (silver, pending_layer(silver)):
        finish_replacements(spark, layer.path)
    updater = _SilverUpdater(spark, bronze_db, silver, bookmark, complete_tables)
    for table in (table for table in SILVER if table in {*tables, "silver_customers"}):
        with job.step(table), temporary_results():
            if bookmark.has_unseen(*SILVER[table].sources()):
                getattr(updater, table)()
    with job.step("bookmark"):
        bookmark.advance()


def get_line_statuses(spark: SparkSession, silver: Layer) -> DataFrame:
    """Return the ``state``, ``arrived_run``, ``settled_run`` and silver values of each incrementally processed line."""
    state_dfs = [
        spark.table(pending_layer(silver).name(table))
        for table in ("settled_lines", "waiting_lines")
    ]
    status_df = union_by_name(
        [state_dfs[0], state_dfs[1].withColumn("state", lit(WAITING))]
    ).select(state_dfs[0].columns)
    lines_df = spark.table(silver.name("silver_lines"))
    return status_df.join(
        lines_df.select("line_id", "customer_id", "order_date", "category", "amount"),
        "line_id",
        "left",
    )


def _recompute_mart(
    spark: SparkSession, mart: str, silver: Layer, gold: Layer, bookmark: TableBookmark
) -> DataFrame:
    """Return the updated mart, recomputing only the customers or months with new silver rows when that is cheaper."""
    input_dfs = {table: spark.table(silver.name(table)) for table in GOLD[mart].inputs}
    if (
        bookmark.run > 1
        and not bookmark.replaced()
        and spark.catalog.tableExists(gold.name(mart))
    ):
        spark.catalog.refreshTable(gold.name(mart))
        existing_df = spark.table(gold.name(mart))
        if mart in PER_CUSTOMER_MARTS:
            affected_ids_df = union_by_name(
                bookmark.unseen(table).select("customer_id") for table in input_dfs
            )
            affected_ids_df = materialize(affected_ids_df.distinct(), "touched")
            if (
                affected_ids_df.count()
                <= MAX_RECOMPUTE_FRACTION
                * spark.table(silver.name("silver_customers")).count()
            ):
                updated_df = GOLD[mart].build(
                    lambda table: input_dfs[table].join(
                        affected_ids_df, "customer_id", "left_semi"
                    )
                )
                return updated_df.unionByName(
                    existing_df.join(affected_ids_df, "customer_id", "left_anti")
                )
        if mart == "pricing_trends":
            months = (
                bookmark.unseen("silver_lines")
                .agg(collect_set(month_of("order_date")))
                .first()[0]
            )
            updated_df = monthly_sales(
                input_dfs["silver_lines"].filter(month_of("order_date").isin(months))
            )
            return price_trends_from_monthly_sales(
                union_by_name(
                    [updated_df, existing_df.filter(~col("month").isin(months))]
                )
            )
    return GOLD[mart].build(input_dfs.get)


def run_incremental_marts(
    spark: SparkSession,
    bronze_db: str,
    silver: Layer,
    gold: Layer,
    marts: Collection[str] = tuple(GOLD),
    progress: ProgressCallback | None = None,
) -> None:
    """Update the gold ``marts`` and their upstream silver tables, starting from empty or fully built layers."""
    job = Job("incremental marts", progress)
    required_tables = {table for mart in marts for table in GOLD[mart].with_inputs()}
    update_silver(
        spark,
        bronze_db,
        silver,
        required_tables.intersection(SILVER),
        progress=progress,
    )
    finish_replacements(spark, gold.path)
    for mart in marts:
        with job.step(mart), temporary_results():
            bookmark = gold_bookmark(spark, mart, silver, gold)
            if bookmark.has_unseen():
                gold.publish(mart, _recompute_mart(spark, mart, silver, gold, bookmark))
                bookmark.advance()
