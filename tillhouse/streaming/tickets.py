"""Track support ticket status history from the stream of exported items."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    element_at,
    get,
    isnotnull,
    size,
    sort_array,
    struct,
)

from tillhouse.catalog.batches import BatchTable
from tillhouse.catalog.registry import Layer
from tillhouse.functions.items import attribute
from tillhouse.sources.keyvalue import filter_readable_items
from tillhouse.streaming.runner import CATCH_UP_OPTIONS, StreamOptions, run_stream

STATE_SCHEMA = "ticket_id bigint, status string, status_since date, versions bigint, status_changes bigint, reopened boolean"


def track_tickets(
    items: DataFrame, target: Layer, options: StreamOptions = CATCH_UP_OPTIONS
) -> DataFrame:
    """Upsert each ticket's current status, its effective date and the status change count into ``ticket_states``.

    The streaming state is a set of (export date, status) pairs per ticket. It has at most one entry per day and
    is unaffected by duplicates or arrival order. Items without a readable status are skipped.
    """
    history = col("history")
    transitions = F.filter(
        history,
        lambda version, i: ~version["status"].eqNullSafe(get(history, i - 1)["status"]),
    )
    last_transition = element_at("turns", -1)
    change_count = size("turns") - 1
    states_df = (
        filter_readable_items(items)
        .select(
            "ticket_id",
            "export_date",
            attribute("attributes", "status").alias("status"),
        )
        .filter(isnotnull("status"))
        .groupBy("ticket_id")
        .agg(sort_array(collect_set(struct("export_date", "status"))).alias("history"))
        .withColumn("turns", transitions)
        .select(
            "ticket_id",
            last_transition["status"].alias("status"),
            last_transition["export_date"].alias("status_since"),
            size(history).cast("long").alias("versions"),
            change_count.cast("long").alias("status_changes"),
            array_contains(F.slice("turns.status", 1, change_count), "resolved").alias(
                "reopened"
            ),
        )
    )
    table = BatchTable(
        items.sparkSession,
        target,
        "ticket_states",
        STATE_SCHEMA,
        options.by_key("ticket_id"),
    )
    run_stream(
        states_df,
        target.checkpoint("ticket_states"),
        partial(table.upsert, keys=["ticket_id"]),
        options,
        "update",
    )
    return table.read()
