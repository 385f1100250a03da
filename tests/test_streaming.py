"""Tests for streaming jobs. Each stream writes a micro-batch, is made to fail, then restarts with more batches."""

import json
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows, at, fail_at, collect_sorted_rows, table
from tillhouse.catalog.batches import BatchTable
from tillhouse.catalog.registry import Layer
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.streaming.bookmarks import process_new_files
from tillhouse.streaming.clicks import match_clicks_to_orders
from tillhouse.streaming.orders import alert_on_card_velocity, keep_customer_totals
from tillhouse.streaming.runner import StreamOptions, file_stream
from tillhouse.streaming.tickets import track_tickets
from tillhouse.streaming.touches import count_hourly_engagement, store_touches

NOW = at("2024-03-10 02:30")
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture
def target(spark) -> Layer:
    return Layer.scratch(spark, "stream")


@pytest.fixture
def feed(spark, tmp_path, target):
    def run(job, **batches: tuple[list[dict], ...]):
        def run_batch(index: int, options: StreamOptions):
            for name, source_batches in batches.items():
                table(spark, name, *source_batches[index]).coalesce(1).write.parquet(
                    str(tmp_path / name / str(index))
                )
            streams = [
                file_stream(spark, str(tmp_path / name), SCHEMAS[name])
                for name in batches
            ]
            return job(*streams, target=target, options=options)

        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_batch(0, StreamOptions(state_partitions=2, after_batch=fail_at(0)))
        return [
            run_batch(index, StreamOptions())
            for index in range(1, max(map(len, batches.values())))
        ][-1]

    return run


def touch(touch_id: int, touch_ts, received_ts=NOW, **fields) -> dict:
    return {
        "touch_id": touch_id,
        "touch_ts": touch_ts,
        "received_ts": received_ts,
        **fields,
    }


def order(order_id: int, order_ts, **fields) -> dict:
    return {"order_id": order_id, "order_ts": order_ts, "recorded_ts": NOW, **fields}


def test_touches_are_deduplicated_across_batches(feed):
    old_ts = at("1900-01-01")
    first_batch = [
        touch(0, old_ts, old_ts),
        touch(1, NOW - DAY),
        touch(2, NOW - DAY - MINUTE),
        touch(3, None),
    ]
    stored_df = feed(
        store_touches,
        campaign_touches=(first_batch, [*first_batch[1:], touch(4, NOW + 9 * DAY)]),
    )
    assert collect_sorted_rows(stored_df, "touch_id", "timeliness") == [
        (0, "on_time"),
        (1, "on_time"),
        (2, "late"),
        (3, "undated"),
        (4, "on_time"),
    ]


def test_late_arriving_touch_is_stored_once(feed):
    old_touch, late_touch = (
        touch(touch_id, NOW - 30 * DAY, NOW - 30 * DAY) for touch_id in (1, 4)
    )
    batches = (
        [old_touch, touch(2, None)],
        [touch(3, None, NOW + 9000 * DAY)],
        [old_touch, late_touch, late_touch],
    )
    assert collect_sorted_rows(
        feed(store_touches, campaign_touches=batches), "touch_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_late_arriving_touch_is_counted_once(feed):
    old_touch, late_touch = (
        touch(touch_id, NOW - 30 * DAY, NOW - 30 * DAY) for touch_id in (1, 4)
    )
    batches = (
        [old_touch, touch(2, NOW)],
        [touch(3, NOW)],
        [old_touch, late_touch, late_touch],
    )
    assert collect_sorted_rows(
        feed(count_hourly_engagement, campaign_touches=batches), "touches"
    ) == [(2,), (2,)]


def test_hourly_counts_are_updated_and_invalid_timestamps_quarantined(
    spark, feed, target
):
    first_batch = [
        touch(1, NOW - DAY, touch_type="sent"),
        touch(2, NOW + DAY, channel="sms"),
        touch(3, None),
    ]
    second_batch = [
        *first_batch,
        touch(4, NOW - DAY, touch_type="clicked"),
        touch(5, NOW + DAY + MINUTE),
    ]
    assert_rows(
        feed(count_hourly_engagement, campaign_touches=(first_batch, second_batch)),
        [
            (at("2024-03-09 02:00"), None, 2, 1, 0, 1),
            (at("2024-03-11 02:00"), "sms", 1, 0, 0, 0),
        ],
    )
    assert collect_sorted_rows(
        spark.table(target.name("touches_set_aside")), "touch_id"
    ) == [(3,), (5,)]


def test_late_arriving_order_triggers_card_velocity_alert(feed):
    start = at("2023-01-01 06:00")
    card = {"card_token": "c"}
    first_batch = [
        order(1, start, **card),
        order(2, start + DAY - MINUTE, **card),
        order(3, start + DAY, **card),
        order(4, NOW, **card),
    ]
    second_batch = [
        order(5, start + HOUR, **card, total_amount=Decimal("1.50")),
        *(order(n, start, card_token="") for n in (6, 7, 8)),
    ]
    assert_rows(
        feed(alert_on_card_velocity, shop_orders=(first_batch, second_batch)),
        [("c", start, 3, Decimal("1.50"))],
    )


def test_late_arriving_older_order_does_not_overwrite_latest(spark, feed):
    order_fields = {"customer_id": 1, "total_amount": Decimal("2.00")}
    first_batch = [
        order(5, NOW, **order_fields),
        order(4, NOW, **order_fields),
        order(6, NOW, **order_fields | {"customer_id": 9}),
    ]
    second_batch = [
        order(7, NOW - 400 * DAY, **order_fields),
        order(8, None, **order_fields),
    ]
    job = partial(
        keep_customer_totals,
        customers=table(
            spark, "shop_customers", {"customer_id": 1, "segment": " Trade"}
        ),
    )
    assert_rows(
        feed(job, shop_orders=(first_batch, second_batch)),
        [(1, "trade", 3, Decimal("6.00"), NOW - 400 * DAY, NOW, 5)],
    )


def test_clicks_match_orders_regardless_of_which_arrives_first(feed):
    clicks = [
        touch(customer_id, NOW, customer_id=customer_id, touch_type="clicked")
        for customer_id in (1, 2, 3, 4)
    ]
    early_orders = [
        order(10, NOW + HOUR, customer_id=3),
        order(11, NOW + HOUR, customer_id=4),
    ]
    late_orders = [
        order(12, NOW + 45 * MINUTE, customer_id=1),
        order(13, NOW - MINUTE, customer_id=2),
        order(14, NOW, customer_id=3),
    ]
    matches_df = feed(
        match_clicks_to_orders,
        campaign_touches=(clicks[:3], clicks[1:2] + clicks[3:]),
        shop_orders=(early_orders, late_orders),
    )
    assert collect_sorted_rows(matches_df, "touch_id", "order_id") == [
        (1, 12),
        (2, None),
        (3, 14),
        (4, 11),
    ]


def test_ticket_state_ignores_duplicates_and_malformed_items(feed):
    def make_version(ticket_id: int, day: int, status: str) -> dict:
        return {
            "ticket_id": ticket_id,
            "export_date": date(2024, 1, day),
            "item": json.dumps({"status": {"S": status}}),
        }

    first_batch = [
        make_version(1, 1, "open"),
        make_version(1, 2, "resolved"),
        make_version(2, 2, "resolved"),
    ]
    # The last item is synthetic, intentionally truncated JSON.
    second_batch = [
        *first_batch[1:],
        make_version(1, 3, "open"),
        make_version(1, 4, "open"),
        make_version(2, 4, "") | {"item": '{"status":'},
    ]
    assert_rows(
        feed(track_tickets, support_items=(first_batch, second_batch)),
        [
            (1, "open", date(2024, 1, 3), 4, 2, True),
            (2, "resolved", date(2024, 1, 2), 1, 0, False),
        ],
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, tmp_path, target
):
    input_path = str(tmp_path / "in")

    def write_touch(touch_id: int) -> None:
        table(spark, "campaign_touches", touch(touch_id, NOW)).write.mode(
            "append"
        ).parquet(input_path)

    def write_touch_or_fail(batch_id: int) -> None:
        fail_at(1)(batch_id)
        write_touch(2)

    write_touch(1)
    options = StreamOptions(
        "1 second", state_partitions=2, after_batch=write_touch_or_fail
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        store_touches(
            file_stream(spark, input_path, SCHEMAS["campaign_touches"]), target, options
        )
    assert collect_sorted_rows(spark.table(target.name("touches")), "touch_id") == [
        (1,),
        (2,),
    ]


def test_bookmark_is_per_job_and_does_not_advance_on_failure(spark, tmp_path):
    def write_input_file(number: int) -> None:
        spark.range(number, number + 1, numPartitions=1).write.parquet(
            str(tmp_path / "in" / str(number))
        )

    def run(job_name: str, after_batch=lambda label: None) -> list[int]:
        processed_ids = []

        def process_batch(batch_df, label):
            processed_ids.extend(row.id for row in batch_df.collect())
            after_batch(label)

        process_new_files(
            file_stream(spark, str(tmp_path / "in"), "id bigint"),
            str(tmp_path / "marks"),
            job_name,
            process_batch,
        )
        return sorted(processed_ids)

    write_input_file(1)
    assert run("a") == [1]
    write_input_file(2)
    with pytest.raises(StreamingQueryException):
        run("a", fail_at("batch_1"))
    write_input_file(3)
    assert (run("a"), run("a"), run("b")) == ([2, 3], [], [1, 2, 3])


@pytest.mark.parametrize("job", [alert_on_card_velocity, match_clicks_to_orders])
def test_history_partitions_are_pruned_for_single_late_order(feed, monkeypatch, job):
    scanned_folders = []
    original_folders = BatchTable.folders

    def spy_on_folders(table: BatchTable, slices=None) -> list[str]:
        if scanned_folders or table.has("batch_1"):
            scanned_folders.extend(original_folders(table, slices))
        return original_folders(table, slices)

    monkeypatch.setattr(BatchTable, "folders", spy_on_folders)
    history = [
        order(n, NOW + n % 9 * DAY, customer_id=n, card_token=str(n)) for n in range(90)
    ]
    batches = {"shop_orders": (history, [history[4] | {"order_id": 99}])}
    feed(
        job,
        **({"campaign_touches": ([], [])} if job is match_clicks_to_orders else {}),
        **batches
    )
    assert 0 < len(set(scanned_folders)) <= 4
