"""Integration tests for ingestion and the customer workflow, covering reruns, failures and incremental loads."""

import json
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.support import (
    assert_rows,
    at,
    fail_at,
    put_file,
    collect_sorted_rows,
    count_shuffled_rows,
    collect_stage_metrics,
    table,
    write_tables,
)
from tillhouse.catalog.registry import Layer
from tillhouse.marts.gold import GOLD, suspicious_orders
from tillhouse.marts.silver import (
    SILVER,
    clean_customers,
    clean_lines,
    current_tickets,
    load,
)
from tillhouse.plans import ingestion
from tillhouse.plans.customer_marts import run_customer_marts, run_gold_crawl
from tillhouse.plans.incremental_marts import (
    get_line_statuses,
    run_incremental_marts,
    update_silver,
)
from tillhouse.plans.steps import StepFailed
from tillhouse.scratch import unique_name
from tillhouse.session import run_concurrently, create_literal_df, setting
from tillhouse.sources.keyvalue import read_support_items
from tillhouse.sources.relational import open_source


def table_names(spark, layer: Layer) -> set[str]:
    return {
        entry.name
        for entry in spark.catalog.listTables(layer.database)
        if not entry.isTemporary
    }


def test_customer_workflow_reads_ingested_bronze_tables(spark, awkward_dir, tmp_path):
    database = unique_name("bronze")
    for _ in range(2):
        ingestion.run_bronze_ingest(
            spark,
            "qa",
            awkward_dir,
            awkward_dir,
            Layer(database + "_{env}", f"{tmp_path}/{{env}}"),
        )
    source_rows = collect_sorted_rows(load(spark, awkward_dir, "order_lines"))
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/qa/mysql-data/OrderService/order_lines")
        )
        == source_rows
    )
    assert collect_sorted_rows(spark.table(f"{database}_qa.order_lines")) == source_rows

    silver = Layer.scratch(spark, "silver")
    gold = Layer.scratch(spark, "gold")
    with pytest.raises(StepFailed) as exc_info:
        run_customer_marts(
            spark, f"{database}_qa", silver, gold, fail_at("omni_channel_engagement")
        )
    assert exc_info.value.step == "omni_channel_engagement"
    assert table_names(spark, gold) == {"purchase_behavior", "churn_prediction"}
    for name in ("silver_lines", "silver_tickets"):
        assert collect_sorted_rows(
            spark.table(silver.name(name))
        ) == collect_sorted_rows(load(spark, awkward_dir, name))
    assert run_gold_crawl(spark, gold).isEmpty()


def test_ingestion_failure_skips_downstream_stages(spark, awkward_dir, tmp_path):
    bronze = Layer(unique_name("bronze"), str(tmp_path))
    with pytest.raises(StepFailed, match="'relational'"):
        ingestion.run_bronze_ingest(
            spark, "dev", str(tmp_path / "missing"), awkward_dir, bronze
        )
    assert not list(tmp_path.iterdir()) and not spark.catalog.databaseExists(
        bronze.database
    )


def test_ingestion_preserves_unknown_attributes_and_quarantines_malformed_items(
    spark, tmp_path
):
    attributes = {
        "mood": {"N": "3"},
        "rating": {"NULL": True},
        "contact": {"M": {"attempts": {"N": "2"}}},
    }
    keys = {"ticket_id": 1, "customer_id": 2, "export_date": date(2024, 1, 1)}
    # Synthetic data: the second item's JSON is deliberately truncated.
    items = [
        keys | {"item": json.dumps(attributes | {"status": {"S": "open"}})},
        keys | {"item": '{"status":{"S'},
    ]
    ingestion.run_keyvalue_ingest(
        spark, write_tables(tmp_path, support_items=items), tmp_path / "bronze"
    )
    (bronze_row,) = spark.read.parquet(
        ingestion.bronze_folder(tmp_path / "bronze", "support_items")
    ).collect()
    assert (bronze_row.status, bronze_row.item) == ("open", items[0]["item"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bronze/unreadable/support_items"),
        [items[1].values()],
    )


def test_parses_item_with_duplicate_json_keys(spark):
    item = '{"note":{"S":"a"},"note":{"S":"b"},"status":{"S":"open"},"status":{"S":"pending"}}'
    tickets = current_tickets(
        table(spark, "support_items", {"ticket_id": 1, "item": item})
    )
    assert collect_sorted_rows(tickets, "ticket_id", "status") == [(1, "pending")]


def test_read_support_items_extracts_typed_keys(spark, tmp_path):
    item = '{"export_date":{"S":"2024-01-02"},"note":{"S":"x"},"ticket_id":{"N":"7"}}'
    # Synthetic data: the last line is deliberately malformed.
    put_file(
        tmp_path, "support_items/part.json", '{"Item":' + item + '}\n\n{"Item":{"id\n'
    )
    assert_rows(
        read_support_items(spark, str(tmp_path)),
        [(7, None, date(2024, 1, 2), item), (None, None, None, '{"Item":{"id')],
    )


@pytest.mark.parametrize(
    "bounds, split", [((3, 90), ("id", 3, 90, 16)), ((None, None), ())]
)
def test_jdbc_read_is_partitioned_by_key_range(spark, bounds, split):
    # The URL and password are dummy values; no connection is opened.
    source = open_source("jdbc:mysql://db.example.com", {"password": "not-a-secret"})
    unpartitioned_df = spark.range(1).selectExpr("'x' AS name", "id")
    partitioned_df = Mock()
    mock_spark = Mock()
    mock_spark.read.jdbc.side_effect = [
        unpartitioned_df,
        create_literal_df(spark, [bounds], "low bigint, high bigint"),
        partitioned_df,
    ]
    assert source.read(mock_spark, "UserService", "logins") is (
        partitioned_df if split else unpartitioned_df
    )
    assert mock_spark.read.jdbc.call_args.args[2:] == split
    assert "not-a-secret" not in repr(source)


def test_lines_load_into_silver_when_their_order_arrives_in_any_run(spark):
    bronze, silver, gold = (
        Layer.scratch(spark, name) for name in ("bronze", "silver", "gold")
    )
    seed_rows = {
        "shop_customers": [{"customer_id": 1}],
        "products": [{"product_id": 1}],
    }
    for name in ("shop_customers", "products", "shop_orders", "order_lines"):
        bronze.publish(name, table(spark, name, *seed_rows.get(name, [])))

    def run_batch(
        order_ids: list[int], line_ids: list[int], progress=None
    ) -> list[tuple]:
        base_order = {
            "customer_id": 1,
            "order_ts": at("2024-01-31"),
            "total_amount": Decimal(1),
        }
        orders = [base_order | {"order_id": n} for n in order_ids]
        base_line = {"product_id": 1, "quantity": 1}
        lines = [
            base_line | {"line_id": n, "order_id": n // 10, "unit_price": Decimal(n)}
            for n in line_ids
        ]
        table(spark, "shop_orders", *orders).write.insertInto(
            bronze.name("shop_orders")
        )
        table(spark, "order_lines", *lines).write.insertInto(bronze.name("order_lines"))
        run_incremental_marts(
            spark, bronze.database, silver, gold, ["pricing_trends"], progress
        )
        return collect_sorted_rows(
            spark.table(gold.name("pricing_trends")), "units", "avg_price"
        )

    assert run_batch([1], [10, 10, 21, 90]) == [(1, 10.0)]
    with pytest.raises(StepFailed, match="'bookmark'"):
        run_batch([2], [10, 11, 21], fail_at("bookmark"))
    assert run_batch([], []) == [(3, 14.0)]
    statuses = collect_sorted_rows(
        get_line_statuses(spark, silver),
        "line_id",
        "state",
        "arrived_run",
        "settled_run",
    )
    assert statuses == [
        (10, "loaded", 1, 1),
        (11, "loaded", 2, 2),
        (21, "loaded", 1, 2),
        (90, "waiting", 1, None),
    ]

    bronze.publish("shop_orders", table(spark, "shop_orders"))
    with pytest.raises(ValueError, match="shop_orders did not just grow"):
        run_batch([], [])


def test_incremental_runs_after_full_load_match_full_rebuild(spark, awkward_dir):
    bronze, silver, gold = (
        Layer.scratch(spark, name) for name in ("bronze", "silver", "gold")
    )
    sources = {
        name: load(spark, awkward_dir, name)
        for table_def in SILVER.values()
        for name in table_def.sources()
    }

    def get_batch(name: str, batch_id: int):
        return sources[name].filter(
            pmod(F.hash("*"), lit(2 if name == "support_items" else 3)) == batch_id
        )

    def assert_matches_rebuild(name: str) -> None:
        def rebuild(table_name: str):
            return (
                (SILVER | GOLD)[table_name].build(rebuild)
                if table_name not in sources
                else spark.table(bronze.name(table_name))
            )

        assert_rows(
            spark.table((silver if name in SILVER else gold).name(name)),
            collect_sorted_rows(rebuild(name)),
        )

    run_concurrently(
        spark, lambda name: bronze.publish(name, get_batch(name, 0)), sources
    )
    run_customer_marts(spark, bronze.database, silver, gold)
    for batch_id, failing_step in [(1, "silver_lines"), (2, "fraud_detection")]:
        run_concurrently(
            spark,
            lambda name: get_batch(name, batch_id).write.insertInto(bronze.name(name)),
            sources,
        )
        with pytest.raises(StepFailed, match=failing_step):
            run_incremental_marts(
                spark, bronze.database, silver, gold, progress=fail_at(failing_step)
            )
        run_incremental_marts(spark, bronze.database, silver, gold)
        run_concurrently(spark, assert_matches_rebuild, SILVER | GOLD)


def test_new_silver_rows_are_written_once(spark):
    bronze, silver = (Layer.scratch(spark, name) for name in ("bronze", "silver"))
    customers = table(
        spark,
        "shop_customers",
        *({"customer_id": customer_id} for customer_id in range(1010)),
    )
    bronze.publish("shop_customers", customers.filter("customer_id < 10"))
    update_silver(spark, bronze.database, silver, ["silver_customers"])
    customers.filter("customer_id >= 5").write.insertInto(bronze.name("shop_customers"))
    stages = collect_stage_metrics(
        spark,
        lambda: update_silver(spark, bronze.database, silver, ["silver_customers"]),
    )
    assert 1000 <= sum(stage.outputRecords() for stage in stages) < 1100
    assert_rows(
        spark.table(silver.name("silver_customers")), collect_sorted_rows(customers)
    )


def test_incremental_mart_matches_rebuild_when_few_or_most_customers_have_new_orders(
    spark,
):
    bronze, silver, gold = (
        Layer.scratch(spark, name) for name in ("bronze", "silver", "gold")
    )
    bronze.publish(
        "shop_customers",
        table(spark, "shop_customers", *({"customer_id": n} for n in range(4))),
    )
    bronze.publish("shop_orders", table(spark, "shop_orders"))
    base_order = {"order_ts": at("2024-01-31"), "total_amount": Decimal(1)}
    for order_ids, flagged_count in [
        ([1, 2, 3, 11, 12], 3),
        ([13], 6),
        ([4, 21, 31], 7),
    ]:
        orders = [
            base_order | {"order_id": n, "customer_id": n // 10} for n in order_ids
        ]
        table(spark, "shop_orders", *orders).write.insertInto(
            bronze.name("shop_orders")
        )
        run_incremental_marts(spark, bronze.database, silver, gold, ["fraud_detection"])
        expected = collect_sorted_rows(
            suspicious_orders(spark.table(silver.name("silver_orders")))
        )
        assert (
            len(expected) == flagged_count
            and collect_sorted_rows(spark.table(gold.name("fraud_detection")))
            == expected
        )


def test_line_deduplication_and_order_join_share_one_shuffle(spark):
    lines = spark.range(6000).selectExpr(
        "id % 5000 AS line_id",
        "id % 500 AS order_id",
        "id % 1 AS product_id",
        "1 AS quantity",
        "2.5 AS unit_price",
    )
    order_exprs = (
        f"id AS {name}"
        for name in "order_id customer_id order_date channel status segment country".split()
    )
    orders = spark.range(500).selectExpr(*order_exprs)
    products = table(spark, "products", {"product_id": 0})
    actual = []
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        assert (
            count_shuffled_rows(
                spark,
                lambda: actual.extend(clean_lines(lines, orders, products).collect()),
            )
            < 7000
        )
    assert sorted(line.line_id for line in actual) == list(range(5000))


def test_clean_customers_is_idempotent(spark, awkward_dir):
    cleaned_df = load(spark, awkward_dir, "silver_customers")
    assert collect_sorted_rows(clean_customers(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_amount_outlier_flag_is_exact_at_threshold(spark):
    amounts_by_customer = {
        1: ["0.10"] * 7,
        2: ["0.10"] * 6 + ["0.11"],
        3: ["0.10", "0.10", "0.20", "0.30", "0.30", "0.50"],
        4: ["0.10", "0.10", "0.20", "0.30", "0.30", "0.51"],
        5: ["9999999999.98"] * 5 + ["9999999999.99"],
        6: ["0.10"] * 4 + ["99.00"],
    }
    orders = [
        {
            "order_id": 10 * customer + year_offset,
            "customer_id": customer,
            "order_ts": at(f"202{year_offset}-01-01"),
            "total_amount": Decimal(amount),
        }
        for customer, amounts in amounts_by_customer.items()
        for year_offset, amount in enumerate(amounts)
    ]
    assert collect_sorted_rows(
        suspicious_orders(table(spark, "shop_orders", *orders)), "order_id"
    ) == [(26,), (45,), (55,)]
