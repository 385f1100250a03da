"""Tests for customer erasure in an existing lake: failure recovery, verification around retention, and idempotency."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, fail_at, read_file_tree, collect_sorted_rows
from tillhouse.catalog.registry import Layer
from tillhouse.marts.silver import load
from tillhouse.plans.customer_marts import run_customer_marts
from tillhouse.plans.erasure import PII_ORDER_COLUMNS, TABLES_BY_LAYER, run_erasure
from tillhouse.plans.ingestion import run_bronze_ingest
from tillhouse.plans.steps import StepFailed
from tillhouse.scratch import unique_name
from tillhouse.session import create_literal_df


def find_customer_folders(root: Path, customers: set[int]) -> set[Path]:
    files = [
        file
        for file in root.rglob("*.parquet")
        if "customer_id" in pq.read_schema(file).names
    ]
    return {
        file.parent
        for file in files
        if customers & set(pq.ParquetFile(file).read()["customer_id"].to_pylist())
    }


def read_table_files(root: Path) -> dict[str, bytes]:
    return {
        name: content
        for name, content in read_file_tree(root).items()
        if "_erasures" not in name
    }


def test_erasure_resumes_after_failure_and_verifies_only_when_no_copies_remain(
    spark, awkward_dir, tmp_path
):
    layers = tuple(
        Layer(unique_name(kind), f"{tmp_path}/{kind}") for kind in TABLES_BY_LAYER
    )
    bronze = layers[0]
    run_bronze_ingest(spark, "dev", awkward_dir, awkward_dir, bronze)
    run_customer_marts(spark, bronze.database, *layers[1:])
    buyers = [
        customer
        for (customer,) in collect_sorted_rows(
            spark.table(layers[2].name("purchase_behavior")), "customer_id"
        )
    ]
    erased_ids = {*buyers[:2], -404}
    original_contents = set(read_table_files(tmp_path).values())
    requests = create_literal_df(
        spark,
        [(customer,) for customer in [*erased_ids, buyers[0], None]],
        "customer_id bigint",
    )

    with pytest.raises(StepFailed, match="'marts'"):
        run_erasure(layers, requests, fail_at("marts"))
    with pytest.raises(StepFailed, match="'verify'") as exc_info:
        run_erasure(layers, requests)
    reported = {
        Path(folder.removeprefix("file:"))
        for folder in exc_info.value.__cause__.folders
    }
    assert reported == find_customer_folders(tmp_path, erased_ids) and {
        folder.parent.name for folder in reported
    } == {"_superseded"}
    assert original_contents <= set(read_table_files(tmp_path).values())

    # Simulate the retention job by deleting the superseded copies.
    for folder in find_customer_folders(tmp_path, erased_ids):
        shutil.rmtree(folder)
    files_after_retention = read_table_files(tmp_path)
    audit = {row.table_name: row for row in run_erasure(layers, requests).collect()}
    assert read_table_files(tmp_path) == files_after_retention
    assert len(audit) == 18 and not any(row.matches_after for row in audit.values())
    assert audit["purchase_behavior"] == (
        "gold",
        "purchase_behavior",
        len(buyers),
        len(buyers) - 2,
        2,
        0,
    )

    for table in ("shop_customers", "logins", "campaign_touches"):
        source = load(spark, awkward_dir, table).collect()
        retained = [row for row in source if row.customer_id not in erased_ids]
        assert_rows(spark.table(bronze.name(table)), retained)
        assert audit[table] == (
            "bronze",
            table,
            len(source),
            len(retained),
            len(source) - len(retained),
            0,
        )
    orders = [row.asDict() for row in load(spark, awkward_dir, "shop_orders").collect()]
    anonymized = [
        (
            row | dict.fromkeys(PII_ORDER_COLUMNS)
            if row["customer_id"] in erased_ids
            else row
        )
        for row in orders
    ]
    assert_rows(
        spark.table(bronze.name("shop_orders")), [row.values() for row in anonymized]
    )
