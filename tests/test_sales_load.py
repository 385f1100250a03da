"""Tests for the sales load on small files. All names and addresses are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import month, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    fail_at,
    read_file_tree,
    put_file,
    collect_sorted_rows,
    count_shuffled_rows,
    write_tables,
)
from tillhouse.catalog.registry import Layer
from tillhouse.operators import dedup
from tillhouse.plans.sales_load import backfill_month, run_sales_load
from tillhouse.plans.steps import StepFailed
from tillhouse.sales import diagnostics, duckdb_sql, landed, revenue
from tillhouse.sales.feed import (
    ERROR_TYPES,
    FIELDS,
    PROCESSED_TYPES,
    SUPPLY_SALES,
    content_key,
    record_hash,
)
from tillhouse.sales.warehouse import SalesBatch, SalesWarehouse
from tillhouse.scratch import unique_name
from tillhouse.sources.csv_records import read_csv_records
from tillhouse.sources.stage import list_files
from tillhouse.streaming.runner import StreamOptions
from tillhouse.streaming.sales import stream_sales_load

LANDING_PREFIX = SUPPLY_SALES.prefix
FIRST_RUN = at("2024-04-01 02:00")
SECOND_RUN = at("2024-05-01 02:00")
FIRST_FILES = {
    ("a.csv", "2024-03-01 10:00"): [
        "SO1,1,2024-01-05,Ada,ada@example.com,bolt,1,10.00,0.80,NEW",
        "SO1,2,2024-01-05,Ada,ada@example.com,bolt,2,10.00,1.60,NEW",
        'SO2,1,2024-01-06,Bo,bo@example.com,"nut, large",3,5.00,0.40,NEW',
        "SO3,1,2024-01-07,Cy,,gear,1,7.00,0.50,NEW",
        "SO3,2,2024-01-07,Cy,,gear,4,7.00,0.50,NEW",
        "SO4,x,2024-02-29,Di,di@example.com,ring,0,0,bad,NEW",
        "SO5,1,2024-01-08,Ed,ed@example.com,rod,2.5,1.23455,-1,NEW",
        ",1,bad,Fa,fa@example.com,rod,-1,-1,0,NEW",
        "SO6,1,2023-02-29,Gu,gu@example.com,rod,-1,1,0,NEW",
        "SO7,1,2024-01-09,Ha,ha@example.com,rod,99999999999,1,0,NEW",
        "SO8,1,2024-01-09,Io,io@example.com,rod,1,-0.01,0,NEW",
    ],
    ("b.csv", "2024-03-01 11:00"): [
        "SO9,1,2024-01-10,Jo,jo@example.com,cog,1,2.00,0,NEW",
        'SO2,1,2024-01-06,Bo,bo@example.com,"nut, large",6,5.00,0.40,SHIPPED',
        "SO5,1,2024-01-08,Ed,ed@example.com,rod,-5,1.00,0,SHIPPED",
    ],
    ("c.csv", "2024-03-01 11:00"): [
        "SO9,1,2024-01-10,Jo,jo@example.com,cog,8,2.00,0,NEW"
    ],
    ("skipped.CSV", "2024-03-01 12:00"): [
        "SO9,1,2024-01-10,Jo,jo@example.com,cog,99,2.00,0,NEW"
    ],
}
SECOND_FILES = {
    ("d.csv", "2020-03-01 09:00"): [
        "SO1,1,2024-01-05,Ada,ada@example.com,bolt,9,10.00,,RETURNED",
        "SO3,1,2024-01-07,Cy,,gear,5,7.00,0.50,NEW",
        "SO10,1,2024-01-11,Ka,ka@example.com,pin,-0.4,3.00,0,NEW",
        "SO11",
    ]
}


def write_landing_files(stage, files) -> None:
    for (name, modified), records in files.items():
        put_file(
            stage, LANDING_PREFIX + name, "\n".join(["header", *records]), modified
        )


def assert_both_runs_loaded(warehouse: SalesWarehouse) -> None:
    file_expr = f"substr(file_name, {len(LANDING_PREFIX) + 1}, 1)"
    columns = [
        "sales_order_number",
        "int(quantity)",
        "isnull(tax)",
        file_expr,
        "file_row_number",
        "created_ts",
        "modified_ts",
    ]
    assert_rows(
        warehouse.processed.read().selectExpr(*columns),
        [
            ("SO1", 9, True, "d", 2, FIRST_RUN, SECOND_RUN),
            ("SO2", 6, False, "b", 2, FIRST_RUN, FIRST_RUN),
            ("SO3", 4, False, "a", 5, FIRST_RUN, FIRST_RUN),
            ("SO3", 5, False, "d", 2, SECOND_RUN, SECOND_RUN),
            ("SO4", 0, True, "a", 6, FIRST_RUN, FIRST_RUN),
            ("SO5", 3, False, "a", 7, FIRST_RUN, FIRST_RUN),
            ("SO9", 8, False, "c", 1, FIRST_RUN, FIRST_RUN),
            ("SO10", 0, False, "d", 3, SECOND_RUN, SECOND_RUN),
        ],
    )
    assert_rows(
        warehouse.errors.read().selectExpr(
            file_expr, "file_row_number", "error_reason", "created_ts"
        ),
        [
            ("a", 8, "Missing Sales Order Number", FIRST_RUN),
            ("a", 9, "Invalid Order Date", FIRST_RUN),
            ("a", 10, "Invalid Quantity", FIRST_RUN),
            ("a", 11, "Invalid Unit Price", FIRST_RUN),
            ("b", 3, "Invalid Quantity", FIRST_RUN),
            ("d", 4, "Invalid Order Date", SECOND_RUN),
        ],
    )


@pytest.fixture
def places(tmp_path):
    write_landing_files(tmp_path / "stage", FIRST_FILES)
    return tmp_path / "stage", Layer(unique_name("sales"), f"{tmp_path}/target")


def test_backfill_restores_lost_month_after_two_runs(spark, places):
    stage, target = places
    february_folders = run_sales_load(
        spark, stage, target, FIRST_RUN
    ).processed.folders(["2024-02-29"])
    write_landing_files(stage, SECOND_FILES)
    warehouse = run_sales_load(spark, stage, target, SECOND_RUN)
    assert_both_runs_loaded(warehouse)
    archive = read_file_tree(stage)
    assert set(archive) == {
        *(f"supply_sales/archive/20240401_020000/{name}" for name, _ in FIRST_FILES),
        "supply_sales/archive/20240501_020000/d.csv",
    }

    expected = collect_sorted_rows(warehouse.processed.read())
    warehouse.processed.write(
        warehouse.processed.read([]), "loss", warehouse.processed.slices()[:-1]
    )
    for _ in range(2):
        backfill_month(spark, stage, target, date(2024, 1, 1))
        assert collect_sorted_rows(warehouse.processed.read()) == expected
    assert warehouse.processed.folders(["2024-02-29"]) == february_folders
    assert read_file_tree(stage) == archive


def test_filtered_out_records_contribute_to_content_key_but_are_not_stored(
    spark, places
):
    stage, _ = places
    files_df = list_files(spark, stage)
    predicate = month("order_date") == 2
    full_batch = SalesBatch(files_df, stage)
    february_batch = SalesBatch(files_df, stage, predicate)
    assert collect_sorted_rows(february_batch.typed) == collect_sorted_rows(
        full_batch.typed.filter(predicate)
    )
    assert collect_sorted_rows(
        february_batch.stored.dropna(how="all", subset=FIELDS), "sales_order_number"
    ) == [("SO4",)]


def test_failed_run_resumes_on_retry(spark, places):
    stage, target = places
    warehouse = run_sales_load(spark, stage, target, FIRST_RUN)
    rows_before = collect_sorted_rows(warehouse.processed.read())
    write_landing_files(stage, SECOND_FILES)
    with pytest.raises(StepFailed, match="'merge'"):
        run_sales_load(spark, stage, target, SECOND_RUN, fail_at("merge"))
    assert collect_sorted_rows(warehouse.processed.read()) == rows_before
    assert list(read_file_tree(stage / LANDING_PREFIX)) == ["d.csv"]

    write_landing_files(
        stage,
        {
            ("meanwhile.csv", "2024-05-01 03:00"): [
                "SO12,1,2024-01-11,Lu,lu@example.com,pin,1,1,0,NEW"
            ]
        },
    )
    with pytest.raises(StepFailed, match="'archive'"):
        run_sales_load(spark, stage, target, SECOND_RUN, fail_at("archive"))
    assert_both_runs_loaded(run_sales_load(spark, stage, target, SECOND_RUN))
    assert list(read_file_tree(stage / LANDING_PREFIX)) == ["meanwhile.csv"]


def test_new_run_completes_failed_run_first(spark, places):
    stage, target = places
    with pytest.raises(StepFailed):
        run_sales_load(spark, stage, target, FIRST_RUN, fail_at("archive"))
    write_landing_files(stage, SECOND_FILES)
    assert_both_runs_loaded(run_sales_load(spark, stage, target, SECOND_RUN))


def test_run_without_files_is_noop(spark, tmp_path):
    warehouse = run_sales_load(
        spark, tmp_path / "stage", Layer.scratch(spark, "sales"), FIRST_RUN
    )
    assert warehouse.processed.read().isEmpty() and warehouse.errors.read().isEmpty()


def test_stream_matches_batch_load_and_replay_is_idempotent(spark, places):
    stage, target = places
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_sales_load(
            spark,
            stage,
            target,
            lambda: FIRST_RUN,
            StreamOptions(after_batch=fail_at(0)),
        )
    write_landing_files(stage, SECOND_FILES)
    assert_both_runs_loaded(stream_sales_load(spark, stage, target, lambda: SECOND_RUN))
    assert len(read_file_tree(stage / LANDING_PREFIX)) == 5


def test_stream_loads_batch_of_hidden_files_with_its_own_run_timestamp(spark, places):
    stage, target = places
    stream_sales_load(spark, stage, target, lambda: FIRST_RUN)
    write_landing_files(
        stage,
        {
            ("_b.csv", "2024-04-02"): [
                "SO20,1,2024-01-11,Lu,lu@example.com,pin,1,1,0,NEW"
            ]
        },
    )
    for run_ts in (SECOND_RUN, at("2024-06-01")):
        processed_df = stream_sales_load(
            spark, stage, target, lambda: run_ts
        ).processed.read()
        assert collect_sorted_rows(
            processed_df.filter("sales_order_number = 'SO20'"), "created_ts"
        ) == [(SECOND_RUN,)]


def test_late_update_rewrites_one_partition_and_inserts_rewrite_none(spark, places):
    stage, target = places
    folders_before = run_sales_load(spark, stage, target, FIRST_RUN).processed.folders(
        ["2024-01-05"]
    )
    write_landing_files(stage, SECOND_FILES)
    unregistered_layer = Layer(unique_name("sales"), target.path)
    warehouse = run_sales_load(spark, stage, unregistered_layer, SECOND_RUN)
    assert_both_runs_loaded(warehouse)
    assert warehouse.processed.obsolete_folders() == folders_before
    for table, types in {
        "sales_processed": PROCESSED_TYPES,
        "sales_errors": ERROR_TYPES,
    }.items():
        assert spark.table(unregistered_layer.name(table)).dtypes == list(types.items())
    assert (
        spark.table("sales_bronze").count(),
        spark.table("sales_latest").count(),
    ) == (4, 3)


def create_large_delivery(spark, stage, day: str) -> SalesBatch:
    lines = [
        f"SO{number},1,{day},Ada,ada@example.com,bolt,1,10.00,0.80,NEW"
        for number in range(2000)
    ]
    write_landing_files(stage, {("many.csv", day): lines})
    return SalesBatch(list_files(spark, stage), stage)


def test_inserted_rows_are_shuffled_once(spark, tmp_path):
    warehouse = SalesWarehouse(spark, Layer.scratch(spark, "sales"))
    for day in ("2024-01-05", "2024-01-06"):
        batch = create_large_delivery(spark, tmp_path / day, day)
        assert (
            2000
            <= count_shuffled_rows(
                spark, lambda: warehouse.merge(batch, day, FIRST_RUN)
            )
            < 2100
        )
    assert warehouse.processed.read().count() == 4000


def test_content_key_is_added_without_shuffle(spark, tmp_path, no_broadcast):
    typed_df = create_large_delivery(spark, tmp_path, "2024-01-05").typed
    assert count_shuffled_rows(spark, typed_df.collect) == 0
    assert typed_df.filter("file_content_key IS NOT NULL").count() == 2000


def test_file_list_over_broadcast_limit_yields_same_records(
    spark, places, no_broadcast, monkeypatch
):
    stage, _ = places
    expected = collect_sorted_rows(SalesBatch(list_files(spark, stage), stage).typed)
    monkeypatch.setattr("tillhouse.sales.warehouse.MAX_FILE_LIST_BYTES", 0)
    assert_rows(SalesBatch(list_files(spark, stage), stage).typed, expected)


def test_dedup_repartition_avoids_skew_from_large_day_or_hot_key(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_PART", 100)
    versions_df = spark.range(4000).selectExpr(
        "1 AS day", "least(id, 2000) AS key", "id AS version"
    )
    repartitioned_df = dedup.repartition_for_dedup(
        versions_df, ["day", "key"], ["version"], "day", "part"
    )
    assert (
        max(
            count
            for _, count in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 400
    )
    latest_df = dedup.keep_latest(repartitioned_df, ["day", "key", "part"], ["version"])
    assert_rows(
        latest_df.select("version"), [(version,) for version in [*range(2000), 3999]]
    )


def test_dedup_repartition_balances_days_near_target_partition_size(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_PART", 1000)
    versions_df = spark.range(36_000).selectExpr(
        "nullif(id % 40, 0) AS day", "id AS key", "1 AS version"
    )
    repartitioned_df = dedup.repartition_for_dedup(
        versions_df, ["day", "key"], ["version"], "day", "part"
    )
    counts = [
        count
        for _, count in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 36_000 and max(counts) < 1200


def test_dedup_repartition_keeps_small_day_in_one_partition(spark):
    versions_df = spark.range(3000).selectExpr(
        "id % 3 AS day", "id AS key", "1 AS version"
    )
    repartitioned_df = dedup.repartition_for_dedup(
        versions_df, ["day", "key"], ["version"], "day", "part"
    )
    assert repartitioned_df.select("day", spark_partition_id()).distinct().count() == 3


def test_file_with_unclosed_quote_is_reported_and_not_loaded(spark, tmp_path):
    format_line = "SO{},1,2024-01-05,Ada,ada@example.com,bolt,1,10.00,0.80,{}NEW".format
    # The first file is synthetic and intentionally malformed.
    files = {
        ("bad.csv", "2024-03-01"): [format_line(1, '"'), format_line(2, "")],
        ("good.csv", "2024-03-01"): [format_line(3, "")],
    }
    write_landing_files(tmp_path, files)
    warehouse = run_sales_load(
        spark, tmp_path, Layer.scratch(spark, "sales"), FIRST_RUN
    )
    assert collect_sorted_rows(warehouse.processed.read(), "sales_order_number") == [
        ("SO3",)
    ]
    errors = collect_sorted_rows(warehouse.errors.read(), "file_name", "error_reason")
    assert errors == [(f"{LANDING_PREFIX}bad.csv", "Unclosed Quote")]


def test_content_key_ignores_line_endings_quoting_and_block_size(spark, tmp_path):
    records = [f"SO{number},1" for number in range(20)]
    put_file(tmp_path, "lf", "\n".join(["h", *records]))
    put_file(tmp_path, "crlf", "\r\n".join(["H", *records, ""]).replace(",1", ',"1",'))
    put_file(tmp_path, "reversed", "\n".join(["h", *records[::-1]]))
    scans = [
        read_csv_records(
            list_files(spark, tmp_path), tmp_path, FIELDS, block_bytes=size
        )
        for size in (30, 9999)
    ]
    split_keys, unsplit_keys = (
        dict(
            collect_sorted_rows(
                scan.groupBy("file_name").agg(content_key(record_hash()))
            )
        )
        for scan in scans
    )
    assert (
        split_keys == unsplit_keys
        and unsplit_keys["lf"] == unsplit_keys["crlf"] != unsplit_keys["reversed"]
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (landed.sales_bronze_view, duckdb_sql.TYPED_RECORDS),
        (landed.sales_quarantine, duckdb_sql.REJECTED_RECORDS),
        (landed.sales_dedup_latest, duckdb_sql.LATEST_PER_RUN),
    ],
    ids=["bronze", "quarantine", "latest"],
)
def test_landed_records_match_reference_sql(spark, request, folder, query, sql):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, folder).drop("file_content_key"), sql, folder)


def write_landing_log(folder, rows_by_file: dict[str, list[dict]]) -> str:
    """Write the landing tables with one file per entry, each assigned to a separate run."""
    files = [
        {
            "file_name": LANDING_PREFIX + name,
            "modified_ts": FIRST_RUN,
            "run_ts": FIRST_RUN.replace(day=day),
        }
        for day, name in enumerate(rows_by_file, 1)
    ]
    rows = [
        {"file_name": LANDING_PREFIX + name, **row}
        for name in rows_by_file
        for row in rows_by_file[name]
    ]
    return write_tables(folder, landing_files=files, landing_rows=rows)


def test_content_keys_depend_on_records_and_order_but_not_on_line_numbers(
    spark, tmp_path
):
    files = {
        "one.csv": [
            {"line_no": 2, "item": "x", "email": ""},
            {"line_no": 3, "item": "y"},
        ],
        "same.csv": [{"line_no": 9, "item": "x"}, {"line_no": 900_000, "item": "y"}],
        "swapped.csv": [{"line_no": 2, "item": "y"}, {"line_no": 3, "item": "x"}],
        "shifted.csv": [{"line_no": 2, "email": "x"}, {"line_no": 3, "item": "y"}],
    }
    bronze_df = landed.sales_bronze_view(spark, write_landing_log(tmp_path, files))
    keys = {
        name.removeprefix(LANDING_PREFIX): key
        for name, key in collect_sorted_rows(bronze_df, "file_name", "file_content_key")
    }
    assert keys["one.csv"] == keys["same.csv"] and len(set(keys.values()) - {None}) == 3


def test_update_preserves_content_key_of_first_file(spark, tmp_path):
    base_row = {
        "line_no": 2,
        "sales_order_number": "SO1",
        "order_date": "2024-01-05",
        "email": "e",
        "item": "i",
    }
    folder = write_landing_log(
        tmp_path,
        {f"{n}.csv": [base_row | {"quantity": n, "unitprice": "1"}] for n in "12"},
    )
    keys = dict(
        collect_sorted_rows(
            landed.sales_bronze_view(spark, folder), "quantity", "file_content_key"
        )
    )
    assert collect_sorted_rows(
        diagnostics.last_updates(spark, folder), "quantity", "file_content_key"
    ) == [(2, keys[1])]


def test_revenue_is_null_only_for_runs_that_overflow(spark, tmp_path):
    base_row = {
        "line_no": 2,
        "sales_order_number": "SO1",
        "order_date": "2024-01-05",
        "email": "e",
        "item": "i",
    }
    prices = {"1.csv": "9e33", "2.csv": "1.5", "3.csv": "2"}
    rows_by_file = {
        name: [base_row | {"quantity": "2", "unitprice": price}]
        for name, price in prices.items()
    }
    restatements_df = revenue.sales_restatements(
        spark, write_landing_log(tmp_path, rows_by_file)
    ).orderBy("run_ts")
    actual = [(row.revenue, row.revenue_change) for row in restatements_df.collect()]
    assert actual == [(None, None), (Decimal(3), None), (Decimal(4), Decimal(1))]
