from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    connect_duckdb,
    read_file_tree,
    collect_sorted_rows,
)
from tillhouse.catalog.registry import Layer, register_as_bronze
from tillhouse.marts.duckdb_sql import PUBLISHED_TABLES
from tillhouse.plans.daily_report import run_daily_report
from tillhouse.plans.steps import StepFailed
from tillhouse.reporting import dashboards, duckdb_sql, export
from tillhouse.reporting.pages import write_pages
from tillhouse.reporting.results import ROW_ORDER, ResultStore
from tillhouse.session import create_literal_df


def test_result_store_preserves_row_order_and_arbitrary_column_names(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    layer = Layer.scratch(spark, "test")
    layer.publish("t", spark.range(3))
    first = store.execute(
        "SELECT id AS `a b`, -0.50 AS `a b`, NULL FROM t ORDER BY id DESC",
        layer.database,
    )
    second = store.execute("SELECT 1", layer.database)
    assert spark.catalog.currentDatabase() == "default"
    assert store.fetch(first).columns == ["a b", "a b", "NULL"]
    ordered_rows = store.fetch_rows(first).orderBy(ROW_ORDER).collect()
    assert [row.cells for row in ordered_rows] == [
        [number, "-0.50", ""] for number in "210"
    ]
    assert collect_sorted_rows(store.fetch(second)) == [("1",)]


def test_failed_query_stores_no_result(spark, tmp_path):
    with pytest.raises(Exception, match="no answer"):
        ResultStore(spark, tmp_path).execute(
            "SELECT if(id < 9, id, raise_error('no answer')) FROM range(10)", "default"
        )
    assert not [path for path in tmp_path.iterdir() if not path.name.startswith("_")]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO t VALUES (9)",
        "DROP TABLE t",
        "WITH n AS (SELECT 9) INSERT OVERWRITE t SELECT * FROM n",
        "FROM t INSERT INTO t SELECT id",
        "BEGIN DROP TABLE t; END",
        "EXECUTE IMMEDIATE 'DROP TABLE t'",
    ],
)
def test_result_store_rejects_non_query_statements(spark, tmp_path, statement):
    store = ResultStore(spark, tmp_path)
    layer = Layer.scratch(spark, "test")
    layer.publish("t", spark.range(1))
    with pytest.raises(ValueError, match="Only queries"):
        store.execute(statement, layer.database)
    assert collect_sorted_rows(
        store.fetch(
            store.execute("WITH n AS (TABLE t) SELECT * FROM n;", layer.database)
        )
    ) == [("0",)]


@pytest.mark.parametrize(
    "kind, values",
    [("string", ["a", None, "", " ", "\\N", "\\\\N", "N"]), ("int", [None, 1])],
)
def test_single_column_export_preserves_nulls(spark, tmp_path, kind, values):
    df = create_literal_df(spark, [(value,) for value in values], f"only {kind}")
    export.unload(df, tmp_path, "q")
    assert_rows(
        export.read_exports(spark, str(tmp_path), df.schema),
        [("q", value) for value in values],
    )


def test_daily_report_writes_returned_rows_to_single_document(
    spark, awkward_dir, tmp_path
):
    report = run_daily_report(
        spark, register_as_bronze(spark, awkward_dir, ["shop_customers"]), str(tmp_path)
    )
    rows_html = "".join(
        row.row_html for row in report.rows.orderBy("position").collect()
    )
    assert f"<h1>Sales Supplier Summary</h1><table>{rows_html}</table>" in Path(
        report.path
    ).read_text("utf-8")


def test_daily_report_writes_nothing_if_query_fails(spark, tmp_path):
    with pytest.raises(StepFailed, match="'query'"):
        run_daily_report(spark, Layer.scratch(spark, "empty").database, str(tmp_path))
    assert read_file_tree(tmp_path) == {}


def test_pages_are_full_except_the_last_and_stored_as_utf8(spark, tmp_path):
    df = spark.range(5).selectExpr("100 - id * id AS key", "'é' AS `a.b`")
    pages = write_pages(df, ["key"], "T", str(tmp_path), page_rows=2)
    assert collect_sorted_rows(pages, "page_no", "row_count", "first_key") == [
        (1, 2, 84),
        (2, 2, 96),
        (3, 1, 100),
    ]
    files = read_file_tree(tmp_path)
    assert sorted(files) == [f"page-00000{page_no}.html" for page_no in (1, 2, 3)]
    assert (
        "<th>a.b</th></tr><tr><td>100</td><td>é</td></tr></table>"
        in files["page-000003.html"].decode()
    )


def test_two_exports_of_same_table_coexist(spark, data_dir):
    assert_matches_sql(
        export.unload_export(spark, data_dir), duckdb_sql.TWO_EXPORTS, data_dir
    )


def test_export_round_trips_exactly_and_rejects_overwrite(spark, tmp_path):
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "😀",
        "\\N",
    ]
    texts = [None, *sorted({"".join(parts) for parts in product(fragments, repeat=3)})]
    values = [
        (0.1 + 0.2, Decimal("-0.50"), at("2024-03-10 02:30:00.000001")),
        (5e-324, None, None),
        (None, None, None),
    ]
    rows = [(text, *values[index % 3], text) for index, text in enumerate(texts)]
    df = create_literal_df(
        spark,
        rows,
        "first string, x double, money decimal(5,2), ts timestamp_ntz, last string",
    )
    export.unload(df, tmp_path, "007")
    with pytest.raises(AnalysisException, match="already exists"):
        export.unload(df.limit(1), tmp_path, "007")
    assert_rows(
        export.read_exports(spark, str(tmp_path), df.schema),
        [("007", *row) for row in rows],
    )


def test_dashboard_queries_match_duckdb(spark, data_dir):
    expected = []
    with connect_duckdb(data_dir) as conn:
        for name, sql in PUBLISHED_TABLES.items():
            conn.execute(f"CREATE TABLE {name} AS {sql}")
        for query_name, sql in dashboards.read_queries().items():
            result = conn.sql(sql.replace("${silver}.", ""))
            for row_no, row in enumerate(
                result.select("coalesce(COLUMNS(*)::VARCHAR, '')").fetchall(), 1
            ):
                expected += [
                    (query_name, row_no, col_no, *cell)
                    for col_no, cell in enumerate(zip(result.columns, row), 1)
                ]
    assert_rows(dashboards.adhoc_bi_queries(spark, data_dir), expected)
