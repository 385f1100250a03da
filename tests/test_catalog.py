import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from tests.support import (
    assert_rows,
    read_file_tree,
    put_file,
    collect_sorted_rows,
    table,
)
from tillhouse.catalog import compaction
from tillhouse.catalog.crawler import Policy, list_catalog_columns, crawl
from tillhouse.catalog.discovery import discover_tables
from tillhouse.catalog.governance import create_role_views
from tillhouse.catalog.registry import Layer, refresh_partitions, register
from tillhouse.catalog.schemas import SchemaConflict, widen
from tillhouse.scratch import unique_name


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(Layer.scratch(spark, "test").database, str(tmp_path / "it's a layer"))


def add_file(spark, layer: Layer, subdir: str, *column_exprs: str) -> None:
    spark.range(1, numPartitions=1).selectExpr(*column_exprs).write.mode(
        "append"
    ).parquet(f"{layer.path}/{subdir}")


def register_table_without_files(spark, layer: Layer, name: str) -> None:
    register(
        spark, layer.name(name), f"{layer.path}/{name}", StructType.fromDDL("id bigint")
    )


def test_republish_overwrites_data_and_schema(spark, layer):
    layer.publish("t", spark.range(2))
    assert collect_sorted_rows(layer.publish("t", spark.range(5, 6))) == [(5,)]
    new_schema_df = spark.range(2).selectExpr("id AS part", "'x' AS v")
    assert collect_sorted_rows(layer.publish("t", new_schema_df, ["part"])) == [
        ("x", 0),
        ("x", 1),
    ]
    assert spark.sql(f"SHOW PARTITIONS {layer.name('t')}").count() == 2


def test_publish_does_not_overwrite_managed_table(spark, layer):
    spark.range(3).write.saveAsTable(layer.name("owned"))
    with pytest.raises(ValueError, match="not an external table"):
        layer.publish("owned", spark.range(1))
    assert spark.table(layer.name("owned")).count() == 3


def test_widen_handles_nested_types_and_rejects_conflicts(spark):
    old_schema = StructType.fromDDL(
        "a int, b struct<x: float>, c array<decimal(5,1)>, d date"
    )
    new_schema = StructType.fromDDL(
        "e string, A bigint, b struct<y: int, x: double>, c array<decimal(4,3)>"
    )
    assert widen(old_schema, new_schema) == StructType.fromDDL(
        "a bigint, b struct<x: double, y: int>, c array<decimal(7,3)>, d date, e string"
    )
    with pytest.raises(SchemaConflict):
        widen(old_schema, StructType.fromDDL("a string"))


def test_update_policy_evolves_schema_without_rewriting_files(spark, layer, tmp_path):
    add_file(spark, layer, "orders", "1 AS n", "'old' AS gone")
    crawl(spark, [layer.path], layer.database, Policy.UPDATE)
    pq.write_table(
        pa.table({"n": [2**40], "added": [True]}),
        f"{layer.path}/orders/[by hand].parquet",
    )
    register_table_without_files(spark, layer, "lost")
    files_before = read_file_tree(tmp_path)
    crawl(spark, [layer.path], layer.database, Policy.UPDATE)
    assert_rows(
        spark.table(layer.name("orders")), [(1, "old", None), (2**40, None, True)]
    )
    assert ("lost", "id", "bigint", True, None) in collect_sorted_rows(
        list_catalog_columns(spark, layer.database)
    )
    assert read_file_tree(tmp_path) == files_before

    add_file(spark, layer, "lost", "id")
    crawl(spark, [layer.path], layer.database, Policy.UPDATE)
    assert ("lost", "id", "bigint", False, 1) in collect_sorted_rows(
        list_catalog_columns(spark, layer.database)
    )


def test_log_policy_records_schema_changes_without_applying_them(spark, layer):
    add_file(spark, layer, "changed", "1 AS n")
    crawl(spark, [layer.path], layer.database, Policy.LOG)
    add_file(spark, layer, "changed", "1L AS n", "true AS added")
    add_file(spark, layer, "New-One/day=1", "id")
    add_file(spark, layer, "torn", "1 AS n")
    add_file(spark, layer, "torn", "'one' AS n")
    register_table_without_files(spark, layer, "lost")
    crawl(spark, [layer.path], layer.database, Policy.LOG, f"{layer.path}/_log")
    assert_rows(
        spark.read.parquet(f"{layer.path}/_log").drop(
            "file_name", "reason", "crawled_ts"
        ),
        [
            ("changed", "n", "column_retyped", "int", "bigint", 2),
            ("changed", "added", "column_added", None, "boolean", 2),
            ("new_one", None, "table_added", None, None, 1),
            ("torn", None, "table_unreadable", None, None, 2),
            ("lost", None, "table_removed", None, None, None),
        ],
    )
    assert spark.table(layer.name("changed")).dtypes == [("n", "int")]
    assert spark.catalog.tableExists(layer.name("lost"))
    assert collect_sorted_rows(spark.table(layer.name("new_one"))) == [(0, "1")]


def test_new_partitions_inherit_table_schema(spark, layer):
    add_file(spark, layer, "t/month=1", "1 AS a", "2 AS b")
    register(
        spark,
        layer.name("t"),
        f"{layer.path}/t",
        StructType.fromDDL("a int, b int, month int"),
        ["month"],
    )
    add_file(spark, layer, "t/month=2", "9 AS extra", "3 AS b")
    assert spark.table(layer.name("t")).count() == 1
    refresh_partitions(spark, layer.name("t"))
    assert_rows(spark.table(layer.name("t")), [(1, 2, 1), (None, 3, 2)])


@pytest.fixture
def fragmented(spark, layer) -> str:
    partition_col = lit(["a b/c%", "a b/c%", "it's", None])[(col("id") % 4).cast("int")]
    df = spark.range(0, 4000, numPartitions=5).select(
        xxhash64("id").alias("value"), partition_col.alias("part")
    )
    df.write.partitionBy("part").parquet(f"{layer.path}/t")
    register(spark, layer.name("t"), f"{layer.path}/t", df.schema, ["part"])
    return layer.name("t")


def test_compaction_sizes_files_per_partition_and_preserves_rows(spark, fragmented):
    rows = collect_sorted_rows(spark.table(fragmented))
    sizes = dict(
        collect_sorted_rows(
            compaction.partition_files(spark, fragmented), "part", "bytes"
        )
    )
    stats_before_df = compaction.compact_table(
        spark, fragmented, target_bytes=sizes["a b/c%"] - 1
    )
    file_counts_after = dict(
        collect_sorted_rows(
            compaction.partition_files(spark, fragmented), "part", "files"
        )
    )
    assert collect_sorted_rows(stats_before_df, "files") == [(5,)] * 3
    assert file_counts_after == {"a b/c%": 2, "it's": 1, None: 1}
    assert collect_sorted_rows(spark.table(fragmented)) == rows


def test_crawl_preserves_compacted_files_and_later_inserts(spark, layer, fragmented):
    compaction.compact_table(spark, fragmented)
    spark.sql(f"INSERT INTO {fragmented} VALUES (7, 'a b/c%'), (8, NULL)")
    rows = collect_sorted_rows(spark.table(fragmented))
    files = set(spark.table(fragmented).inputFiles())
    assert crawl(spark, [layer.path], layer.database, Policy.UPDATE).isEmpty()
    assert collect_sorted_rows(spark.table(fragmented)) == rows

    add_file(spark, layer, "t/part=new", "9L AS value", "true AS added")
    log_df = crawl(spark, [layer.path], layer.database, Policy.UPDATE)
    assert collect_sorted_rows(log_df, "column_name", "row_count") == [
        ("added", len(rows) + 1)
    ]
    assert_rows(spark.table(fragmented).drop("added"), [*rows, (9, "new")])
    assert files < set(spark.table(fragmented).inputFiles())


def test_crawl_registers_text_datasets_and_reports_skipped_input(spark, layer):
    # Synthetic files, including a deliberately truncated line.
    root = Path(layer.path)
    put_file(root, "c/year=2024/a.csv", 'n;code;note\n1;007;"x\ny"\n')
    put_file(root, "c/year=2025/b.csv", "N;Code;Note;seen\n2;8; z ;2024-01-02\n")
    put_file(root, "c/year=2025/readme.txt", "Nothing tabular here.\nOr here.\n")
    put_file(
        root, "j/a.json", '{"id":\n{"id":1,"geo":{"Lat":2.5}}\n{"id":2,"tags":["a"]}\n'
    )
    add_file(spark, layer, "p/day=1", "id")
    put_file(root, "p/day=1/stray.csv", "a,b\n1,2\n")
    add_file(spark, layer, "torn", "id")
    put_file(root, "torn/half.parquet", "PAR1")
    expected_issues = [
        ("c", "file_skipped", "year=2025/readme.txt"),
        ("j", "lines_skipped", "a.json"),
        ("p", "file_skipped", "day=1/stray.csv"),
        ("torn", "file_skipped", "half.parquet"),
        ("torn", "table_unreadable", None),
    ]
    for added_tables in ("cjp", ""):
        log_df = crawl(spark, [layer.path], layer.database, Policy.UPDATE).select(
            "table_name", "change", "file_name"
        )
        assert_rows(
            log_df,
            [*expected_issues, *((name, "table_added", None) for name in added_tables)],
        )
        expected_csv_rows = [
            (1, "007", "x\ny", None, 2024),
            (2, "8", " z ", date(2024, 1, 2), 2025),
        ]
        assert_rows(spark.table(layer.name("c")), expected_csv_rows)
        assert_rows(
            spark.table(layer.name("j")).select("id", "geo.Lat", "tags"),
            [(1, 2.5, None), (2, None, ["a"])],
        )
        assert [spark.table(layer.name(name)).count() for name in "jp"] == [2, 1]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch
):
    rows = collect_sorted_rows(spark.table(fragmented))
    original_sql = spark.sql
    location_updates = []

    def fail_on_second_location_update(statement: str):
        if "SET LOCATION" in statement:
            if location_updates:
                raise RuntimeError("stopped by the test")
            location_updates.append(statement)
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(spark, "sql", fail_on_second_location_update)
        compaction.compact_table(spark, fragmented)
    assert collect_sorted_rows(spark.table(fragmented)) == rows
    assert collect_sorted_rows(
        compaction.compact_table(spark, fragmented), "files"
    ) == [(1,), (5,), (5,)]
    assert collect_sorted_rows(spark.table(fragmented)) == rows


def test_role_views_hide_denied_columns_and_reflect_revoked_grants(spark, layer):
    layer.publish(
        "people", spark.range(1).selectExpr("id", "'x' AS Secret", "2 AS age")
    )
    grants = [
        {
            "role_name": role,
            "table_name": "PEOPLE",
            "column_name": column,
            "effect": effect,
        }
        for role, column, effect in [
            ("ops", "*", "allow"),
            ("ops", "SECRET", "deny"),
            ("Ops", "secret", "allow"),
        ]
    ]
    view_db = unique_name("views")
    views = create_role_views(
        table(spark, "access_grants", *grants), layer.database, ["people"], view_db
    )
    assert {role: spark.table(name).columns for (role, _), name in views.items()} == {
        "ops": ["id", "age"],
        "Ops": ["secret"],
    }
    with pytest.raises(AnalysisException):
        spark.sql(f"SELECT secret FROM {views['ops', 'people']}")
    create_role_views(
        table(spark, "access_grants", *grants[:2]), layer.database, ["people"], view_db
    )
    assert [
        spark.catalog.tableExists(views[role, "people"]) for role in ("ops", "Ops")
    ] == [True, False]


def test_crawl_rejects_table_name_collision(spark, layer):
    add_file(spark, layer, "a/t", "id")
    add_file(spark, layer, "b/t", "id")
    with pytest.raises(ValueError, match="would be the table t"):
        crawl(
            spark, [f"{layer.path}/a", f"{layer.path}/b"], unique_name("db"), Policy.LOG
        )


def test_discovery_infers_tables_partitions_and_types(spark, tmp_path):
    # Synthetic files. One has a malformed value that must not determine its column's inferred type.
    put_file(
        tmp_path,
        "feed/2024/a.txt",
        "n;price;zip\n" + "1;2.5;01234\n" * 19 + "oops;3;99999\n",
    )
    put_file(tmp_path, "feed/2025/b", "Zip;N;Price;seen\n01235;7;1.125;2024-01-02\n")
    event = {"id": 1, "code": "7", "at": "2024-01-02T03:04:05Z", "geo": {"x": 1}}
    put_file(
        tmp_path,
        "logs/web/day=2024-01-02/a +%.json",
        json.dumps(event) + "\n" + json.dumps({"id": 2, "ok": True}),
    )
    put_file(tmp_path, "logs/readme.txt", "Nothing tabular here.\n")
    put_file(tmp_path, "logs/_SUCCESS", "a,b\n")
    put_file(tmp_path, "mixed/x.csv", "left,right\ntrue,1e5\n")
    pq.write_table(pa.table({"k": [1.5]}), tmp_path / "mixed" / "y.csv")
    discovered_df = discover_tables(spark, tmp_path)
    assert collect_sorted_rows(
        discovered_df.filter("skipped IS NOT NULL"), "location"
    ) == [("logs/readme.txt",)]
    discovered_df = discovered_df.filter("skipped IS NULL")
    assert_rows(
        discovered_df.select(
            "location",
            "format",
            "file_count",
            "column_name",
            "data_type",
            "is_partition",
        ),
        [
            ("feed", "csv", 2, "n", "bigint", False),
            ("feed", "csv", 2, "price", "decimal(38,3)", False),
            ("feed", "csv", 2, "zip", "string", False),
            ("feed", "csv", 2, "seen", "date", False),
            ("feed", "csv", 2, "partition_0", "bigint", True),
            ("logs/web", "json", 1, "id", "bigint", False),
            ("logs/web", "json", 1, "code", "string", False),
            ("logs/web", "json", 1, "at", "timestamp_ntz", False),
            ("logs/web", "json", 1, "geo", "struct<x:bigint>", False),
            ("logs/web", "json", 1, "ok", "boolean", False),
            ("logs/web", "json", 1, "day", "date", True),
            ("mixed", "csv", 1, "left", "boolean", False),
            ("mixed", "csv", 1, "right", "double", False),
            ("mixed", "parquet", 1, "k", "double", False),
        ],
    )
    names = {name for (name,) in collect_sorted_rows(discovered_df, "table_name")}
    assert len(names) == 4 and {"feed", "logs__web"} < names


def test_discovery_classifies_files_by_all_lines_regardless_of_name(spark, tmp_path):
    # Synthetic files. The first line of the first file is deliberately truncated.
    put_file(tmp_path, "damaged/_a.json", 'd":1}\n' + '{"id":2}\n' * 100)
    lines = ['{"a":1}\n', '{"b":2,"c":3}\n']
    put_file(tmp_path, "shuffled/one.json", "".join(lines))
    put_file(tmp_path, "shuffled/two.json", "".join(lines[::-1]))
    for name in ("uploads/a.csv", "uploads/_b.csv", "uploads/_temporary/c.csv"):
        put_file(tmp_path, name, "x,y\n1,2\n")
    discovered_df = discover_tables(spark, tmp_path).select(
        "location", "file_count", "column_name", "skipped"
    )
    expected = [
        ("damaged", 1, "id", None),
        ("damaged/_a.json", None, None, "1 of its lines are no JSON objects"),
        *(("shuffled", 2, name, None) for name in "abc"),
        *(("uploads", 2, name, None) for name in "xy"),
        ("uploads/_temporary/c.csv", None, None, "in a hidden folder"),
    ]
    assert_rows(discovered_df, expected)
