import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, repeat, udf, when

from tests.support import (
    assert_rows,
    fail_at,
    collect_sorted_rows,
    count_shuffled_rows,
    collect_stage_metrics,
)
from tillhouse import scratch
from tillhouse.catalog import batches
from tillhouse.catalog.batches import BatchTable, Slicing
from tillhouse.catalog.crawler import Policy, crawl
from tillhouse.catalog.registry import Layer
from tillhouse.operators import bloom
from tillhouse.session import run_concurrently, create_literal_df, setting
from tillhouse.sources.storage import (
    Folder,
    finish_replacements,
    qualify_path,
    replace_dataset,
)


def new_layer(path) -> Layer:
    return Layer(scratch.unique_name("test"), str(path))


def numbers(spark, layer: Layer) -> BatchTable:
    return BatchTable(
        spark, layer, "numbers", "id bigint", Slicing("remainder", col("id") % 3)
    )


def failing_rows(spark):
    return spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("lost")).alias("id")
    )


def test_labelled_write_is_idempotent_and_visible_in_sql(spark, tmp_path):
    layer = new_layer(tmp_path / "it's here")
    table = numbers(spark, layer)
    assert table.read().isEmpty()
    assert table.write(spark.range(2), "run 1/a")
    assert not numbers(spark, layer).write(spark.range(9), "run 1/a")
    assert table.write(spark.range(1), "run 2")
    assert_rows(
        spark.sql(f"SELECT * FROM {layer.database}.numbers"), [(0,), (1,), (0,)]
    )


def test_table_supports_hadoop_only_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./lake", tmp_path.as_uri()
    )
    table = numbers(spark, new_layer("viewfs://test/lake/layer"))
    table.write(spark.range(2), "first")
    assert_rows(table.read(["1"]), [(1,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = numbers(spark, new_layer(tmp_path))
    table.write(spark.range(1), "first")
    with pytest.raises(Exception, match="lost"):
        table.write(failing_rows(spark), "second", ["0"])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(numbers(spark, new_layer(tmp_path)).read())
        == [(0,)]
    )
    assert table.write(spark.range(3, 4), "second") and collect_sorted_rows(
        table.read()
    ) == [(0,), (3,)]


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, tmp_path
):
    table = numbers(spark, new_layer(tmp_path))
    table.write(spark.range(3), "first")
    snapshot_df = table.read()
    untouched_folders = table.folders(["0"])
    replaced_folders = table.folders(["1", "2"])
    table.write(spark.range(4, 5), "second", ["1", "2"])
    assert_rows(table.read(), [(0,), (4,)])
    assert_rows(snapshot_df, [(0,), (1,), (2,)])
    assert (
        table.folders(["0"]) == untouched_folders
        and table.obsolete_folders() == replaced_folders
    )
    assert_rows(numbers(spark, new_layer(tmp_path)).read(), [(0,), (4,)])
    with pytest.raises(ValueError, match="is sliced by remainder"):
        BatchTable(
            spark, new_layer(tmp_path), "numbers", "id bigint", Slicing.by_hash("id", 3)
        )


def test_upsert_keeps_one_row_per_key_and_compacts_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_BATCHES_PER_SLICE", 2)
    schema = "key string, value int"
    folder_counts = []
    table = BatchTable(
        spark, new_layer(tmp_path), "t", schema, Slicing.by_hash("key", 1)
    )
    for value, keys in enumerate(
        [["a", None, "b"], ["a", None], ["c"], ["d"], ["e"], ["b"]]
    ):
        table.upsert(
            create_literal_df(spark, [(key, value) for key in keys], schema),
            f"batch_{value}",
            ["key"],
        )
        folder_counts.append(len(table.folders()))
    assert not table.upsert(
        create_literal_df(spark, [("a", 0)], schema), "batch_0", ["key"]
    )
    assert_rows(
        table.read(), [("a", 1), (None, 1), ("b", 5), ("c", 2), ("d", 3), ("e", 4)]
    )
    assert folder_counts == [1, 1, 2, 1, 2, 1]


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    table = numbers(spark, new_layer(tmp_path))
    table.write(spark.range(9000), "first")
    assert (
        count_shuffled_rows(
            spark, lambda: table.upsert(spark.range(8980, 9020), "second", ["id"])
        )
        < 900
    )
    assert_rows(table.read(), [(number,) for number in range(9020)])


def test_upsert_does_not_buffer_copied_rows_in_a_sort(spark, tmp_path):
    table = BatchTable(
        spark,
        new_layer(tmp_path),
        "notes",
        "id bigint, note string",
        Slicing("whole", lit(0)),
    )
    notes_df = spark.range(100_000).withColumn("note", repeat(lit("x"), 1000))
    table.write(notes_df, "first")
    stages = collect_stage_metrics(
        spark, lambda: table.upsert(notes_df.filter("id = 7"), "second", ["id"])
    )
    peak_memory = [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.outputRecords() == 100_000
    ]
    assert len(peak_memory) == 1 and peak_memory[0] < 100_000 * 1000


def test_write_succeeds_when_concurrent_upsert_finishes_first(
    spark, tmp_path, monkeypatch
):
    fast_table = numbers(spark, new_layer(tmp_path / "quick"))
    slow_table = numbers(spark, new_layer(tmp_path / "slow"))
    finish_batch = fast_table._finish_batch

    def wait_for(signal: str) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / signal).exists():
            if time.monotonic() > deadline:
                raise TimeoutError(signal)
            time.sleep(0.05)

    def finish_batch_during_write(*args) -> None:
        (tmp_path / "upserting").touch()
        wait_for("writing")
        finish_batch(*args)

    @udf("bigint")
    def block_until_upserted(number):
        (tmp_path / "writing").touch()
        wait_for("upserted")
        return number

    def upsert() -> None:
        fast_table.upsert(spark.range(3), "first", ["id"])
        (tmp_path / "upserted").touch()

    def write() -> None:
        wait_for("upserting")
        slow_table.write(
            spark.range(30, numPartitions=1).select(
                block_until_upserted("id").alias("id")
            ),
            "first",
        )

    monkeypatch.setattr(fast_table, "_finish_batch", finish_batch_during_write)
    with setting(spark, batches.CONCURRENT_WRITERS_KEY, "0"), setting(
        spark, "spark.sql.shuffle.partitions", "1"
    ):
        run_concurrently(spark, lambda job: job(), [upsert, write])
    assert_rows(fast_table.read(), [(number,) for number in range(3)])
    assert_rows(slow_table.read(), [(number,) for number in range(30)])


def test_large_upsert_increases_join_parallelism(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(batches, "ROWS_PER_PART", 25)
    table = numbers(spark, new_layer(tmp_path))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    table.write(spark.range(1000), "first")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        stages = collect_stage_metrics(
            spark, lambda: table.upsert(spark.range(500, 1500), "second", ["id"])
        )
    assert (
        min(stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= 1000)
        >= 40
    )
    assert_rows(table.read(), [(number,) for number in range(1500)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_upsert_is_exact_with_saturated_bloom_filter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    table = numbers(spark, new_layer(tmp_path))
    table.write(spark.range(200), "first")
    table.upsert(spark.range(170, 230), "second", ["id"])
    assert_rows(table.read(), [(number,) for number in range(230)])


def test_parquet_reader_sees_single_version_of_replaced_dataset(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    replace_dataset(spark.range(2), path)
    replace_dataset(spark.read.parquet(path).selectExpr("id + 5 AS id"), path)
    with pytest.raises(Exception, match="lost"):
        replace_dataset(failing_rows(spark), path)
    assert_rows(spark.read.parquet(path, recursiveFileLookup=True), [(5,), (6,)])


def test_dataset_replacement_recovers_from_failure_between_renames(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/numbers"
    rename = Folder.rename
    replace_dataset(spark.range(1), path)

    def fail_before_final_rename(folder: Folder, name: str, new_name: str) -> None:
        fail_at("numbers")(new_name)
        rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Folder, "rename", fail_before_final_rename)
        replace_dataset(spark.range(7, 8), path)
    finish_replacements(spark, tmp_path)
    assert_rows(spark.read.parquet(path), [(7,)])


def test_crawl_skips_batch_tables(spark, tmp_path):
    layer = new_layer(tmp_path)
    table = numbers(spark, layer)
    table.write(spark.range(1), "first")
    assert crawl(
        spark, [layer.path], layer.database, Policy.UPDATE
    ).isEmpty() and collect_sorted_rows(table.read()) == [(0,)]


def test_temporary_results_delete_only_their_own_files(spark):
    retained_df = scratch.materialize(spark.range(1), "numbers")
    with scratch.temporary_results():
        files = scratch.materialize(retained_df, "numbers").inputFiles()
    scratch.release(retained_df.select("id"))
    assert (
        retained_df.count() == 1
        and files
        and not any(Path(urlparse(file).path).exists() for file in files)
    )


def test_materialize_writes_to_session_shared_folder(spark):
    materialized_df, count = scratch.materialize_counted(spark.range(3), "numbers")
    assert (count, collect_sorted_rows(materialized_df)) == (3, [(0,), (1,), (2,)])
    shared_path = qualify_path(spark, scratch.shared_folder(spark))
    assert all(
        qualify_path(spark, file).startswith(shared_path)
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
