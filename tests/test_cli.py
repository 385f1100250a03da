import pytest

from tests.support import put_file, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.scratch import unique_name


def test_sales_load_command_loads_and_archives_files(spark, tmp_path):
    put_file(tmp_path, "drop/a.txt", "header\nSO1,1,2024-01-05,,,bolt,1,2")
    database = unique_name("sales")
    feed_args = [
        "--prefix",
        "drop/",
        "--pattern",
        r".*\.txt",
        "--archive-prefix",
        "old/",
    ]
    load_args = [
        "sales-load",
        "--stage",
        str(tmp_path),
        "--target",
        f"{tmp_path}/out",
        "--run-ts",
        "2024-02-01T02:00",
    ]
    assert main([*load_args, "--database", database, *feed_args], spark) == 0
    assert collect_sorted_rows(spark.table(f"{database}.sales_processed"), "item") == [
        ("bolt",)
    ]
    assert (tmp_path / "old/20240201_020000/a.txt").is_file()


def test_analysis_can_be_published_and_exported(spark, data_dir, tmp_path, capsys):
    database = unique_name("gold")
    analyze_args = ["--analysis", "bronze_integrity_audit", "--data-dir", data_dir]
    assert (
        main(
            [
                "analyze",
                *analyze_args,
                "--database",
                database,
                "--path",
                f"{tmp_path}/gold",
            ],
            spark,
        )
        == 0
    )
    export_args = [
        "--sql",
        "SELECT * FROM bronze_integrity_audit",
        "--database",
        database,
    ]
    assert main(["export", *export_args, "--location", str(tmp_path)], spark) == 0
    assert list(tmp_path.glob(f"query_id={capsys.readouterr().out.strip()}/*.csv"))


def test_failed_step_is_logged_and_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert (
        main(["report", "--bronze-db", "missing", "--location", str(tmp_path)], spark)
        == 1
    )
    assert "daily report failed in step 'query'" in caplog.text


def test_missing_required_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["sales-load", "--stage", "somewhere"])
    assert "--target" in capsys.readouterr().err
