import pytest

from tests.llm.support import documents
from tests.support import fail_at, read_file_tree, collect_sorted_rows
from tillhouse.llm.stages import run_stages
from tillhouse.plans.steps import StepFailed
from tillhouse.scratch import materialize

STAGES = [
    (
        "even",
        lambda spark, docs, data_dir: materialize(docs, "copy").filter(
            "doc_id % 2 = 0"
        ),
    ),
    ("small", lambda spark, docs, data_dir: docs.filter("doc_id < 5")),
    ("none", lambda spark, docs, data_dir: docs.filter("doc_id < 0")),
]


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    documents(spark, [*((n, "text") for n in range(10)), (None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_interrupted_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(StepFailed, match="'small'"):
        run_stages(spark, STAGES, corpus, str(output_dir), fail_at("small"))
    files_before = read_file_tree(output_dir / "1_even")
    started_stages = []

    report_df = run_stages(
        spark, STAGES, corpus, str(output_dir), started_stages.append
    )
    assert (
        started_stages == ["small", "none"]
        and read_file_tree(output_dir / "1_even") == files_before
    )
    assert collect_sorted_rows(report_df.drop("path")) == [
        (1, "even", 11, 5),
        (2, "small", 5, 3),
        (3, "none", 3, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/2_small"), "doc_id"
    ) == [(0,), (2,), (4,)]


def test_stage_is_rerun_after_failed_write(spark, corpus, tmp_path):
    failing_stages = [
        (
            "even",
            lambda spark, docs, data_dir: docs.selectExpr(
                "if(doc_id = 7, raise_error('stop'), 1) AS n"
            ),
        )
    ]
    with pytest.raises(StepFailed, match="'even'"):
        run_stages(spark, failing_stages, corpus, f"{tmp_path}/out")
    assert collect_sorted_rows(
        run_stages(spark, STAGES[:1], corpus, f"{tmp_path}/out"), "rows_out"
    ) == [(5,)]


def test_rejects_output_dir_from_different_run(spark, corpus, tmp_path):
    run_stages(spark, STAGES[1:2], corpus, f"{tmp_path}/out")
    for stages, data_dir in [(STAGES, corpus), (STAGES[1:2], f"{tmp_path}/elsewhere")]:
        with pytest.raises(ValueError, match="another run"):
            run_stages(spark, stages, data_dir, f"{tmp_path}/out")
