"""Run corpus pipeline stages in order, checkpointing each result so that an interrupted job can resume."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.steps import Job, ProgressCallback
from tillhouse.scratch import prompt_shuffle_cleanup, temporary_results
from tillhouse.session import create_literal_df
from tillhouse.sources.storage import (
    Folder,
    finish_replacements,
    qualify_path,
    replace_dataset,
)
from tillhouse.sources.tables import read_with_inferred_schema

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

RECIPE_FILE = "_recipe.json"


def _record_or_validate_recipe(output: Folder, run_config: dict) -> None:
    """Save the run configuration, or raise ``ValueError`` if the folder already records a different one."""
    if not output.exists(RECIPE_FILE):
        output.create_text(RECIPE_FILE, json.dumps(run_config))
    elif (saved_config := json.loads(output.read_text(RECIPE_FILE))) != run_config:
        raise ValueError(
            f"{output.path} belongs to another run, {saved_config}; choose a new folder"
        )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    progress: ProgressCallback | None = None,
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` in ``data_dir``, writing each result to ``<output_dir>/<number>_<name>``.

    A stage's folder appears only once it is complete, and a rerun skips completed stages. The input tables must not
    change between runs; a different ``data_dir`` or list of stages raises ``ValueError``. Returns one row per stage
    with its ``number``, its name as ``stage``, ``rows_in``, ``rows_out`` and ``path``.
    """
    output = Folder(spark, output_dir)
    job = Job("corpus pipeline", progress)
    _record_or_validate_recipe(
        output,
        {
            "data_dir": qualify_path(spark, data_dir),
            "stages": [name for name, _ in stages],
        },
    )
    finish_replacements(spark, output.path)
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    report, row_count = [], docs.count()
    for number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{number}_{name}"
        path = f"{output.path}/{stage_dir}"
        if not output.exists(stage_dir):
            with job.step(name), prompt_shuffle_cleanup(spark), temporary_results():
                replace_dataset(stage(spark, docs, data_dir), path)
        docs = spark.read.parquet(path)
        rows_in, row_count = row_count, docs.count()
        report.append((number, name, rows_in, row_count, path))
    return create_literal_df(
        spark,
        report,
        "number int, stage string, rows_in bigint, rows_out bigint, path string",
    )
