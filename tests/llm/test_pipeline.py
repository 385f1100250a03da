"""Corpus pipeline tests. All documents, including the insults, are synthetic."""

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import documents, generate_text
from tests.support import assert_rows
from tillhouse.llm import pieces
from tillhouse.session import create_literal_df


def write_corpus(spark, data_dir, rows, labels, benchmark_items) -> str:
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_literal_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 120)) for n in range(90)] + [
        (90, None),
        (None, generate_text(91, 30_000)),
    ]
    toxic_rows = [
        (n, f"{generate_text(n, 120)} you grumpish dolt") for n in range(100, 140)
    ]
    passage = generate_text(200, 90)
    benchmark_text = generate_text(201, 25)
    overlapping_rows = [
        (210, f"{generate_text(210, 150)}<{passage}>"),
        (211, f"({passage}){generate_text(211, 150)}"),
    ]
    dropped_rows = [
        (220, clean_rows[0][1]),
        clean_rows[1],
        (221, ""),
        (222, f"{generate_text(222, 80)} {benchmark_text}"),
    ]
    labels = [(n, 0) for n in range(90)] + [(n, 1) for n in range(100, 135)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + toxic_rows + overlapping_rows + dropped_rows,
        labels,
        [(1, benchmark_text)],
    )

    encoded_df = corpus_pipeline.run(spark, data_dir)
    trimmed_rows = [(n, text.replace(passage, "")) for n, text in overlapping_rows]
    assert_rows(
        encoded_df.select(
            "doc_id", pieces.decode("piece_ids", pieces.Vocabulary.load())
        ),
        clean_rows + trimmed_rows,
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    assert (
        deduped_df.dtypes == docs_df.dtypes
        and deduped_df.filter("NOT n_chars <=> length(text)").isEmpty()
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
