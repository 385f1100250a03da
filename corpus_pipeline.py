"""Corpus pipeline: toxicity filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
preserve the columns of ``docs``. Null text is treated as an empty string, and empty input produces empty output.
See the operators' docstrings for other edge cases.

Usage: ``spark-submit corpus_pipeline.py --data-dir TABLES --output-dir RESULTS``. When restarted after a failure,
the job resumes after the last completed stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tillhouse.llm import decontamination, pieces, simhash, substrings, toxicity
from tillhouse.llm.queries import training_labels
from tillhouse.llm.stages import run_stages
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.scratch import materialize, prompt_shuffle_cleanup, release
from tillhouse.session import build_session
from tillhouse.sources.tables import read_with_inferred_schema

# Targets repeated passages of 50 words or more; 50 words of typical prose take about 250 to 400 bytes.
MIN_PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labeled documents in ``sf_dir``. Rows are scored independently."""
    training_data = read_with_inferred_schema(
        spark, sf_dir, "documents"
    ), training_labels(spark, sf_dir, "toxic")
    return toxicity.drop_toxic(
        ensure_min_parallelism(docs), toxicity.fit_toxicity_model(*training_data)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per SimHash cluster. Duplicate rows form a cluster, as do all texts without words."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated substrings and update ``n_chars`` if present. Drop rows that contain nothing else."""
    return substrings.drop_repeated_passages(
        docs, MIN_PASSAGE_BYTES, "n_chars" if "n_chars" in docs.columns else None
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows are checked independently."""
    return decontamination.drop_contaminated(
        ensure_min_parallelism(docs),
        read_with_inferred_schema(spark, sf_dir, "benchmark"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, sampled ``piece_ids`` and ``n_pieces`` per row; the last two are null for null text."""
    piece_ids = pieces.SegmentationSampler(pieces.Vocabulary.load()).encode(
        "text", "doc_id"
    )
    encoded_df = ensure_min_parallelism(docs).select(
        "doc_id", piece_ids.alias("piece_ids")
    )
    return encoded_df.withColumn("n_pieces", array_size("piece_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage for the next stage."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    with prompt_shuffle_cleanup(spark):
        for name, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir), name)
            release(previous_docs)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the stages into a folder that keeps each one's result, and print how many rows each took and kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="a new folder, or that of a run to go on with",
    )
    options = parser.parse_args(arguments)
    run_stages(
        build_session("corpus pipeline"), STAGES, options.data_dir, options.output_dir
    ).show(truncate=False)


if __name__ == "__main__":
    main()
