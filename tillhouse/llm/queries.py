"""Queries that run the operators on a directory of corpus tables with production settings.

``data_dir`` holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, lower, lpad

from tillhouse.llm import (
    decontamination,
    embeddings,
    extraction,
    licenses,
    pieces,
    quality,
    simhash,
    substrings,
    toxicity,
)
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.sources.tables import read_with_inferred_schema

# (number of folds, index of the held-out fold) for each classifier.
HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}


def _is_held_out(label_col: str) -> Column:
    n_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (as ``label``), excluding that column's held-out fold."""
    labels = read_with_inferred_schema(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(
    scored_df: DataFrame, label_col: str, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out(label_col).alias("held_out"),
        "score",
        predicted,
        *scored_df.columns[2:]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, matched item count and digest, and spans."""
    documents = ensure_min_parallelism(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select("doc_id", "text")
    contamination_df = decontamination.with_contamination(
        documents, read_with_inferred_schema(spark, data_dir, "benchmark")
    )
    return contamination_df.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score every document. Rows marked ``held_out`` are excluded from training."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, training_labels(spark, data_dir, "toxic")
    )
    scored_df = ensure_min_parallelism(documents).select(
        "doc_id", model.score("text").alias("score")
    )
    return _select_predictions(scored_df, "toxic", toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. Rows marked ``held_out`` are excluded from training."""
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, training_labels(spark, data_dir, "quality")
    )
    scored_df = ensure_min_parallelism(documents).select(
        "doc_id", model.assessment("text").alias("quality")
    )
    return _select_predictions(
        scored_df.select("doc_id", "quality.*"), "quality", quality.THRESHOLD
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extraction.extract_main_text(
        read_with_inferred_schema(spark, data_dir, "pages")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of every document and report whether it decodes losslessly."""
    round_trip = pieces.SegmentationSampler(pieces.Vocabulary.load()).round_trip(
        "text", "doc_id"
    )
    encoded_df = ensure_min_parallelism(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select("doc_id", round_trip.alias("trip"))
    return encoded_df.select(
        "doc_id",
        "trip.*",
        array_size("trip.piece_ids").cast("bigint").alias("n_pieces"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in every document."""
    return licenses.scan_licenses(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return embeddings.embedding_components(
        read_with_inferred_schema(spark, data_dir, "embeddings")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate substrings and return each document's removed byte count, spans and remaining text.

    ``kept_sha256`` is the digest of the remaining bytes, and ``text`` is those bytes decoded as UTF-8. Removing a span
    may split a character; the resulting invalid bytes appear as U+FFFD in ``text``.
    """
    return substrings.remove_repeated_substrings(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "row.doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
        "make_valid_utf8(string(kept)) AS text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the lowest id in its near-duplicate group."""
    components_df = simhash.simhash_components(
        read_with_inferred_schema(spark, data_dir, "documents")
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
