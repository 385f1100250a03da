"""Helpers for building small test corpora. All text in these tests is synthetic."""

from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.session import create_literal_df

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id row score label fingerprint root component_id count start end anchor content spans kept copy cut contamination "
    "example vector digest host path winners section part lines line unit piece_ids origin text_hash _salt a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string")
    )


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    syllables = "ba be bi ka ko ku la le mi mo na ne ré ri sa so ta ti vu ßa ñe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def connected_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest reachable node index for each node in an adjacency matrix."""
    labels = np.arange(len(adjacency))
    while (
        (propagated_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, propagated_labels)
    return labels
