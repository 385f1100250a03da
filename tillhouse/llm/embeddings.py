"""Near-duplicate detection by exact cosine similarity, prefiltered with tiled int8 products and strict error bounds.

A unit vector ``u`` is quantised to ``scale * codes`` with a residual norm of at most ``error``. By the Cauchy-Schwarz
inequality, the dot product of two quantised vectors is within ``e1 + e2 + e1 * e2`` of their cosine similarity. Only
quantised vectors are shuffled to the tile pairs; full-precision vectors are joined back for the remaining candidates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    unhex,
    when,
)

from tillhouse.operators.components import (
    find_component_roots,
    reduce_to_spanning_edges,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, release

THRESHOLD = 0.9
# Target number of vector components per tile: 2 MB as int8 codes and 16 MB in full precision.
TILE_COMPONENTS = 1 << 21
_BLOCK_ROWS = 512
_PAIRS_PER_BATCH = 1 << 11
# Covers the floating-point rounding error of an estimate and its bound, which stays below 1e-6.
_ROUNDING_TOLERANCE = 1e-5
_TILE_PAIR_KEYS = ["dims", "low", "high"]


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as rows, each scaled losslessly by a power of two to avoid over- or underflow when squared."""
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = (
        np.linalg.norm(unit_vectors - codes * scales[:, None].astype(float), axis=1)
        + _ROUNDING_TOLERANCE
    )
    return QuantisedVectors(codes, scales, errors.astype(np.float32))


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per block, the row and column indices of pairs that may reach ``threshold`` and a mask of definite matches.

    If ``left`` and ``right`` are the same object, self-pairs are skipped and each unordered pair is yielded once.
    """
    # BLAS is only fast for floats, so compute the integer products in a float type that represents them exactly.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    left_codes = left.codes.astype(exact_dtype)
    right_codes = right.codes.astype(exact_dtype)
    for row_start in range(0, len(left_codes), _BLOCK_ROWS):
        for col_start in range(
            row_start if left is right else 0, len(right_codes), _BLOCK_ROWS
        ):
            row_slice = slice(row_start, row_start + _BLOCK_ROWS)
            col_slice = slice(col_start, col_start + _BLOCK_ROWS)
            products = left_codes[row_slice] @ right_codes[col_slice].T
            products *= right.scales[col_slice]
            max_margins = (
                left.errors[row_slice]
                + (1 + left.errors[row_slice]) * right.errors[col_slice].max()
            )
            flat_indices = np.flatnonzero(
                products
                >= ((threshold - max_margins) / left.scales[row_slice])[:, None]
            )
            rows = row_start + flat_indices // products.shape[1]
            columns = col_start + flat_indices % products.shape[1]
            estimates = products.ravel()[flat_indices] * left.scales[rows]
            margins = (
                left.errors[rows] + (1 + left.errors[rows]) * right.errors[columns]
            )
            is_candidate = (estimates + margins >= threshold) & (
                (rows < columns) | (left is not right)
            )
            if is_candidate.any():
                yield rows[is_candidate], columns[is_candidate], (
                    estimates - margins >= threshold
                )[is_candidate]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _serialize_tile(tile: pa.Table) -> pa.Table:
    arrays = {
        "ids": tile["id"].to_numpy(),
        **quantise(_to_scaled_matrix(tile))._asdict(),
    }
    key = tile.select(["dims", "tile"])[:1].to_pydict()
    return pa.table(key | {name: [array.tobytes()] for name, array in arrays.items()})


def _find_candidate_vectors(tiles: pa.Table, threshold: float) -> pa.Table:
    """Return the ids of vectors with a candidate match across two serialized tiles, or within a single tile."""
    rows = sorted(tiles.to_pylist(), key=lambda row: row["tile"])
    quantised = [
        QuantisedVectors(
            np.frombuffer(row["codes"], np.int8).reshape(-1, row["dims"]),
            np.frombuffer(row["scales"], np.float32),
            np.frombuffer(row["errors"], np.float32),
        )
        for row in rows
    ]
    masks = [np.zeros(len(tile.codes), bool) for tile in quantised]
    for left_indices, right_indices, _ in find_candidate_pairs(
        quantised[0], quantised[-1], threshold
    ):
        masks[0][left_indices] = masks[-1][right_indices] = True
    ids = np.concatenate(
        [np.frombuffer(row["ids"], np.int64)[mask] for row, mask in zip(rows, masks)]
    )
    return (
        tiles.select(_TILE_PAIR_KEYS)
        .take(np.zeros(len(ids), int))
        .append_column("id", [ids])
    )


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Verify the candidates of a tile pair and return each one's link count, plus spanning edges for those links."""
    in_low_tile = candidates["tile"].to_numpy() == candidates["low"].to_numpy()
    tile_indices = [
        indices
        for indices in (np.flatnonzero(in_low_tile), np.flatnonzero(~in_low_tile))
        if len(indices)
    ]
    ids = candidates["id"].to_numpy()
    copies = candidates["copies"].to_numpy()
    vectors = _to_scaled_matrix(candidates)
    quantised = [quantise(vectors[indices]) for indices in tile_indices]
    link_counts = np.zeros(len(ids), np.int64)

    def iter_verified_edges() -> Iterator[np.ndarray]:
        for rows, columns, is_match in find_candidate_pairs(
            quantised[0], quantised[-1], threshold
        ):
            pairs = np.stack([tile_indices[0][rows], tile_indices[-1][columns]])
            uncertain = np.flatnonzero(~is_match)
            for batch in np.array_split(
                uncertain, len(uncertain) // _PAIRS_PER_BATCH + 1
            ):
                is_match[batch] = (
                    _cosine_similarities(*vectors[pairs[:, batch]]) >= threshold
                )
            pairs = pairs[:, is_match]
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
            yield ids[pairs]

    edges = np.hstack(
        [np.stack([ids, ids]), *reduce_to_spanning_edges(iter_verified_edges())]
    )
    return pa.table(
        {
            "id": edges[0],
            "other": edges[1],
            "links": np.pad(link_counts, (0, edges.shape[1] - len(ids))),
        }
    )


def _build_similarity_edges(
    distinct_vectors: DataFrame, threshold: float, tile_components: int
) -> DataFrame:
    """Return ``id``-``other`` edges connecting similar vectors. Summing ``links`` by ``id`` gives the link counts."""

    def find_candidates(tiles: pa.Table) -> pa.Table:
        return _find_candidate_vectors(tiles, threshold)

    def verify_candidates(candidates: pa.Table) -> pa.Table:
        return _verify_candidates(candidates, threshold)

    total_dims = distinct_vectors.agg(F.sum("dims")).first()[0] or 0
    min_tiles_for_parallelism = math.isqrt(
        4 * distinct_vectors.sparkSession.sparkContext.defaultParallelism
    )
    n_tiles = max(math.ceil(total_dims / tile_components), min_tiles_for_parallelism)
    tiled = distinct_vectors.withColumn("tile", pmod(F.hash("id"), lit(n_tiles)))
    candidates = (
        tiled.groupBy("dims", "tile")
        .applyInArrow(
            _serialize_tile,
            "dims bigint, tile bigint, ids binary, codes binary, scales binary, errors binary",
        )
        .withColumn("partner", explode(sequence(lit(0), lit(n_tiles - 1))))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(
            find_candidates, "dims bigint, low bigint, high bigint, id bigint"
        )
    )
    return (
        candidates.join(tiled.drop("dims"), "id")
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(verify_candidates, "id bigint, other bigint, links bigint")
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``, with no false negatives.
    ``component_id`` is the minimum id in the connected component, and the row with that id is marked ``kept``.
    Identical vectors are deduplicated before the search, and tasks emit counts and spanning edges instead of all pairs.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Duplicate rows count as identical vectors. A row with a null id cannot be referenced,
    so it has no links, gets a null ``component_id`` and is not kept. Other columns are ignored.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), when(is_valid, vector).alias("vector")
    )
    vectors = vectors.withColumn("digest", unhex(md5(col("vector").cast("string"))))

    aggregations = [
        F.min("vec_id").alias("first"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ]
    deduped = vectors.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    # Materialize the generated ids so that they stay stable if a task is recomputed.
    deduped = deduped.withColumns(
        {"id": monotonically_increasing_id(), "dims": size("vector")}
    )
    deduped = materialize(deduped, "vectors")
    edges = materialize(
        _build_similarity_edges(
            deduped.drop("digest", "first"), threshold, tile_components
        ),
        "links",
    )

    vector_groups = (
        deduped.join(
            edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(
            find_component_roots(edges.select("id", "other")).toDF("id", "root"),
            "id",
            "left",
        )
        .selectExpr(
            "digest",
            "first",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, id) AS root",
        )
    )
    vector_groups = materialize(vector_groups, "classes")
    release(deduped, edges)
    component_ids = vector_groups.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    vector_groups = lookup_join(
        vector_groups, component_ids, "root", spread_by="digest"
    )
    members = materialize(vectors.drop("vector"), "members")
    return lookup_join(
        members, vector_groups, "digest", "left", spread_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id IS NOT NULL AND coalesce(component_id, vec_id) = vec_id AS kept",
    )
