"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and exact radius search in vantage-point trees.

Fingerprints are deduplicated, then partitioned into shards by the top levels of a tree. They are also replicated as
probes to neighbouring shards within the radius. Each shard indexes its own points and queries both those and probes.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.llm.blocks import lengths_to_offsets, iter_utf8_bytes
from tillhouse.llm.vantage import VantagePointIndex, VantageTree, min_tree_depth
from tillhouse.operators.components import (
    find_component_roots,
    reduce_to_spanning_edges,
)
from tillhouse.operators.frames import ensure_min_parallelism
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, materialize_counted, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHARD_SIZE = 1 << 16
# Sample size per shard for fitting the partitioning tree, and a cap on the total. These only affect shard balance.
SAMPLE_PER_SHARD = 256
MAX_SAMPLE = 1 << 20
# Search cost is nearly quadratic in a tree's size, so inputs much larger than this are split into a forest.
TREE_SIZE = 1 << 20

_SHINGLES_PER_BATCH = 1 << 14
_QUERIES_PER_BATCH = 1 << 17
# Lookup table of the bits of each byte value, least significant first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    normalized = b" ".join(text.lower().split())
    spaces = np.flatnonzero(np.frombuffer(b" %b " % normalized, np.uint8) == ord(" "))
    width = min(shingle_words, len(spaces) - 1)
    starts, ends = spaces[:-width], spaces[width:] - 1
    bit_counts = np.zeros((8, 8))
    for batch_start in range(0, len(starts) if normalized else 0, _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            normalized[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = b"".join(
            map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
        )
        # Counting the values of each of the eight bytes is much cheaper than counting 64 bits.
        values = (
            np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(7, -1, -1) * 256
        )
        bit_counts += (
            np.bincount(values.ravel(), minlength=8 * 256).reshape(8, 256) @ _BITS
        )
    return np.packbits(2 * bit_counts > len(starts), bitorder="little").tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes, duplicates included.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. Null or blank text has a fingerprint of zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _fingerprint(content, shingle_words)
                    for content in iter_utf8_bytes(texts)
                ),
                "<i8",
            )
        )

    return simhash(text)


def _forest_keys(n_points: int, radius: int, tree_size: int) -> tuple[Column, int]:
    """Return an array column of each fingerprint's tree ids, and the width of the bit fields they are derived from.

    Two fingerprints within ``radius`` match on at least one of ``radius + 1`` disjoint fields, so they share a tree.
    Fields narrower than four bits would cost more than they save, so a single tree is used in that case.
    """
    stride = 64 // (radius + 1)
    bits = min(min_tree_depth(n_points, tree_size), stride)
    if bits < 4:
        return array(lit(0).cast("bigint")), 0
    fields = [
        shiftright("fingerprint", field * stride).bitwiseAND(2**bits - 1)
        for field in range(radius + 1)
    ]
    return array(*[value + (field << bits) for field, value in enumerate(fields)]), bits


def _runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    """Yield runs of fingerprints with the same ``(shard, visiting)`` key from batches sorted by that key."""
    for batch in batches:
        shards, is_probe, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        _, run_lengths = np.unique(2 * shards + is_probe, return_counts=True)
        for start, end in itertools.pairwise(lengths_to_offsets(run_lengths)):
            yield (shards[start], is_probe[start]), points[start:end]


def _find_shard_pairs(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    """Yield each shard's matching pairs. Its own points come first and are indexed in memory; probes are streamed."""
    indexed_shard, index = None, None
    for (shard, is_probe), runs in itertools.groupby(
        _runs(batches), lambda run: run[0]
    ):
        if not is_probe:
            shard_points = np.concatenate([points for _, points in runs])
            indexed_shard, index = shard, VantagePointIndex(shard_points)
            yield from (
                pairs[:, pairs[0] < pairs[1]]
                for pairs in index.pairs(shard_points, radius)
            )
        elif shard == indexed_shard:
            pending_probes = np.empty(0, np.int64)
            for _, points in runs:
                pending_probes = np.concatenate([pending_probes, points])
                if len(pending_probes) >= _QUERIES_PER_BATCH:
                    yield from index.pairs(pending_probes, radius)
                    pending_probes = pending_probes[:0]
            yield from index.pairs(pending_probes, radius)


def fingerprint_groups(
    fingerprints_df: DataFrame,
    radius: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return the connected component ``root`` of each distinct ``fingerprint`` with a neighbour within ``radius`` bits.

    Each task reduces its pairs to spanning edges, so a dense cluster of similar fingerprints yields few rows.
    """
    points_df, n_points = materialize_counted(
        fingerprints_df.select("fingerprint").distinct(), "points"
    )
    tree_keys, tree_bits = _forest_keys(n_points, radius, tree_size)
    depth = min_tree_depth(n_points >> tree_bits, shard_size)
    sample_df = points_df.orderBy(xxhash64("fingerprint")).limit(
        min(SAMPLE_PER_SHARD * (2**depth - 1), MAX_SAMPLE)
    )
    partition_tree = VantageTree.fit(
        sample_df.toArrow()["fingerprint"].to_numpy(), depth
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_ids, values = (column.to_numpy() for column in batch.columns)
            primary_leaves = partition_tree.homes(values)
            for leaf, indexes in partition_tree.visits(values, radius):
                # Only replicate points to higher-numbered leaves, so that cross-leaf pairs are not found twice.
                indexes = indexes[primary_leaves[indexes] <= leaf]
                columns = [
                    (tree_ids[indexes] << depth) + leaf,
                    primary_leaves[indexes] != leaf,
                    values[indexes],
                ]
                yield pa.record_batch(
                    columns, names=["shard", "visiting", "fingerprint"]
                )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in reduce_to_spanning_edges(_find_shard_pairs(batches, radius)):
            yield pa.record_batch(list(edges), names=["node", "other"])

    n_shards = 2**depth * ((radius + 1) << tree_bits if tree_bits else 1)
    edges_df = (
        points_df.select(explode(tree_keys), "fingerprint")
        .mapInArrow(assign_shards, "shard bigint, visiting boolean, fingerprint bigint")
        .repartitionById(n_shards, col("shard").cast("int"))
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(find_edges, "node bigint, other bigint")
    )
    roots_df = find_component_roots(edges_df)
    release(points_df)
    return roots_df.toDF("fingerprint", "root")


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have a
    fingerprint of zero and are matched like any other. Duplicate rows are preserved. A row with a null id can connect
    other rows but never supplies the ``component_id``, which is null if all ids in the component are null. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints_df = ensure_min_parallelism(documents).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    roots_df = fingerprint_groups(fingerprints_df, max_distance)
    doc_roots_df = lookup_join(
        fingerprints_df, roots_df, "fingerprint", "left", spread_by="doc_id"
    )
    doc_roots_df = materialize(
        doc_roots_df.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    release(fingerprints_df)
    component_ids_df = doc_roots_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(
        doc_roots_df, component_ids_df, "root", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the lowest ``doc_id``, with nulls ordered last.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_cols = [
        isnull("doc_id").alias("nameless"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ]
    keyed_df = documents.select(struct(*key_cols).alias("doc_id"), "text")
    canonical_keys_df = (
        simhash_components(keyed_df, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id.*")
    )
    # Exact duplicates are pruned before the only shuffle of the texts, and the join reuses that partitioning.
    row_number = F.row_number().over(
        Window.partitionBy(canonical_keys_df.columns).orderBy("id")
    )
    deduplicated_df = (
        documents.select(*key_cols, struct("*").alias("row"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated_df.join(
        canonical_keys_df, canonical_keys_df.columns, "left_semi"
    ).select("row.*")
