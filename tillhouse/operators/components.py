"""Connected components of a graph given as edges between 64-bit node ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, materialize_counted, release

# Approximate number of edges that a task reduces in memory at a time.
EDGES_PER_PORTION = 1_000_000
_EDGE_SCHEMA = "node bigint, other bigint"


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert ``edges`` (a 2 x N array of ids) to one star per component, centred on its minimum node id."""
    nodes, indices = np.unique(edges, return_inverse=True)
    indices = indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while ((roots := parents[indices])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return np.stack([nodes[parents], nodes])[:, nodes[parents] != nodes]


def reduce_to_spanning_edges(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[np.ndarray]:
    """Reduce a task's edge batches (2 x N arrays of ids) in bounded memory, preserving connectivity.

    Like a partial aggregation, this does not affect the result. Edges that fit in one buffer become one star
    per component.
    """
    buffer, edge_count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        edge_count += edges.shape[1]
        if edge_count > EDGES_PER_PORTION:
            buffer = [_build_star_edges(np.hstack(buffer))]
            edge_count = buffer[0].shape[1]
            if edge_count > EDGES_PER_PORTION // 2:
                yield buffer.pop()
                edge_count = 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _reduce_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in reduce_to_spanning_edges(np.stack(batch.columns) for batch in batches):
        yield pa.record_batch(list(edges), names=["node", "other"])


def _select_leaders(directed_edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the node with the minimum rank among itself and its neighbours.

    Ranking by id contracts a star centred on its minimum node in one iteration. From the third iteration on, every
    other one ranks by a new hash instead, so that a chain shrinks by a constant factor regardless of id order.
    """

    def rank(node: Column) -> Column:
        return (
            xxhash64(lit(iteration), node) if iteration and iteration % 2 == 0 else node
        )

    node = col("node")
    candidate = min_by("other", rank(col("other")))
    return directed_edges.groupBy("node").agg(
        when(rank(candidate) < rank(node), candidate).otherwise(node).alias("leader")
    )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that ``node`` < ``other``."""
    endpoints = [
        least("one", "two").alias("node"),
        greatest("one", "two").alias("other"),
    ]
    return (
        links.toDF("one", "two")
        .filter("one <> two")
        .select(*[endpoint.cast("bigint") for endpoint in endpoints])
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader and reduce the remaining edges."""
    joined = lookup_join(edges, leaders, "node", spread_by="other")
    joined = lookup_join(
        joined,
        leaders.toDF("other", "other_leader"),
        "other",
        spread_by="node",
        profile=edges,
    )
    return (
        _canonicalize_edges(joined.select("leader", "other_leader"))
        .distinct()
        .mapInArrow(_reduce_edge_batches, _EDGE_SCHEMA)
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in the two-column edge list ``links`` to the ``root`` node of its component.

    The graph is contracted until at most ``EDGES_PER_PORTION`` edges remain. The number of iterations is logarithmic
    in the size of the largest component (Bögeholz et al., "In-database connected component analysis", ICDE 2020).
    """
    edges, edge_count = materialize_counted(_canonicalize_edges(links), "edges")
    levels = []
    while edge_count > EDGES_PER_PORTION:
        levels.append(
            materialize(
                _select_leaders(
                    edges.union(edges.select("other", "node")), len(levels)
                ),
                "leaders",
            )
        )
        previous_edges, (edges, edge_count) = edges, materialize_counted(
            _contract_edges(edges, levels[-1]), "edges"
        )
        release(previous_edges)

    star_edges = edges.coalesce(1).mapInArrow(_reduce_edge_batches, _EDGE_SCHEMA)
    roots = (
        star_edges.select(explode(array("node", "other")), "node")
        .toDF("node", "root")
        .distinct()
    )
    for level in reversed(levels):
        joined = lookup_join(
            level, roots.toDF("leader", "root"), "leader", "left", spread_by="node"
        )
        roots = joined.select("node", coalesce("root", "leader").alias("root"))
    roots = materialize(roots, "roots")
    release(edges, *levels)
    return roots
