"""Graph traversal over members linked by a shared token, such as a phone number or a device.

The input is a bipartite edge list of ``member`` id and ``token``. Members are linked through the token instead of
pairwise, so the row count stays linear even for a token shared by millions.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
)

from tillhouse.functions.text import blank_to_null
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import hot_keys_of, lookup_join
from tillhouse.scratch import materialize, materialize_counted, release

# Every HOPS_PER_SWEEP hops, remaining components of at most MAX_TASK_MEMBERSHIPS rows are finished by task-local BFS.
HOPS_PER_SWEEP = 6
MAX_TASK_MEMBERSHIPS = 200_000


def build_token_memberships(
    df: DataFrame, member_col: str, columns: Sequence[str]
) -> DataFrame:
    """Build (member, token) rows from the non-blank values of ``columns``. Values only match within a column."""
    tokens = [
        concat(lit(f"{index}:"), blank_to_null(name))
        for index, name in enumerate(columns)
    ]
    return df.select(
        col(member_col).alias("member"), explode(array(*tokens)).alias("token")
    ).dropna()


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return each non-isolated member with its component's ``group_id`` (the minimum member id) and ``group_size``."""
    hubs = memberships.groupBy("token").agg(
        F.min("member").alias("hub"), F.max("member").alias("last")
    )
    star_edges = lookup_join(
        memberships, hubs.where(col("hub") != col("last")), "token", spread_by="member"
    )
    roots = find_component_roots(star_edges.select("member", "hub")).toDF(
        "member", "root"
    )
    components = roots.groupBy("root").agg(
        F.min("member").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(roots, components, "root", spread_by="member").drop("root")


class _AdjacencyList:
    """Adjacency list from node indices to target indices that visits each target at most once."""

    def __init__(self, nodes: np.ndarray, targets: np.ndarray, num_targets: int):
        self._counts = np.bincount(nodes)
        self._ends = np.cumsum(self._counts)
        self._targets = targets[nodes.argsort()]
        self.reached = np.zeros(num_targets, bool)

    def advance(
        self, frontier: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Visit and return the frontier's unvisited targets, each with the minimum source id that reaches it."""
        frontier, first_indices = np.unique(frontier, return_index=True)
        order = sources[first_indices].argsort()
        frontier = frontier[order]
        sources = sources[first_indices][order]
        degrees = self._counts[frontier]
        edge_indices = np.repeat(
            self._ends[frontier] - np.cumsum(degrees), degrees
        ) + np.arange(degrees.sum())
        targets, first_indices = np.unique(
            self._targets[edge_indices], return_index=True
        )
        is_unvisited = ~self.reached[targets]
        self.reached[targets] = True
        return (
            targets[is_unvisited],
            np.repeat(sources, degrees)[first_indices[is_unvisited]],
        )


def _run_local_bfs(part: pd.DataFrame) -> pd.DataFrame:
    """Run an in-memory breadth-first search over a batch of small components, from the rows flagged ``is_start``."""
    (members, member_ids), (tokens, token_ids) = (
        pd.factorize(part[name]) for name in ("member", "token")
    )
    is_start = part["is_start"].to_numpy()
    frontier = members[is_start]
    sources = part["source"].to_numpy()[is_start]
    to_tokens = _AdjacencyList(members, tokens, len(token_ids))
    to_members = _AdjacencyList(tokens, members, len(member_ids))
    to_members.reached[frontier] = True
    levels = []
    while not levels or len(frontier):
        frontier, sources = to_members.advance(*to_tokens.advance(frontier, sources))
        levels.append(
            [
                member_ids.to_numpy()[frontier],
                np.full(len(frontier), len(levels) + 1),
                sources,
            ]
        )
    return pd.DataFrame(np.hstack(levels).T, columns=["member", "hops", "source"])


def _search_small_components(
    memberships: DataFrame, frontier: DataFrame, hops: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members reached by local BFS in small components, and the memberships of the large components."""
    components = lookup_join(
        memberships, find_connected_components(memberships), "member", spread_by="token"
    )
    size_flags = components.groupBy("group_id").agg(
        (count("*") <= MAX_TASK_MEMBERSHIPS).alias("is_small")
    )
    components = materialize(
        lookup_join(components, size_flags, "group_id", spread_by=["member", "token"]),
        "parts",
    )
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_batches = max(num_partitions, components.count() // MAX_TASK_MEMBERSHIPS)
    reached = (
        components.where("is_small")
        .join(frontier, "member", "left")
        .select(
            "group_id",
            "member",
            "token",
            isnotnull("source").alias("is_start"),
            coalesce("source", "member").alias("source"),
        )
        .groupBy(pmod(F.hash("group_id"), lit(num_batches)))
        .applyInPandas(_run_local_bfs, "member bigint, hops int, source bigint")
    )
    return reached.withColumn("hops", col("hops") + hops), components.where(
        "NOT is_small"
    ).select("member", "token")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each member reachable from ``sources`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the minimum source id. The breadth-first search advances one hop per job and drops a token's edges
    once it has been visited. Long chains would need one job per link, so every few hops the small remaining
    components are finished by task-local BFS, while large components continue hop by hop.
    """
    shared_tokens = (
        memberships.groupBy("token")
        .agg((F.min("member") != F.max("member")).alias("shared"))
        .where("shared")
    )
    edges = materialize(
        lookup_join(
            memberships.distinct(),
            shared_tokens,
            "token",
            "left_semi",
            spread_by="member",
        ),
        "links",
    )
    frontier = materialize(
        sources.select(
            "member", lit(0).alias("hops"), col("member").alias("source")
        ).distinct(),
        "reached",
    )
    levels, local_results = [frontier], []
    hot_keys = {key: hot_keys_of(edges, [key]) for key in ("member", "token")}
    materialized_edges = edges
    for hops in itertools.count(1):
        frontier_edges = lookup_join(
            edges, frontier, "member", spread_by="token", profile=hot_keys["member"]
        )
        token_sources = frontier_edges.groupBy("token").agg(
            F.min("source").alias("source")
        )
        labelled_edges = lookup_join(
            edges,
            token_sources,
            "token",
            "left",
            spread_by="member",
            profile=hot_keys["token"],
        )
        previous_edges = materialized_edges
        materialized_edges = materialize(labelled_edges, "links")
        release(previous_edges)
        edges = materialized_edges.where(isnull("source")).drop("source")
        neighbours = (
            materialized_edges.dropna()
            .groupBy("member")
            .agg(lit(hops).alias("hops"), F.min("source").alias("source"))
        )
        # Earlier levels have no unvisited tokens left, so any already visited neighbour is in the last frontier.
        frontier, frontier_size = materialize_counted(
            neighbours.join(frontier, "member", "left_anti"), "reached"
        )
        if not frontier_size:
            return union_by_name(levels + local_results)
        if hops % HOPS_PER_SWEEP == 0:
            levels = [materialize(union_by_name(levels), "reached")]
            reached, edges = _search_small_components(edges, frontier, hops)
            local_results.append(reached)
        levels.append(frontier)
