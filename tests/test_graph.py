from collections import defaultdict
from random import Random

import pytest

from tests.support import assert_rows
from tillhouse.operators import components, graph
from tillhouse.session import create_literal_df

SCHEMA = "member bigint, token string"


@pytest.fixture(scope="module")
def memberships() -> list[tuple[int, str]]:
    """Return edges for a long chain in ID order, a high-degree token, random small groups and an isolated member."""
    rng = Random(1)
    chain = [
        (2**62 + link + offset, f"chain{link}")
        for link in range(300)
        for offset in (0, 1)
    ]
    hub_edges = [(-member, "kiosk") for member in range(1, 200)]
    random_edges = [
        (rng.randrange(-5, 300), f"t{rng.randrange(260)}") for _ in range(380)
    ]
    return [*chain, *hub_edges, *random_edges, *random_edges[:50], (5000, "alone")]


def shortest_path_lengths(memberships, source: int) -> dict[int, int]:
    token_members = defaultdict(set)
    member_tokens = defaultdict(set)
    for member, token in memberships:
        token_members[token].add(member)
        member_tokens[member].add(token)
    distances, queue = {source: 0}, [source]
    for member in queue:
        for neighbor in {
            node for token in member_tokens[member] for node in token_members[token]
        } - distances.keys():
            distances[neighbor] = distances[member] + 1
            queue.append(neighbor)
    return distances


@pytest.fixture(params=[10_000, 3], ids=["large portions", "tiny portions"])
def portion_size(request, spark, monkeypatch):
    """With tiny portions a task can simplify next to nothing, as on a graph far larger than any task."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    monkeypatch.setattr(components, "EDGES_PER_PORTION", request.param)
    spark.conf.set(config_key, request.param)
    yield
    spark.conf.unset(config_key)


def test_connected_components_span_chains_of_any_length(
    spark, memberships, portion_size
):
    groups = {
        member: shortest_path_lengths(memberships, member)
        for member in {member for member, _ in memberships}
    }
    assert_rows(
        graph.find_connected_components(create_literal_df(spark, memberships, SCHEMA)),
        [
            (member, min(group), len(group))
            for member, group in groups.items()
            if len(group) > 1
        ],
    )


def assert_nearest_sources(spark, memberships, sources) -> None:
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, hops in shortest_path_lengths(memberships, source).items():
            candidates_by_member[member].append((hops, source))
    sources_df = create_literal_df(
        spark, [(source,) for source in sources], "member bigint"
    )
    assert_rows(
        graph.find_nearest_sources(
            create_literal_df(spark, memberships, SCHEMA), sources_df
        ),
        [
            (member, *min(candidates))
            for member, candidates in candidates_by_member.items()
        ],
    )


def test_nearest_source_breaks_distance_ties_by_lowest_id(spark, memberships):
    assert_nearest_sources(
        spark, memberships, [2**62 + 100, 2**62, 2**62, 17, 130, 9999]
    )


def test_oversized_components_fall_back_to_distributed_bfs(spark, monkeypatch):
    monkeypatch.setattr(graph, "HOPS_PER_SWEEP", 2)
    monkeypatch.setattr(graph, "MAX_TASK_MEMBERSHIPS", 6)
    chain = [(link + offset, f"t{link}") for link in range(9) for offset in (0, 1)]
    assert_nearest_sources(spark, chain, [3])
