from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows
from tillhouse.operators import similarity
from tillhouse.session import create_literal_df, setting


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (source_char != target_char),
                )
            )
    return costs[-1]


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "n", "é", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_partners", [1000, 3], ids=["direct", "refined"])
def test_finds_each_similar_pair_exactly_once(spark, monkeypatch, max_partners):
    monkeypatch.setattr(similarity, "MAX_PARTNERS", max_partners)
    monkeypatch.setattr(similarity, "TILE_RECORDS", max_partners)
    rng = Random(1)
    names = ["a", "an", "anna", "anna lane", "hannah annan"]
    records = [
        (index, rng.choice("xxxy"), add_typos(rng, rng.choice(names)))
        for index in range(350)
    ]
    pairs = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    ]
    matches_df = similarity.find_similar_records(
        create_literal_df(spark, records, "id bigint, block string, text string"), 2
    )
    assert_rows(matches_df, [pair for pair in pairs if pair[3] <= 2])


def test_placeholder_name_pairs_are_spread_across_partitions(spark, no_broadcast):
    records_df = spark.range(2000).selectExpr("id", "'x' AS block", "'unknown' AS text")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_counts = (
            similarity.find_similar_records(records_df, 2)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == 2000 * 1999 // 2 and max(sizes) < sum(sizes) / 3
