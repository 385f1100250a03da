from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.support import assert_rows
from tillhouse.operators import itemsets
from tillhouse.session import create_literal_df


@pytest.fixture
def baskets(monkeypatch) -> list[list[int]]:
    """Return baskets of varying sizes, with the tile size set to four items so that many are treated as large."""
    monkeypatch.setattr(itemsets, "TILE_ITEMS", 4)
    rng = Random(1)
    return [
        sorted(rng.sample(range(-2, 14), size))
        for size in [15, 13, 8, 7, 6, 5, *[4, 3, 2, 1] * 6]
    ]


def contents(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_literal_df(spark, rows, "basket bigint, item bigint")


def test_frequent_pair_counts_are_exact_with_large_baskets(spark, baskets):
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert_rows(itemsets.frequent_pairs(contents(spark, baskets), 3), expected)


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 16)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_rows(itemsets.frequent_sets(contents(spark, baskets), 4), expected)
