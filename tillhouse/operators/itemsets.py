"""Frequent itemset mining over distinct (``basket``, ``item``) rows.

Three optimizations limit the skew caused by large baskets without affecting any count. Items below the minimum
support are pruned first. Oversized baskets are excluded from candidate generation and only add to the support of
itemsets found elsewhere. The remaining large baskets are split into tiles that are counted by separate tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, materialize_counted

TILE_ITEMS = 128
# Each oversized basket takes one bit of a 64-bit mask.
MAX_OVERSIZED_BASKETS = 63


def item_counts(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def _find_large_groups(basket_items: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        basket_items.groupBy(group_cols)
        .agg(F.count("*").alias("size"))
        .filter(col("size") > TILE_ITEMS)
    )


def _prune_baskets(basket_items: DataFrame, min_baskets: int) -> tuple[DataFrame, bool]:
    """Drop infrequent items and oversized baskets. Return the remaining rows and whether any large basket is left.

    A frequent itemset must also occur outside any ``min_baskets - 1`` baskets, so up to that many (wholesale orders,
    for example) can be excluded. The ``giants`` bitmask records which of them contain the item.
    """
    frequent_items = item_counts(basket_items).filter(col("baskets") >= min_baskets)
    basket_items = lookup_join(
        basket_items, frequent_items, "item", "left_semi", spread_by="basket"
    )
    max_excluded = min(min_baskets - 1, MAX_OVERSIZED_BASKETS)
    largest = (
        _find_large_groups(basket_items, ["basket"])
        .orderBy(desc("size"), "basket")
        .take(max_excluded + 1)
    )
    oversized_ids = [row.basket for row in largest[:max_excluded]]
    has_large_baskets = len(largest) > max_excluded
    if not oversized_ids:
        return basket_items.withColumn("giants", lit(0).cast("long")), has_large_baskets
    is_oversized = col("basket").isin(oversized_ids)
    bit = coalesce(
        *(
            when(col("basket") == basket, 1 << index)
            for index, basket in enumerate(oversized_ids)
        )
    )
    item_masks = (
        basket_items.filter(is_oversized)
        .groupBy("item")
        .agg(bit_or(bit.cast("long")).alias("giants"))
    )
    pruned = lookup_join(
        basket_items.filter(~is_oversized),
        item_masks,
        "item",
        "left",
        spread_by="basket",
    )
    return pruned.fillna(0, ["giants"]), has_large_baskets


def _cross_join_tiles(basket_items: DataFrame, group_cols: list[str]) -> DataFrame:
    """Split each group into tiles by its ``size`` and cross join them as ``left`` and ``right``, across partitions."""
    tiles = (
        basket_items.withColumn("tiles", ceil(col("size") / TILE_ITEMS).cast("int"))
        .groupBy(*group_cols, "tiles", pmod(F.hash("item"), "tiles").alias("own"))
        .agg(collect_list(struct("item", "giants")).alias("items"))
        .select(
            *group_cols,
            "own",
            explode(sequence(lit(0), col("tiles") - 1)).alias("partner"),
            "items"
        )
    )
    join_keys = [*group_cols, "row", "column"]
    left = tiles.toDF(*join_keys, "left")
    right = tiles.toDF(*group_cols, "column", "row", "right")
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Force a sort-merge join: the optimizer underestimates the exploded tiles and might broadcast them.
    return left.repartition(num_partitions, *join_keys).join(
        right.hint("merge"), join_keys
    )


def _generate_item_pairs(
    basket_items: DataFrame, group_cols: list[str], has_large_baskets: bool
) -> DataFrame:
    """Generate item pairs ``a`` < ``b`` per group, with the ``giants`` bitmask of oversized baskets containing both.

    No intermediate row holds more than about two tiles of items.
    """
    tile_pairs = []
    if has_large_baskets:
        large_groups = materialize(
            _find_large_groups(basket_items, group_cols), "long_baskets"
        )
        tile_pairs.append(
            _cross_join_tiles(
                lookup_join(basket_items, large_groups, group_cols, spread_by="item"),
                group_cols,
            )
        )
        basket_items = lookup_join(
            basket_items, large_groups, group_cols, "left_anti", spread_by="item"
        )
    small_groups = basket_items.groupBy(group_cols).agg(
        collect_list(struct("item", "giants")).alias("left")
    )
    return (
        union_by_name([small_groups.withColumn("right", col("left")), *tile_pairs])
        .select(*group_cols, "right", inline("left").alias("a", "giants_a"))
        .select(*group_cols, "a", "giants_a", inline("right").alias("b", "giants_b"))
        .filter(col("a") < col("b"))
        .select(
            *group_cols,
            "a",
            "b",
            col("giants_a").bitwiseAND(col("giants_b")).alias("giants")
        )
    )


def _filter_by_support(
    candidates: DataFrame, keys: list[str], min_baskets: int
) -> DataFrame:
    support = F.count("*") + bit_count(F.max("giants"))
    return (
        candidates.groupBy(keys)
        .agg(support.alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every pair ``a`` < ``b`` found in at least ``min_baskets`` baskets, with its exact ``baskets`` count."""
    basket_items, has_large_baskets = _prune_baskets(basket_items, min_baskets)
    return _filter_by_support(
        _generate_item_pairs(basket_items, ["basket"], has_large_baskets),
        ["a", "b"],
        min_baskets,
    )


def frequent_sets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every sorted set of two or more ``items`` found in at least ``min_baskets`` baskets, with its support.

    Itemsets grow by one item per pass. After each pass, a (basket, prefix, item) row is kept only if the prefix
    plus that item is frequent. Each pair of items with the same prefix is a candidate for the next pass.
    """
    basket_items, has_large_baskets = _prune_baskets(basket_items, min_baskets)
    basket_items = basket_items.withColumn("prefix", F.slice(array("item"), 1, 0))
    itemsets = []
    while True:
        candidates = _generate_item_pairs(
            basket_items, ["basket", "prefix"], has_large_baskets
        ).select(
            "basket",
            array_append("prefix", col("a")).alias("prefix"),
            col("b").alias("item"),
            "giants",
        )
        frequent, count = materialize_counted(
            _filter_by_support(candidates, ["prefix", "item"], min_baskets), "itemsets"
        )
        itemsets.append(
            frequent.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )
        # Apriori property: an itemset of size n can only be frequent if all n subsets of size n - 1 are.
        next_size = len(itemsets) + 2
        if count < next_size:
            return union_by_name(itemsets)
        frequent_candidates = lookup_join(
            candidates, frequent, ["prefix", "item"], "left_semi", spread_by="basket"
        )
        basket_items = materialize(frequent_candidates, "contents")
