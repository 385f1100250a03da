"""Hot key detection and salting for skewed many-to-one joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frames import estimated_bytes, source_bytes

MAX_HOT_KEYS = 1000
MAX_SKETCH_ITEMS = 1_000_000
MAX_CACHED_PROFILES = 256
# The hot key threshold is relative to partition size. This minimum only prevents salting tiny tables.
MIN_HOT_ROWS = 500


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, and the number of salt values per key."""

    hashes: tuple[int, ...] = ()
    spread: int = 1

    def marks(self, keys: Sequence[str]) -> Column:
        return xxhash64(*keys).isin(*self.hashes)


_profile_cache: dict[tuple, HotKeys] = {}


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows)


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    min_rows: int = MIN_HOT_ROWS,
    partitions: int | None = None,
) -> HotKeys:
    """Find the keys that exceed half an average shuffle partition, in one pass with a fixed-size sketch."""
    partitions = partitions or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hashes = rows.select(xxhash64(*keys).alias("key"))
    max_items_tracked = min(max(4 * MAX_HOT_KEYS, 16 * partitions), MAX_SKETCH_ITEMS)
    sketch = expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {max_items_tracked})")
    total_rows, top_keys = key_hashes.agg(count("*"), sketch).first()
    threshold = max(total_rows / partitions / 2, min_rows)
    hot_counts = {
        entry["item"]: entry["count"]
        for entry in top_keys
        if entry["count"] > threshold
    }
    return (
        HotKeys(tuple(hot_counts), 2 * math.ceil(max(hot_counts.values()) / threshold))
        if hot_counts
        else HotKeys()
    )


def hot_keys_of(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Return the hot keys, skipping the ``find_hot_keys`` scan for small or previously profiled inputs.

    Hot keys only affect partitioning, so a stale cache entry cannot change a result.
    """
    size_bytes = source_bytes(rows)
    if min(size_bytes, estimated_bytes(rows)) <= _broadcast_threshold(rows):
        return HotKeys()
    cache_key = (
        rows.semanticHash(),
        size_bytes,
        tuple(keys),
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions"),
    )
    hot_keys = _profile_cache.get(cache_key) or find_hot_keys(rows, keys)
    if len(_profile_cache) >= MAX_CACHED_PROFILES:
        _profile_cache.clear()
    return _profile_cache.setdefault(cache_key, hot_keys)


def repartition_unless_skewed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` so that a join on ``keys`` and a ``groupBy`` that includes them share one shuffle.

    If any key is hot, the input is returned unchanged and each operation plans its own shuffle.
    """
    return rows if hot_keys_of(rows, keys).hashes else rows.repartition(*keys)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, salting fact rows and replicating lookup rows for hot keys only."""
    if not hot_keys.hashes:
        return facts.join(lookup, list(keys), how)
    is_hot = hot_keys.marks(keys)
    # The salt is deterministic, so a retried task sends each row to the same partition.
    salt = when(is_hot, pmod(F.hash(*spread_by), lit(hot_keys.spread))).otherwise(0)
    lookup_salts = explode(
        sequence(lit(0), when(is_hot, hot_keys.spread - 1).otherwise(0))
    )
    # Equal keys only have the same hash if they have the same data type.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(dict(facts.dtypes)[key]) for key in keys}
    )
    joined = facts.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", lookup_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    profile: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which has one or a few rows per key. ``how`` may be inner or any left join.

    The lookup side is broadcast only if it is within the session's threshold. Otherwise, hot keys are detected and
    their fact rows are salted by the ``spread_by`` columns, which should vary within a key. If ``facts`` is expensive
    to compute, set ``profile`` to a cheaper DataFrame with a similar key distribution, or to precomputed hot keys.
    It only affects salting and cannot change the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be {how!r}")
    keys, spread_by = (
        [cols] if isinstance(cols, str) else list(cols) for cols in (keys, spread_by)
    )
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    profile = facts if profile is None else profile
    hot_keys = profile if isinstance(profile, HotKeys) else hot_keys_of(profile, keys)
    return salted_join(facts, lookup, keys, how, spread_by, hot_keys)
