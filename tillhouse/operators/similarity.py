"""Edit-distance similarity joins that avoid an all-pairs comparison.

If a text is split into k + 1 segments, at least one is unchanged after k edits (Li et al., "Pass-Join",
VLDB 2011), so only texts that share a segment are compared. When many texts share one, such as a common first name,
the same filter is applied recursively to their remaining characters until every bucket is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize, materialize_counted

# A bucket is compared directly once its indexed side or its probe side has at most this many texts.
MAX_PARTNERS = 48
# Records with the same text are paired in tiles of about this size, so a placeholder name does not skew the join.
TILE_RECORDS = 64


def _build_initial_entries(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit each text once as an index entry, and as a probe for indexed texts 0 to ``max_edits`` characters shorter."""
    roles = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    role_structs = array(
        *(
            struct(lit(is_probe).alias("is_probe"), lit(length_diff).alias("surplus"))
            for is_probe, length_diff in roles
        )
    )
    entries = texts.select(
        "block", "text", col("text").alias("rest"), inline(role_structs)
    )
    return entries.filter(_indexed_text_length() >= 0).withColumn(
        "bucket", xxhash64("block", _indexed_text_length())
    )


def _indexed_text_length() -> Column:
    return length("rest") - col("surplus")


def _refine_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one sub-bucket per possibly unchanged segment, removing that segment from ``rest``."""
    segment_shifts = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("segment")
    shift = col("shift")
    rest = col("rest")
    start, end = (
        (_indexed_text_length() * (segment + offset) / (max_edits + 1)).cast("int")
        + shift
        for offset in (0, 1)
    )
    # At least one unchanged segment has no more edits on either side than there are segments on that side.
    is_valid_shift = when(
        col("is_probe"), F.abs(col("surplus") - shift) <= max_edits - segment
    ).otherwise(shift == 0)
    return (
        entries.select("*", inline(array(*segment_shifts)))
        .filter(is_valid_shift & (start >= 0) & (end <= length(rest)))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", segment, substr(rest, start + 1, end - start)
                ),
                "rest": concat(left(rest, start), substr(rest, end + 1)),
            }
        )
        .drop("segment", "shift")
    )


def _compare_candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    indexed = entries.filter("NOT is_probe").select(
        "bucket", "block", col("text").alias("text_a")
    )
    probes = entries.filter("is_probe").select(
        "bucket", "block", col("text").alias("text_b"), "surplus"
    )
    return (
        indexed.join(probes.hint("merge"), ["bucket", "block"])
        .filter((col("surplus") > 0) | (col("text_a") < col("text_b")))
        .select(
            "block",
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )


def _salt_buckets(entries: DataFrame) -> DataFrame:
    """Salt each bucket's indexed texts across ``tiles`` sub-buckets, and replicate every probe to all of them."""
    assigned_tile = array(pmod(xxhash64("text"), col("tiles")))
    tile = explode(
        when(col("is_probe"), sequence(lit(0), col("tiles") - 1)).otherwise(
            assigned_tile
        )
    )
    return entries.withColumn("tile", tile).withColumn(
        "bucket", xxhash64("bucket", "tile")
    )


def find_similar_texts(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the unique pairs of texts in the same block with an edit distance of 1 to ``max_edits``.

    ``texts`` must contain distinct (``block``, ``text``) rows.
    """
    entries = _build_initial_entries(texts, max_edits)
    final_entries = []
    indexed_count = count_if(~col("is_probe"))
    probe_count = count_if("is_probe")
    # An oversized bucket is salted instead when its remaining text is too short to split into segments.
    num_tiles = when(
        F.max(_indexed_text_length()) <= max_edits, ceil(indexed_count / MAX_PARTNERS)
    )
    while True:
        entries = _refine_buckets(entries, max_edits)
        bucket_sizes = entries.groupBy("bucket").agg(
            least(indexed_count, probe_count).alias("partners"),
            num_tiles.alias("tiles"),
        )
        oversized_buckets, count = materialize_counted(
            bucket_sizes.filter(col("partners") > MAX_PARTNERS), "crowded"
        )
        if not count:
            return _compare_candidates(
                union_by_name([*final_entries, entries]), max_edits
            )
        flagged = materialize(
            lookup_join(entries, oversized_buckets, "bucket", "left", spread_by="text"),
            "entries",
        )
        final_entries += [
            flagged.filter(isnull("partners")),
            _salt_buckets(flagged.filter(isnotnull("tiles"))),
        ]
        entries = flagged.filter(isnotnull("partners") & isnull("tiles")).drop(
            "partners", "tiles"
        )


def find_similar_records(records: DataFrame, max_edits: int) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` in the same block whose edit ``distance`` is at most ``max_edits``.

    ``records`` holds (``id``, ``block``, ``text``) rows. Texts are deduplicated before they are compared.
    """
    texts = materialize(records.groupBy("block", "text").count(), "texts")
    exact_matches = texts.filter(col("count") > 1).selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    pairs = union_by_name([find_similar_texts(texts, max_edits), exact_matches])
    num_tiles = ceil(coalesce("count", lit(1)) / TILE_RECORDS)
    hot_texts = materialize(texts.filter(col("count") > TILE_RECORDS), "crowds")
    tiled_records = lookup_join(
        records, hot_texts, ["block", "text"], "left", spread_by="id"
    )
    tiled_records = tiled_records.select(
        "block", "text", pmod(xxhash64("id"), num_tiles), "id"
    )
    for side, other_side in ("ab", "ba"):
        join_keys = ["block", f"text_{side}", f"tile_{side}"]
        with_counts = lookup_join(
            pairs,
            hot_texts.toDF(*join_keys[:2], "count"),
            join_keys[:2],
            "left",
            spread_by=f"text_{other_side}",
        )
        pairs = with_counts.withColumn(
            join_keys[2], explode(sequence(lit(0), num_tiles - 1))
        ).drop("count")
        pairs = pairs.join(
            tiled_records.toDF(*join_keys, f"id_{side}").hint("merge"), join_keys
        )
    return pairs.filter((col("distance") > 0) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "block",
        "distance",
    )
