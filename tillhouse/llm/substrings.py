"""Exact substring deduplication: remove every long repeated byte string using suffix arrays built in parallel.

A single suffix array over the corpus would have to be built on one machine, so the corpus is first partitioned into
small collections such that equal windows are always colocated. A window's anchor is its minimizer: the fixed-length
substring with the lowest hash. It depends only on the window's bytes, and consecutive windows usually share it,
forming a segment. Segments are handled as follows:

- A segment whose anchor is unique in the corpus cannot contain a repeat, so its bytes are never shuffled.
- Identical segments are full repeats and are deduplicated to one representative, so duplicates cause no skew.
- Distinct segments with the same anchor go to the same collection, whose suffix array finds the repeated windows.
- A hot anchor, with too many distinct segments for one collection, is repartitioned using a longer anchor.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm import bwt
from tillhouse.llm.blocks import (
    BLOCK_SIZE,
    lengths_to_offsets,
    iter_text_blocks,
    merge_spans,
    iter_utf8_bytes,
)
from tillhouse.operators.frames import union_by_name, ensure_min_parallelism
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import (
    materialize,
    materialize_counted,
    prompt_shuffle_cleanup,
    release,
    scratch_path,
)

MIN_REPEAT_BYTES = 400
SYMBOL_BYTES = 8
# Target collection size. A collection ends at the next anchor boundary, and no single anchor contributes more.
COLLECTION_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 18
_BLOCKS_PER_BATCH = 16
_STRINGS_PER_BATCH = 10_000
# Texts are keyed by id and hash to tolerate null and duplicate ids. A chunk is a contiguous range of a text.
_TEXT_KEYS = ["id", "text_hash"]
_CHUNK_KEYS = [*_TEXT_KEYS, "origin"]
_VARIANT_KEYS = ["anchor", "digest_high", "digest_low"]
_SEGMENT_SCHEMA = (
    "id bigint, text_hash bigint, origin int, start int, end int, phase int, "
    "anchor bigint, digest_high bigint, digest_low bigint"
)
_SPAN_REMOVAL_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_periodic_segments(segments: np.ndarray) -> np.ndarray:
    """In each run of identical segments, merge all later segments into the second one.

    Periodic text produces one identical segment per period. Keeping two copies means the whole run still counts as
    repeated, while the first remains the representative of its content.
    """
    segment_keys = segments[[0, -2, -1]]
    is_repeat = np.concatenate(
        [[False], (segment_keys[:, 1:] == segment_keys[:, :-1]).all(axis=0)]
    )[: segments.shape[1]]
    keep_indexes = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)))
    merged = segments[:, keep_indexes]
    merged[2] = segments[2, np.roll(keep_indexes, -1) - 1]
    return merged


def _iter_segments(
    texts: Iterable[bytes], window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield one array per block with each segment's row, start, end, anchor phase, anchor hash and digest halves."""
    powers, inverse_powers = (
        _powers(base, 2 * BLOCK_SIZE + window_bytes)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    for rows, offsets, chunks in iter_text_blocks(texts, window_bytes - 1):
        block, bounds = b"".join(chunks), lengths_to_offsets(map(len, chunks))
        if len(block) < window_bytes:
            continue
        prefix_sums = np.cumsum(
            np.frombuffer(b"\0" + block, np.uint8) * inverse_powers[: len(block) + 1]
        )
        hashes = (prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]) * powers[
            anchor_bytes + 1 : len(block) + 2
        ]
        # Pack the position into the low bits so that hash ties are broken by the earliest position.
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_min(packed_hashes, window_bytes - anchor_bytes + 1)

        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[
            np.concatenate([bounds, bounds - window_bytes + 1]).clip(0, len(minimizers))
        ] = True
        split_points = np.flatnonzero(is_boundary)
        starts, ends = split_points[:-1], split_points[1:] + window_bytes - 1
        chunk_ids = bounds.searchsorted(starts, "right") - 1
        starts, ends, chunk_ids = (
            values[ends <= bounds[chunk_ids + 1]]
            for values in (starts, ends, chunk_ids)
        )

        anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)
        digests = b"".join(
            [
                hashlib.sha256(block[a:b]).digest()
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
        )
        digests = np.frombuffer(digests, np.int64)
        shift = offsets[chunk_ids] - bounds[chunk_ids]
        variant_keys = (
            hashes[anchor_positions].view(np.int64),
            digests[::4],
            digests[1::4],
        )
        phases = (anchor_positions - starts) % SYMBOL_BYTES
        yield _merge_periodic_segments(
            np.stack(
                [rows[chunk_ids], starts + shift, ends + shift, phases, *variant_keys]
            )
        )


def _split_into_segments(
    chunks: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = _iter_segments(
                iter_utf8_bytes(batch["content"]), window_bytes, anchor_bytes
            )
            while block_group := list(itertools.islice(blocks, _BLOCKS_PER_BATCH)):
                rows, starts, ends, phases, *variant_keys = np.hstack(block_group)
                origins = batch["origin"].to_numpy()[rows]
                positions = [
                    values.astype(np.int32)
                    for values in (starts + origins, ends + origins, phases)
                ]
                columns = [
                    *batch.select(_CHUNK_KEYS).take(rows).columns,
                    *positions,
                    *variant_keys,
                ]
                yield pa.record_batch(
                    columns,
                    names=[*_CHUNK_KEYS, "start", "end", "phase", *_VARIANT_KEYS],
                )

    return chunks.mapInArrow(segment_partition, _SEGMENT_SCHEMA)


def _attach_segment_content(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each segment as its own chunk. A long text is sent to Python once, regardless of its segment count."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parent_rows = (
                list(iter_utf8_bytes(batch["content"])),
                batch["wanted"].value_parent_indices().to_numpy(),
            )
            for offset in range(0, len(parent_rows), _STRINGS_PER_BATCH):
                rows = parent_rows[offset : offset + _STRINGS_PER_BATCH]
                columns = pa.RecordBatch.from_struct_array(
                    batch["wanted"].flatten()
                ).slice(offset, len(rows))
                origins = batch["origin"].to_numpy()[rows]
                starts, ends = (
                    (columns[name].to_numpy() - origins).tolist()
                    for name in ("start", "end")
                )
                contents = pa.array(
                    [texts[row][a:b] for row, a, b in zip(rows.tolist(), starts, ends)],
                    pa.binary(),
                )
                values = [
                    *batch.select(_TEXT_KEYS).take(rows).columns,
                    *columns.drop_columns("end").columns,
                    contents,
                ]
                yield pa.record_batch(
                    values,
                    names=[*_CHUNK_KEYS, "phase", "anchor", "crowded", "content"],
                )

    segment = struct("start", "end", "phase", "anchor", "crowded")
    segments_by_chunk = segments.groupBy(*_CHUNK_KEYS).agg(
        collect_list(segment).alias("wanted")
    )
    return chunks.join(segments_by_chunk.hint("shuffle_hash"), _CHUNK_KEYS).mapInArrow(
        extract_segments,
        "id bigint, text_hash bigint, origin int, phase int, anchor bigint, crowded boolean, content binary",
    )


def _iter_collections(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Split anchor-sorted rows at anchor boundaries into tables of at least ``min_rows``; the last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        anchors = buffer["anchor"].to_numpy()
        while len(anchors) > min_rows and (
            end := anchors.searchsorted(anchors[min_rows - 1], "right")
        ) < len(anchors):
            yield buffer[:end]
            buffer, anchors = buffer[end:], anchors[end:]
    if buffer:
        yield buffer


def _search_collections(
    segments: DataFrame, window_bytes: int, collection_rows: int
) -> DataFrame:
    """Use suffix arrays to find repeated spans among the segments of each anchor."""
    scratch_dir = scratch_path(segments.sparkSession, "transforms")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in _iter_collections(batches, collection_rows):
            contents = collection["content"].to_pylist()
            phases = collection["phase"].to_numpy()
            rows, *span = bwt.find_repeated_windows(
                contents, phases, window_bytes, SYMBOL_BYTES, scratch_dir
            )
            span = [
                (offsets + collection["origin"].to_numpy()[rows]).astype(np.int32)
                for offsets in span
            ]
            columns = [*collection.select(_TEXT_KEYS).take(rows).columns, *span]
            yield from pa.table(
                columns, names=[*_TEXT_KEYS, "start", "end"]
            ).to_batches()

    sorted_segments = segments.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(
        search_partition, "id bigint, text_hash bigint, start int, end int"
    )


def _find_repeats_by_anchor(
    chunks: DataFrame, window_bytes: int, anchor_bytes: int, collection_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """The repeated spans found with anchors of one length, and the segments of crowded anchors, if there are any."""
    segments = materialize(
        _split_into_segments(
            ensure_min_parallelism(chunks), window_bytes, anchor_bytes
        ),
        "segments",
    )
    shared_anchors = materialize(
        segments.groupBy("anchor").count().where("count > 1").select("anchor"),
        "anchors",
    )
    candidates = materialize(
        lookup_join(
            segments,
            shared_anchors,
            "anchor",
            "left_semi",
            spread_by=[*_TEXT_KEYS, "start"],
        ),
        "shared",
    )
    release(segments, shared_anchors)

    representative = F.min(struct(*_CHUNK_KEYS, "start", "end", "phase")).alias(
        "example"
    )
    variants = candidates.groupBy(*_VARIANT_KEYS).agg(
        F.count("*").alias("copies"), representative
    )
    variants = materialize(variants.select("anchor", "copies", "example.*"), "variants")
    # Once the anchor spans the whole window, distinct segments can only share it through a hash collision.
    is_hot = (F.count("*") > collection_rows) & lit(anchor_bytes < window_bytes)
    anchor_stats = variants.groupBy("anchor").agg(
        is_hot.alias("crowded"), F.min("copies").alias("fewest")
    )
    unresolved = lookup_join(
        variants,
        anchor_stats.where("fewest = 1"),
        "anchor",
        spread_by=[*_TEXT_KEYS, "start"],
    )
    with_content, n_hot_segments = materialize_counted(
        _attach_segment_content(unresolved, chunks), "strings", col("crowded")
    )

    duplicate_spans = candidates.join(
        variants.where("copies = 1"), [*_TEXT_KEYS, "start"], "left_anti"
    ).select(*_TEXT_KEYS, "start", "end")
    spans = materialize(
        duplicate_spans.union(
            _search_collections(
                with_content.where("NOT crowded"), window_bytes, collection_rows
            )
        ),
        "repeats",
    )
    hot_segments = (
        materialize(
            with_content.where("crowded").select(*_CHUNK_KEYS, "content"), "crowded"
        )
        if n_hot_segments
        else None
    )
    release(candidates, variants, with_content)
    return spans, hot_segments


def _find_repeated_spans(
    chunks: DataFrame, window_bytes: int, collection_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    if not 2 * SYMBOL_BYTES <= window_bytes <= bwt.MAX_STRING_BYTES // 2:
        raise ValueError(
            f"The least length of a repeat must be from {2 * SYMBOL_BYTES} to {bwt.MAX_STRING_BYTES // 2}"
        )
    spans_per_pass = []
    slack_bytes = 2 * window_bytes // 3
    collection_rows = max(collection_bytes // window_bytes, 1)
    with prompt_shuffle_cleanup(chunks.sparkSession):
        while chunks is not None:
            spans, hot_segments = _find_repeats_by_anchor(
                chunks, window_bytes, window_bytes - slack_bytes, collection_rows
            )
            spans_per_pass.append(spans)
            release(chunks)
            chunks, slack_bytes = hot_segments, (
                slack_bytes // 16 if slack_bytes > 16 else 0
            )
    return union_by_name(spans_per_pass)


def _align_to_char_boundary(text: bytes, offset: int, step: int) -> int:
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += step
    return offset


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_text(content: bytes, text_spans: list[tuple[int, int]]) -> tuple:
        if whole_characters:
            text_spans = [
                (
                    _align_to_char_boundary(content, a, -1),
                    _align_to_char_boundary(content, b, 1),
                )
                for a, b in merge_spans(text_spans)
            ]
        merged_spans = merge_spans(text_spans)
        offsets = [
            0,
            *(offset for span in merged_spans for offset in span),
            len(content),
        ]
        return (
            len(content),
            merged_spans,
            b"".join(content[a:b] for a, b in zip(offsets[::2], offsets[1::2])),
        )

    @arrow_udf(from_arrow_type(_SPAN_REMOVAL_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        flat_spans = list(
            zip(
                *(
                    column.to_numpy().tolist()
                    for column in span_lists.flatten().flatten()
                )
            )
        )
        bounds = lengths_to_offsets(
            span_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        return pa.array(
            [
                remove_from_text(text, flat_spans[a:b])
                for text, a, b in zip(iter_utf8_bytes(texts), bounds, bounds[1:])
            ],
            _SPAN_REMOVAL_TYPE,
        )

    return remove_spans_udf(text, spans)


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    *,
    whole_characters: bool = False,
    collection_bytes: int = COLLECTION_BYTES,
) -> DataFrame:
    """Remove from each ``text`` every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text; a match never crosses a text
    boundary. Each input row yields ``row`` (a struct of its columns), ``n_bytes``, ``spans`` (the maximal removed
    ranges, half-open, in UTF-8 bytes) and ``kept`` (the remaining bytes). With ``whole_characters``, spans are
    extended to character boundaries.

    Null text is treated as empty. Duplicate rows count as repeats, and ``doc_id`` may be null or non-unique.
    """
    key_columns = [
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ]
    chunks = documents.select(
        *key_columns,
        lit(0).alias("origin"),
        col("text").cast("binary").alias("content"),
    )
    spans = _find_repeated_spans(chunks, min_bytes, collection_bytes)
    spans_by_text = spans.groupBy(*_TEXT_KEYS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    with_spans = documents.select(*key_columns, struct("*").alias("row")).join(
        spans_by_text.hint("shuffle_hash"), _TEXT_KEYS, "left"
    )
    removal_result = _remove_spans(col("row.text"), col("spans"), whole_characters)
    return with_spans.select("row", removal_result.alias("cut")).select("row", "cut.*")


def drop_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    length_column: str | None = None,
) -> DataFrame:
    """Remove repeated passages from ``text`` and drop rows that become empty or whitespace-only as a result.

    If given, ``length_column`` is updated with the character count of each shortened text. Rows without repeats,
    including those with null or empty text, are returned unchanged.
    """
    is_unchanged = size("spans") == 0
    remaining_text = col("kept").cast("string")
    updated_row = col("row").withField("text", remaining_text)
    if length_column:
        updated_row = updated_row.withField(
            length_column,
            length(remaining_text).cast(documents.schema[length_column].dataType),
        )
    deduplicated = remove_repeated_substrings(
        documents, min_bytes, whole_characters=True
    )
    # Drop rows with inline(): a filter would be pushed down and evaluate the span removal UDF twice.
    output_rows = when(is_unchanged, array("row")).when(
        remaining_text.rlike(r"\S"), array(updated_row)
    )
    return deduplicated.select(inline(output_rows))
