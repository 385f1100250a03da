"""Batching of a task's texts into bounded-size blocks, and array helpers for processing them."""

from collections.abc import Iterable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa

# Large enough to amortize NumPy's per-call overhead, and small enough for a block's arrays to fit in the CPU cache.
BLOCK_SIZE = 1 << 16


def strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over the values of a string column, treating null as an empty string."""
    return (text.as_py() or "" for text in texts)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of a string or binary column as bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_text_blocks(
    texts: Iterable[AnyStr], overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[AnyStr]]]:
    """Batch short texts and split long ones, yielding (row indices, offsets within each text, chunks) per block.

    Consecutive chunks share ``overlap`` characters or bytes, so each window of ``overlap + 1`` is in exactly one chunk.
    """
    row_indices, offsets, chunks, size = [], [], [], 0
    for row_idx, text in enumerate(texts):
        for offset in range(0, max(len(text) - overlap, 1), BLOCK_SIZE):
            row_indices.append(row_idx)
            offsets.append(offset)
            chunks.append(text[offset : offset + BLOCK_SIZE + overlap])
            size += len(chunks[-1]) + 1
            if size >= BLOCK_SIZE:
                yield np.array(row_indices), np.array(offsets), chunks
                row_indices, offsets, chunks, size = [], [], [], 0
    if row_indices:
        yield np.array(row_indices), np.array(offsets), chunks


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
