"""Column-wise suffix array construction for a string collection, using sequential file I/O.

Implements the algorithm of Bauer, Cox and Rosone ("Lightweight BWT construction for very large string collections",
CPM 2011) with the longest common prefix (LCP) computation of Cox et al. ("Lightweight LCP construction", 2016). Each
round prepends one symbol to every string's current suffix, ranks the new suffixes by scanning the partial
Burrows-Wheeler transform (BWT), and merges them into the next file. A symbol is up to eight bytes, which reduces the
work by a factor of up to 64; LCP lengths are still measured in bytes.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.blocks import lengths_to_offsets
from tillhouse.sources.files import resolve_filesystem

CHUNK_RECORDS = 1 << 17
MAX_SYMBOLS = 1 << 24
MAX_STRING_BYTES = (1 << 16) - 1

# A record packs one suffix into 64 bits: the preceding symbol (24), the start index (24), and the LCP in bytes with
# the previous record's suffix (16). A key replaces the last two fields with the record's position.
_SYMBOL_SHIFT = np.uint64(40)
_START_SHIFT = np.uint64(16)
_POSITION_MASK = np.uint64(2**40 - 1)
_COMMON_MASK = np.uint64(MAX_STRING_BYTES)
_SENTINEL_KEY = np.uint64(2**64 - 1)

Scan = Callable[[], Iterator[tuple[int, np.ndarray]]]


class SuffixArray(NamedTuple):
    """Sorted symbol-aligned suffixes. The empty suffixes (one per string) come first; ties sort by string index."""

    strings: np.ndarray
    offsets: np.ndarray
    preceding: np.ndarray
    common: np.ndarray


def _extract_symbols(records_or_keys: np.ndarray) -> np.ndarray:
    return (records_or_keys >> _SYMBOL_SHIFT).view(np.int64)


class _RecordFiles:
    """Storage for the partial BWT in its own temporary directory. Files are written once and read sequentially."""

    def __init__(self, parent_dir: str):
        self._storage, self._folder = resolve_filesystem(
            f"{parent_dir}/transform-{uuid.uuid4().hex}"
        )
        self._storage.create_dir(self._folder)
        self._round = 0

    def __enter__(self) -> "_RecordFiles":
        return self

    def __exit__(self, *_) -> None:
        self._storage.delete_dir(self._folder)

    def scan(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (position of the first record, records) for each chunk of the current file."""
        with self._storage.open_input_stream(
            f"{self._folder}/{self._round}", compression=None
        ) as stream:
            position = 0
            while len(
                records := np.frombuffer(
                    stream.read_buffer(8 * CHUNK_RECORDS), np.uint64
                )
            ):
                yield position, records
                position += len(records)

    def replace(self, chunks: Iterable[np.ndarray]) -> None:
        with self._storage.open_output_stream(
            f"{self._folder}/{self._round + 1}", compression=None
        ) as stream:
            for records in chunks:
                stream.write(records)
        if self._round:
            self._storage.delete_file(f"{self._folder}/{self._round}")
        self._round += 1


def _find_ranks_and_neighbours(
    scan: Scan, queries: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rank (last-to-first mapping), predecessor key and successor key of each query key.

    ``counts`` holds each symbol's frequency in the BWT, which determines the rank except for ties on the symbol.
    A neighbour with a different symbol is returned without its position.
    """
    symbols = _extract_symbols(queries)
    cum_counts = np.cumsum(counts, dtype=np.int32)
    ranks = cum_counts[symbols - 1]
    prev_symbols = cum_counts.searchsorted(ranks)
    next_symbols = cum_counts.searchsorted(cum_counts[symbols], "right")
    prev_keys = prev_symbols.astype(np.uint64) << _SYMBOL_SHIFT
    next_keys = np.where(
        next_symbols < len(counts),
        next_symbols.astype(np.uint64) << _SYMBOL_SHIFT,
        _SENTINEL_KEY,
    )

    tied_idx = np.flatnonzero(counts[symbols] > 1)
    is_tied_symbol = np.zeros(len(counts), bool)
    is_tied_symbol[symbols[tied_idx]] = True
    queries = queries[tied_idx]
    for offset, records in scan():
        match_idx = np.flatnonzero(is_tied_symbol.take(_extract_symbols(records)))
        keys = np.sort(
            records.take(match_idx) & ~_POSITION_MASK
            | (offset + match_idx).view(np.uint64)
        )
        keys = np.concatenate([np.zeros(1, np.uint64), keys, [_SENTINEL_KEY]])
        insert_idx = keys.searchsorted(queries)
        ranks[tied_idx] += insert_idx - keys.searchsorted(queries & ~_POSITION_MASK)
        prev_keys[tied_idx] = np.maximum(prev_keys[tied_idx], keys[insert_idx - 1])
        next_keys[tied_idx] = np.minimum(
            next_keys[tied_idx], keys[insert_idx + (keys[insert_idx] == queries)]
        )
    return ranks, prev_keys, next_keys


def _range_min_lcp(scan: Scan, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum LCP in each half-open range of records, using a sparse table."""
    min_lcp = np.full(len(starts), MAX_STRING_BYTES, np.uint16)
    for offset, records in scan() if len(starts) else ():
        minima = records.astype(np.uint16)
        overlap_idx = np.flatnonzero((starts < offset + len(records)) & (ends > offset))
        low = np.maximum(starts[overlap_idx] - offset, 0)
        high = np.minimum(ends[overlap_idx] - offset, len(records))
        levels = np.frexp(high - low)[1] - 1
        for level in range(levels.max(initial=-1) + 1):
            width = 1 << level
            query_idx = np.flatnonzero(levels == level)
            range_min = np.minimum(
                minima[low[query_idx]], minima[high[query_idx] - width]
            )
            min_lcp[overlap_idx[query_idx]] = np.minimum(
                min_lcp[overlap_idx[query_idx]], range_min
            )
            minima = np.minimum(minima[:-width], minima[width:])
    return min_lcp


def _compute_lcp(
    scan: Scan, lower: np.ndarray, upper: np.ndarray, alphabet: np.ndarray, width: int
) -> np.ndarray:
    """Return the LCP in bytes of each key pair's suffixes, after prepending each suffix's preceding symbol."""
    valid_idx = np.flatnonzero((lower > _POSITION_MASK) & (upper != _SENTINEL_KEY))
    symbol_xor = (
        alphabet[_extract_symbols(lower[valid_idx])]
        ^ alphabet[_extract_symbols(upper[valid_idx])]
    )
    lcp = np.zeros(len(lower), np.uint64)
    lcp[valid_idx] = width - (256 ** np.arange(width, dtype=np.uint64)).searchsorted(
        symbol_xor, "right"
    )
    tied_idx = valid_idx[symbol_xor == 0]
    starts, ends = (
        (keys[tied_idx] & _POSITION_MASK).astype(np.int64) + 1
        for keys in (lower, upper)
    )
    lcp[tied_idx] += _range_min_lcp(scan, starts, ends)
    return lcp


def _merge_records(
    scan: Scan, insert_idx: np.ndarray, new: np.ndarray, next_lcp: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the records with ``new`` inserted before the sorted ``insert_idx``, updating each successor's LCP."""
    is_last = np.diff(insert_idx, append=-1) != 0
    n_inserted = 0
    for offset, records in scan():
        batch = slice(
            n_inserted, n_inserted := insert_idx.searchsorted(offset + len(records))
        )
        new_idx = insert_idx[batch] - offset + np.arange(batch.stop - batch.start)
        merged = np.empty(len(records) + len(new_idx), np.uint64)
        is_old = np.ones(len(records) + len(new_idx), bool)
        is_old[new_idx] = False
        merged[is_old], merged[new_idx] = records, new[batch]
        successor_idx = new_idx[is_last[batch]] + 1
        merged[successor_idx] = (
            merged[successor_idx] & ~_COMMON_MASK | next_lcp[batch][is_last[batch]]
        )
        yield merged
    yield new[n_inserted:]


def build_suffix_array(
    strings: Sequence[bytes], width: int, scratch_dir: str
) -> SuffixArray:
    """Build the suffix array of one or more ``strings`` of ``width``-byte symbols, spilling to ``scratch_dir``.

    In the result, ``offsets`` are in bytes and ``preceding`` is the BWT, with zero before the start of a string.
    """
    lengths = np.fromiter(map(len, strings), np.int64)
    if (
        lengths.max() > MAX_STRING_BYTES
        or lengths.sum() // width + len(strings) >= MAX_SYMBOLS - 1
    ):
        raise ValueError("The collection does not fit the record format")
    alphabet, codes = np.unique(
        np.frombuffer(b"".join(strings), f">u{width}").astype(np.uint64),
        return_inverse=True,
    )
    alphabet = np.insert(alphabet, 0, 0)
    bounds = lengths_to_offsets(lengths // width)
    text = np.insert(codes.astype(np.uint64) + np.uint64(1), bounds, 0)
    separators = bounds + np.arange(len(bounds))

    def pack_records(starts: np.ndarray) -> np.ndarray:
        return (
            text[starts - 1] << _SYMBOL_SHIFT | starts.astype(np.uint64) << _START_SHIFT
        )

    with _RecordFiles(scratch_dir) as files:
        starts, positions = separators[1:], np.arange(len(strings))
        counts = np.zeros(len(alphabet), np.int32)
        files.replace([pack_records(starts)])
        while len(active_idx := np.flatnonzero(text[starts - 1])):
            keys = text[starts[active_idx] - 1] << _SYMBOL_SHIFT | positions[
                active_idx
            ].astype(np.uint64)
            order = keys.argsort()
            keys, starts = keys[order], starts[active_idx[order]] - 1
            np.add.at(counts, _extract_symbols(keys), np.int32(1))
            ranks, prev_keys, next_keys = _find_ranks_and_neighbours(
                files.scan, keys, counts
            )
            positions = ranks + len(strings)
            key_pairs = np.concatenate([prev_keys, keys]), np.concatenate(
                [keys, next_keys]
            )
            prev_lcp, next_lcp = _compute_lcp(
                files.scan, *key_pairs, alphabet, width
            ).reshape(2, -1)
            insert_idx = positions - np.arange(len(keys))
            files.replace(
                _merge_records(
                    files.scan, insert_idx, pack_records(starts) | prev_lcp, next_lcp
                )
            )
        records = np.concatenate([chunk for _, chunk in files.scan()])

    starts = ((records & _POSITION_MASK) >> _START_SHIFT).astype(np.int64)
    string_ids = np.repeat(np.arange(len(strings)), np.diff(separators))[starts - 1]
    offsets = (starts - separators[string_ids] - 1) * width
    return SuffixArray(
        string_ids,
        offsets,
        alphabet[records >> _SYMBOL_SHIFT],
        records.astype(np.uint16),
    )


def find_repeated_windows(
    strings: Sequence[bytes],
    phases: np.ndarray,
    window_size: int,
    width: int,
    scratch_dir: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of ``window_size``-byte windows repeated in the collection.

    A symbol starts at offset ``phases[i]`` of string ``i``, and identical windows must have the same symbol alignment.
    Each window then consists of the trailing bytes of a BWT symbol and a prefix of the suffix that follows it.
    """
    lengths = np.fromiter(map(len, strings), np.int64)
    left_pads = -phases % width
    right_pads = -(left_pads + lengths) % width
    padded = [
        bytes(left) + s + bytes(right)
        for left, s, right in zip(left_pads.tolist(), strings, right_pads.tolist())
    ]
    suffixes = build_suffix_array(padded, width, scratch_dir)

    is_candidate = suffixes.common > window_size - width
    suffixes = SuffixArray(
        *(
            column[is_candidate | np.append(is_candidate[1:], False)]
            for column in suffixes
        )
    )
    bounds = lengths_to_offsets(lengths)
    max_starts = (lengths - window_size)[suffixes.strings]
    is_repeated = np.zeros(bounds[-1] + 1, bool)
    for prefix_len in range(width):
        starts = suffixes.offsets - left_pads[suffixes.strings] - prefix_len
        valid_idx = np.flatnonzero((starts >= 0) & (starts <= max_starts))
        interval_ids = np.cumsum(suffixes.common < window_size - prefix_len)[valid_idx]
        prefixes = suffixes.preceding[valid_idx] & np.uint64(256**prefix_len - 1)
        order = np.lexsort([prefixes, interval_ids])
        match_idx = np.flatnonzero(
            (np.diff(interval_ids[order]) == 0) & (np.diff(prefixes[order]) == 0)
        )
        repeated_idx = valid_idx[order[np.concatenate([match_idx, match_idx + 1])]]
        is_repeated[bounds[suffixes.strings[repeated_idx]] + starts[repeated_idx]] = (
            True
        )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    string_ids = bounds.searchsorted(run_starts, "right") - 1
    return (
        string_ids,
        run_starts - bounds[string_ids],
        run_ends - bounds[string_ids] + window_size - 1,
    )
