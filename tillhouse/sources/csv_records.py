"""Splittable reader for staged CSV files that maps columns by position and adds file lineage.

In multiline mode, Spark's CSV source reads each file in a single task. It also normalizes line endings
inside quotes, skips file names starting with ``_`` and provides no row numbers. Tasks here therefore only
detect record boundaries and leave field parsing to ``from_csv``.

Large files are read in two passes (Ge et al., "Speculative Distributed CSV Data Parsing", SIGMOD 2019). The
first scans each block for both initial states, inside and outside quotes. A window over the scan results
resolves the actual state, and the second pass reads record-aligned byte ranges with known starting row numbers.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    inline,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.text import quoted
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize
from tillhouse.sources.files import resolve_filesystem
from tillhouse.sources.stage import Workload, with_content_key
from tillhouse.sources.storage import qualify_path

BLOCK_BYTES = 16 << 20
# A quoted field still open after this many bytes is treated as unterminated.
MAX_RECORD_BYTES = 1 << 30
RECORDS_PER_ROW = 4096
LINE_SEARCH_BYTES = 64 << 10
# Emit lines in batches of roughly this size so that a task never buffers a whole block.
LINE_BATCH_BYTES = 512 << 10
QUOTE, LF, CR = b'"\n\r'

_BLOCK_SCAN_TYPE = pa.struct(
    {"ends_quoted": pa.int32(), "records": pa.int64(), "first_record": pa.int64()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_ts": pa.timestamp("us"),
        "block": pa.int64(),
        "outside": _BLOCK_SCAN_TYPE,
        "inside": _BLOCK_SCAN_TYPE,
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_ts": pa.timestamp("us"),
        "records_before": pa.int64(),
        "records": pa.list_(pa.binary()),
    }
)


class RecordBoundaries(NamedTuple):
    """Record offsets and quote state. ``runaway`` flags a multiline quoted field whose closing quote is mid-field."""

    starts: np.ndarray
    ends: np.ndarray
    ends_quoted: bool
    runaway: bool


def find_records(
    data: bytes, separator: str, in_quotes: bool = False
) -> RecordBoundaries:
    """Return the start and end offsets of non-empty records that begin in ``data``, along with the quote state.

    ``data`` must begin at a line boundary; ``in_quotes`` indicates whether that boundary is inside a quoted field.
    """
    chars = np.frombuffer(data, np.uint8)
    quotes = np.flatnonzero(chars == QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) != 1)
    run_lengths = np.diff(run_starts, append=len(quotes))
    odd_runs, odd_lengths = (
        values[run_lengths % 2 == 1] for values in (quotes[run_starts], run_lengths)
    )
    # An odd-length run of quotes after a separator toggles the quote state. Anywhere else it resets the state to
    # unquoted: it either closes a field or is a literal quote (e.g. an inch mark) that must not consume later lines.
    toggles = (odd_runs == 0) | np.isin(chars[odd_runs - 1], (ord(separator), LF))
    n_toggles = np.cumsum(toggles) + in_quotes
    is_quoted = np.concatenate(
        (
            [in_quotes],
            (n_toggles - np.maximum.accumulate(np.where(toggles, 0, n_toggles))) % 2,
        )
    )
    line_ends = np.flatnonzero(chars == LF)
    next_runs = np.searchsorted(odd_runs, line_ends)
    breaks = line_ends[is_quoted[next_runs] == 0]
    closing_runs = next_runs[is_quoted[next_runs] == 1]
    after_closing = np.append(odd_runs + odd_lengths, len(chars))[closing_runs]
    is_malformed = not np.isin(
        chars[after_closing[after_closing < len(chars)]], (ord(separator), CR, LF)
    ).all()
    starts = np.concatenate(([0], breaks + 1))
    ends = np.concatenate((breaks, [len(chars)]))
    ends[:-1] -= (breaks > 0) & (chars[breaks - 1] == CR)
    record_mask = ends > starts
    record_mask[0] &= not in_quotes
    return RecordBoundaries(
        starts[record_mask], ends[record_mask], bool(is_quoted[-1]), is_malformed
    )


def _find_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the first line start at or after ``offset``, skipping any byte order mark."""
    if offset == 0:
        return len(BOM_UTF8) if file.read_at(len(BOM_UTF8), 0) == BOM_UTF8 else 0
    for position in range(offset - 1, size, LINE_SEARCH_BYTES):
        newline_index = file.read_at(LINE_SEARCH_BYTES, position).find(LF)
        if newline_index >= 0:
            return min(position + newline_index + 1, size)
    return size


def _summarize_block(
    file: pa.NativeFile, offset: int, length: int, size: int, separator: str
) -> dict:
    start = _find_line_start(file, offset, size)
    stop = _find_line_start(file, offset + length, size)
    data = file.read_at(stop - start, start)
    summary = {}
    for initial_state, in_quotes in (("outside", False), ("inside", True)):
        starts, _, ends_quoted, _ = find_records(data, separator, in_quotes)
        first_offset = start + int(starts[0]) if len(starts) else stop
        summary[initial_state] = {
            "ends_quoted": int(ends_quoted),
            "records": len(starts),
            "first_record": first_offset,
        }
    return summary


def _split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    offsets = sequence(
        lit(0).cast("long"), col("size_bytes") - 1, lit(block_bytes).cast("long")
    )
    return files.where("size_bytes > 0").withColumn("block", explode(offsets))


def _split_large_files(
    files: DataFrame, stage: str, separator: str, block_bytes: int, num_tasks: int
) -> DataFrame:
    """Split files into record-aligned byte ranges, each with the count of preceding records."""

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(stage)
        for batch in batches:
            for block in batch.to_pylist():
                with filesystem.open_input_file(f"{root}/{block['file_name']}") as file:
                    summary = _summarize_block(
                        file,
                        block["block"],
                        block_bytes,
                        block["size_bytes"],
                        separator,
                    )
                yield pa.RecordBatch.from_pylist([block | summary], _BLOCK_SCHEMA)

    schema = from_arrow_schema(_BLOCK_SCHEMA, prefer_timestamp_ntz=True)
    blocks = (
        _split_into_blocks(files, block_bytes)
        .repartition(num_tasks)
        .mapInArrow(summarize_blocks, schema)
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("outside.ends_quoted")
    from_inside = col("inside.ends_quoted")
    # A block preserves the quote state, flips it, or resets it to a fixed value regardless of the initial state.
    flips = (from_outside > from_inside).cast("int")
    reset_state = when(from_outside == from_inside, from_outside + col("flips_before"))
    starts_quoted = (
        col("flips_before") + coalesce(last(reset_state, True).over(preceding), lit(0))
    ) % 2 == 1
    return (
        blocks.withColumn("flips_before", F.sum(flips).over(file_window) - flips)
        .withColumn(
            "actual", when(starts_quoted, col("inside")).otherwise(col("outside"))
        )
        .where(col("actual.records") > 0)
        .select(
            "file_name",
            "modified_ts",
            col("actual.first_record").alias("start"),
            coalesce(lead("actual.first_record").over(file_window), "size_bytes").alias(
                "stop"
            ),
            coalesce(F.sum("actual.records").over(preceding), lit(0)).alias(
                "records_before"
            ),
        )
    )


def _plan_byte_ranges(
    listing: DataFrame, stage: str, separator: str, block_bytes: int
) -> DataFrame:
    """Return the byte ranges to read, repartitioned to suit the workload. Each small file is a single range."""
    files = listing.select("file_name", "size_bytes", "modified_ts")
    workload = Workload.of(files)
    is_large = col("size_bytes") > block_bytes
    whole_file = [
        "file_name",
        "modified_ts",
        lit(0).cast("long").alias("start"),
        col("size_bytes").alias("stop"),
        lit(0).cast("long").alias("records_before"),
    ]
    if workload.largest_file <= block_bytes:
        return files.select(whole_file).repartition(workload.tasks)
    num_tasks = max(workload.tasks, files.sparkSession.sparkContext.defaultParallelism)
    splits = _split_large_files(
        files.where(is_large), stage, separator, block_bytes, num_tasks
    )
    return (
        files.where(~is_large)
        .select(whole_file)
        .unionByName(materialize(splits, "ranges"))
        .repartition(num_tasks)
    )


def _iter_record_batches(
    file: pa.NativeFile, split: dict, separator: str
) -> Iterator[pa.RecordBatch]:
    """Yield the records in a byte range, up to ``RECORDS_PER_ROW`` per row to avoid repeating lineage columns."""
    lineage = [[split["file_name"]], [split["modified_ts"]]]
    length = split["stop"] - split["start"]
    data = file.read_at(length, split["start"]) if length <= MAX_RECORD_BYTES else b'"'
    if split["start"] == 0:
        data = data.removeprefix(BOM_UTF8)
    boundaries = find_records(data, separator)
    if boundaries.ends_quoted or boundaries.runaway:
        yield pa.record_batch([*lineage, [None], [[None]]], _RECORDS_SCHEMA)
        return
    for chunk_start in range(0, len(boundaries.starts), RECORDS_PER_ROW):
        chunk = slice(chunk_start, chunk_start + RECORDS_PER_ROW)
        offsets = (
            np.column_stack((boundaries.starts[chunk], boundaries.ends[chunk]))
            .ravel()
            .astype(np.int32)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)[::2]
        records = pa.ListArray.from_arrays([0, len(records)], records)
        yield pa.record_batch(
            [*lineage, [split["records_before"] + chunk_start], records],
            _RECORDS_SCHEMA,
        )


def read_csv_records(
    listing: DataFrame,
    stage: str,
    fields: Sequence[str],
    *,
    separator: str = ",",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the listed UTF-8 CSV files as string ``fields`` plus three lineage columns, skipping each header.

    Missing and empty fields are null, extra fields are ignored, and empty lines are skipped. A byte range with
    an unterminated quote yields a single row whose fields and ``file_row_number`` are null.
    """
    stage = qualify_path(listing.sparkSession, stage)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(stage)
        for batch in batches:
            for split in batch.to_pylist():
                with filesystem.open_input_file(f"{root}/{split['file_name']}") as file:
                    yield from _iter_record_batches(file, split, separator)

    string_schema = ", ".join(f"{quoted(field)} string" for field in fields)
    csv_options = {"sep": separator, "escape": '"', "charToEscapeQuoteEscaping": '"'}
    return (
        _plan_byte_ranges(listing, stage, separator, block_bytes)
        .mapInArrow(
            read_splits, from_arrow_schema(_RECORDS_SCHEMA, prefer_timestamp_ntz=True)
        )
        .select("*", posexplode("records").alias("position", "record"))
        .withColumn("file_row_number", col("records_before") + col("position"))
        .where("file_row_number IS DISTINCT FROM 0")
        .select(
            # Use a generator to parse each record once; predicate pushdown would copy a projection into every filter.
            inline(
                array(
                    from_csv(col("record").cast("string"), string_schema, csv_options)
                )
            ),
            "file_row_number",
            "file_name",
            col("modified_ts").alias("stg_modified_ts"),
        )
    )


def scan_csv_files(
    listing: DataFrame, stage: str, fields: Sequence[str], **options
) -> DataFrame:
    """Run ``read_csv_records`` and add ``file_content_key``, the MD5 checksum of each file regardless of size."""
    checksums = materialize(
        with_content_key(listing, stage).select("file_name", "file_content_key"),
        "content_keys",
    )
    records = read_csv_records(listing, stage, fields, **options)
    joined = lookup_join(records, checksums, "file_name", spread_by="file_row_number")
    return joined.select(
        *map(quoted, fields),
        "file_row_number",
        "file_content_key",
        "file_name",
        "stg_modified_ts",
    )


def iter_line_batches(
    file: pa.NativeFile, offset: int, length: int, size: int
) -> Iterator[list[bytes]]:
    """Yield batches of the non-blank lines that start within the given block."""
    start, stop = _find_line_start(file, offset, size), _find_line_start(
        file, offset + length, size
    )
    while start < stop:
        end = _find_line_start(file, start + LINE_BATCH_BYTES, stop)
        yield [
            line
            for line in file.read_at(end - start, start).split(b"\n")
            if line.strip()
        ]
        start = end


def read_lines(
    listing: DataFrame, stage: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read non-blank lines as ``file_name`` and ``line``, including from files that Spark treats as hidden."""
    stage = qualify_path(listing.sparkSession, stage)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(stage)
        for name, size, offset in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with filesystem.open_input_file(f"{root}/{name}") as file:
                for lines in iter_line_batches(file, offset, block_bytes, size):
                    columns = [
                        pa.repeat(name, len(lines)),
                        pa.array(lines, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["file_name", "line"])

    blocks = _split_into_blocks(
        listing.select("file_name", "size_bytes"), block_bytes
    ).repartition(Workload.of(listing).tasks)
    return blocks.mapInArrow(read_blocks, "file_name string, line binary").withColumn(
        "line", col("line").cast("string")
    )
