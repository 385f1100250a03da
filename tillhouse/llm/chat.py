r"""Chat formatting with round-trip validation: rendered text must parse back to the original turns.

Template grammar::

    conversation = "<s>" turn*
    turn         = "[SYS]" content "[/SYS]" | "[INST]" content "[/INST]" | "[ANSWER]" content "</s>"
                 | "[ROLE]" content "[TEXT]" content "[/ROLE]"
    content      = anything but a control string, where "\[", "\<" and "\\" stand for their second character

Content is escaped only if it would otherwise fail the round trip, so nearly all turns are rendered verbatim.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

BEGIN = "<s>"
ASSISTANT = "assistant"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (BEGIN, *itertools.chain(*MARKERS.values()), *OTHER_ROLE_MARKERS)
PART_CHARS = 1 << 20

_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
_TOKEN = re.compile(rf"\\[\\\[<]|{_CONTROL}")
_ESCAPED = re.compile(r"\\([\\\[<])")
# Patterns to backslash-escape, from minimal escaping to a fallback that always round-trips.
_ESCAPE_PATTERNS = (re.compile(_CONTROL), re.compile(rf"\\|{_CONTROL}"))
_ROLE_BY_START_MARKER = {markers[0]: role for role, markers in MARKERS.items()}

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_escaped": pa.int64(),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    turn: Turn
    text_span: tuple[int, int]
    end: int


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"\1", content)


def parse_turn(rendered: str, position: int = 0) -> ParsedTurn | None:
    """Parse the turn starting at ``position`` without reading past its end. Return None if it is malformed."""
    control_tokens = (
        token
        for token in _TOKEN.finditer(rendered, position)
        if token[0] in CONTROL_STRINGS
    )
    start_token = next(control_tokens, None)
    if start_token is None or start_token.start() != position:
        return None
    role = _ROLE_BY_START_MARKER.get(start_token[0])
    markers = MARKERS.get(role, OTHER_ROLE_MARKERS)
    tokens = [start_token, *itertools.islice(control_tokens, len(markers) - 1)]
    if tuple(token[0] for token in tokens) != markers:
        return None
    spans = [(left.end(), right.start()) for left, right in itertools.pairwise(tokens)]
    fields = [unescape(rendered[start:end]) for start, end in spans]
    return ParsedTurn(Turn(role or fields[0], fields[-1]), spans[-1], tokens[-1].end())


def parse(rendered: str) -> Iterator[ParsedTurn]:
    """Yield the turns of a rendered conversation. Raise ValueError if the text is malformed."""
    if not rendered.startswith(BEGIN):
        raise ValueError(f"A conversation starts with {BEGIN}")
    position = len(BEGIN)
    while position < len(rendered):
        parsed = parse_turn(rendered, position)
        if parsed is None:
            raise ValueError(f"No well-formed turn at offset {position}")
        yield parsed
        position = parsed.end


def _iter_candidate_renderings(turn: Turn) -> Iterator[str]:
    """Yield the turn rendered verbatim, then with progressively more escaping."""
    start_marker, *end_markers = MARKERS.get(turn.role, OTHER_ROLE_MARKERS)
    fields = turn[-len(end_markers) :]
    for pattern in (None, *_ESCAPE_PATTERNS):
        contents = (
            [pattern.sub(r"\\\g<0>", field) for field in fields] if pattern else fields
        )
        yield start_marker + "".join(
            content + end_marker for content, end_marker in zip(contents, end_markers)
        )


def _render_losslessly(turn: Turn) -> tuple[str, bool]:
    """Return the first rendering that parses back to exactly ``turn``, and whether it required escaping."""
    for attempt, rendered in enumerate(_iter_candidate_renderings(turn)):
        parsed = parse_turn(rendered)
        if parsed and parsed.turn == turn and parsed.end == len(rendered):
            return rendered, attempt > 0
    raise ValueError("The template cannot express a turn")


def render(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]], int]:
    """Render ``turns`` and return the text, the parsed spans of assistant content, and the number of escaped turns."""
    rendered_turns = [_render_losslessly(turn) for turn in turns]
    text = BEGIN + "".join(rendered for rendered, _ in rendered_turns)
    parsed_turns = list(parse(text))
    if [parsed.turn for parsed in parsed_turns] != list(turns):
        raise ValueError("A rendered conversation does not parse back to its turns")
    loss_spans = [
        parsed.text_span for parsed in parsed_turns if parsed.turn.role == ASSISTANT
    ]
    return text, loss_spans, sum(is_escaped for _, is_escaped in rendered_turns)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _chunk_by_chars(rows: Iterable[tuple], target_chars: int) -> Iterator[list[tuple]]:
    """Chunk consecutive rows, flushing once a chunk reaches ``target_chars``. Each field adds one extra character."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row) + sum(len(field) for field in row if isinstance(field, str))
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), schema)
        for chunk in _chunk_by_chars(rows, PART_CHARS)
    )


def format_conversations(
    turns: DataFrame, section_turns: int | None = 1024, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences with a loss mask.

    The output columns are ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans`` (half-open code point ranges
    of assistant content in ``text``) and ``n_escaped`` (number of escaped turns). A typical conversation produces
    one row. To bound memory usage, large ones are partitioned into sections of ``section_turns`` turn numbers (None
    for a single section), and a new part starts at the first turn after ``part_chars`` characters.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """

    def render_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in itertools.groupby(_iter_rows(batches), itemgetter(0, 1)):
            for part_idx, chunk in enumerate(
                _chunk_by_chars((Turn(*row[2:]) for row in rows), part_chars)
            ):
                yield *key, part_idx, *render(chunk)

    section = expr(f"turn div {section_turns:d}") if section_turns else lit(0)
    sorted_df = (
        turns.select(
            col("conv_id").cast("bigint"),
            section.alias("section"),
            "turn",
            "role",
            "text",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", *map(asc_nulls_last, ["turn", "role", "text"])
        )
        .select(
            "conv_id",
            "section",
            *[coalesce(name, lit("")).alias(name) for name in Turn._fields],
        )
    )
    return sorted_df.mapInArrow(
        lambda batches: _batches(render_parts(batches), _PARTS_SCHEMA),
        from_arrow_schema(_PARTS_SCHEMA),
    )


def _summarize_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, parts in itertools.groupby(_iter_rows(batches), itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_escaped = 0
        for _, text, loss_spans, part_n_escaped in parts:
            for parsed in parse(text):
                turns_hash.update(f"{parsed.turn.role}\n{parsed.turn.text}\n".encode())
                n_turns += 1
            for span in loss_spans:
                loss_text = unescape(text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(text)
            n_escaped += part_n_escaped
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_escaped


def audit_formatting(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Format conversations and return one summary row each, computed only from the output a trainer would see.

    ``turns_sha256`` hashes the newline-terminated role and text of each parsed turn; ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. SHA-256 is sequential, so each conversation is a single section,
    streamed through one task part by part. Nulls, ties and duplicates are handled as in ``format_conversations``.
    """
    parts_df = format_conversations(turns, None, part_chars).select(
        "conv_id", "text", "loss_spans", "n_escaped"
    )
    return parts_df.mapInArrow(
        lambda batches: _batches(_summarize_conversations(batches), _SUMMARY_SCHEMA),
        from_arrow_schema(_SUMMARY_SCHEMA),
    )
