"""Sampled SentencePiece encoding by forward filtering and backward sampling (Kudo, ACL 2018), and its decoding.

The lattice of a text has an edge for each occurrence of a piece. A segmentation is sampled with probability
proportional to the product of its pieces' probabilities, raised to ``alpha``. Every random number is a hash of the
row's key and a byte offset, so results do not depend on partitioning, batching or retries. Text is never normalised
and out-of-vocabulary characters fall back to bytes, so decoding is lossless.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tillhouse.llm.blocks import lengths_to_offsets, ranges, mix64, iter_utf8_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
ALPHA = 0.2
BLOCK_BYTES = 1 << 17
WORD_BOUNDARY_MARKER = "▁"


class _Trie:
    """Double-array trie of byte strings. The child of ``node`` for ``byte``, if any, is ``base[node] + byte``."""

    def __init__(self, ids: dict[bytes, int], no_piece: int):
        children: dict[bytes, set[int]] = {b"": set(range(256))}
        for piece in ids:
            for length in range(1, len(piece)):
                children.setdefault(piece[:length], set()).add(piece[length])
        size = 512 + sum(
            max(child_bytes) - min(child_bytes) + 1 for child_bytes in children.values()
        )
        self.base, self.parent, self.piece = (
            np.full(size, value, np.int32) for value in (0, -1, no_piece)
        )
        nodes, next_free = {b"": 0}, 256
        for prefix in sorted(children, key=len):
            node, child_bytes = nodes[prefix], children[prefix]
            self.base[node] = base = next_free - min(child_bytes)
            for byte in child_bytes:
                nodes[prefix + bytes([byte])], self.parent[base + byte] = (
                    base + byte,
                    node,
                )
            next_free = base + max(child_bytes) + 1
        self.piece[[nodes[piece] for piece in ids]] = list(ids.values())

    def occurrences(
        self, content: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield end offsets and piece ids of prefix matches of length 1, 2, ... that do not cross a boundary."""
        ends = np.arange(1, len(content) + 1)
        nodes = self.base[0] + content.astype(np.intp)
        next_bytes = np.append(content, np.uint8(0))
        while len(ends):
            yield ends, self.piece.take(nodes)
            next_nodes = np.add(
                self.base.take(nodes), next_bytes.take(ends), dtype=np.intp
            )
            active = np.flatnonzero(
                (self.parent.take(next_nodes) == nodes) > is_boundary.take(ends)
            )
            ends = ends.take(active) + 1
            nodes = next_nodes.take(active)


class Vocabulary:
    """Maps a SentencePiece model's piece ids to byte strings. Control pieces map to the empty string."""

    def __init__(
        self,
        piece_bytes: list[bytes],
        log_probabilities: np.ndarray,
        byte_ids: list[int],
        leading_space: bool,
    ):
        self.log_probabilities = log_probabilities
        self.byte_ids = np.array(byte_ids, np.int32)
        self.prefix = b" " if leading_space else b""
        self.no_piece = len(piece_bytes)
        self._content = np.frombuffer(b"".join(piece_bytes), np.uint8)
        self._bounds = lengths_to_offsets(map(len, piece_bytes))
        fallback_ids = set(byte_ids)
        ids = {
            piece: index
            for index, piece in enumerate(piece_bytes)
            if piece and index not in fallback_ids
        }
        self.trie = _Trie(ids, self.no_piece)
        self._joined = {
            piece[start : start + 2] for piece in ids for start in range(len(piece) - 1)
        }

    @classmethod
    def load(cls, model_file: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback, by default from ``TOKENIZER_DIR``. Only the driver needs the file.

        A unigram model's scores are log-probabilities. A BPE model's scores are just integer ranks, so its pieces
        are assigned Zipfian probabilities based on their position in the vocabulary.
        """
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(model)))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text without loss"
            )
        special_mask = np.any(
            [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], axis=0
        )
        pieces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece in model.id_to_piece(ids)
        ]
        piece_bytes = [
            b"" if is_special else piece
            for is_special, piece in zip(special_mask, pieces)
        ]
        for byte, index in enumerate(byte_ids):
            piece_bytes[index] = bytes([byte])
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(
                weights / weights[~special_mask & ~np.array(model.is_byte(ids))].sum()
            )
        return cls(
            piece_bytes,
            scores,
            byte_ids,
            model.encode("a", out_type=str)[0].startswith(WORD_BOUNDARY_MARKER),
        )

    def split(self, content: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(offset, chunk)`` pairs of about ``BLOCK_BYTES`` each, never splitting a piece or a character."""
        start = 0
        while start < len(content):
            end = start + BLOCK_BYTES
            while end < len(content) and (
                content[end] & 0xC0 == 0x80
                or content[end - 1 : end + 1] in self._joined
            ):
                end += 1
            yield start, content[start:end]
            start = end

    def lattice(
        self, content: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids by length (rows) and end offset (columns), and the offsets that no piece spans."""
        matches_by_length = list(self.trie.occurrences(content, is_boundary))
        lattice = np.full(
            (len(matches_by_length), len(content) + 1),
            self.no_piece,
            np.min_scalar_type(self.no_piece),
        )
        max_lengths = np.ones(len(content) + 1, np.int16)
        for length, (ends, piece_ids) in enumerate(matches_by_length, 1):
            lattice[length - 1][ends] = piece_ids
            max_lengths[ends.compress(piece_ids != self.no_piece)] = length

        char_offsets = np.flatnonzero(
            np.append(content & 0xC0 != 0x80, True) | is_boundary
        )
        char_lengths = np.diff(char_offsets)
        char_piece_ids = lattice.take(
            (char_lengths - 1) * lattice.shape[1] + char_offsets[1:], mode="clip"
        )
        unknown_chars = np.flatnonzero(
            (char_piece_ids == self.no_piece) | (char_lengths > len(matches_by_length))
        )
        offsets = ranges(char_offsets[unknown_chars], char_lengths[unknown_chars])
        lattice[0][offsets + 1] = self.byte_ids[content[offsets]]

        offsets = np.arange(len(content) + 1)
        min_starts = np.minimum.accumulate((offsets - max_lengths)[:0:-1])[::-1]
        return lattice, np.flatnonzero(np.append(min_starts >= offsets[:-1], True))

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode piece ``ids`` to bytes."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.no_piece:
            raise ValueError("A piece id lies outside the vocabulary")
        starts = self._bounds.take(ids)
        decoded = self._content.take(
            ranges(starts, self._bounds[1:].take(ids) - starts)
        )
        return decoded.tobytes().removeprefix(self.prefix)

    def texts(self, id_lists: pa.ListArray) -> Iterator[str | None]:
        for ids in id_lists:
            yield (
                self.spell(ids.values.drop_null().to_numpy()).decode(errors="replace")
                if ids.is_valid
                else None
            )


@dataclass(frozen=True)
class SegmentationSampler:
    """Samples segmentations. An ``alpha`` of zero is uniform, and larger values favour the most likely one."""

    vocabulary: Vocabulary
    alpha: float = ALPHA

    def _sample_block(
        self, chunks: list[bytes], rng_counters: list[int]
    ) -> list[np.ndarray]:
        """Sample piece ids for each chunk. Offsets that no piece spans split the input into independent lattices,
        mostly single words. Step ``n`` is vectorised over the ``n``-th offset of all of them.
        """
        content = np.frombuffer(b"".join(chunks), np.uint8)
        bounds = lengths_to_offsets(map(len, chunks))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[bounds] = True
        lattice, split_points = self.vocabulary.lattice(content, is_boundary)
        # Give missing edges a finite weight so that unreachable offsets need no special case.
        weights = np.append(self.alpha * self.vocabulary.log_probabilities, -1e9)
        forward = np.zeros(len(content) + 1)
        lengths = np.arange(1, len(lattice) + 1)[:, None]

        steps = []
        offsets = split_points[:-1]
        ends = split_points[1:]
        while len(offsets):
            offsets = offsets + 1
            lookback = slice(len(steps) + 1)
            scores = weights.take(
                lattice[lookback].take(offsets, axis=1)
            ) + forward.take(offsets - lengths[lookback])
            max_scores = scores.max(axis=0)
            cumulative = np.exp(np.maximum(scores - max_scores, -80, dtype=np.float32))
            for prev_row, row in zip(cumulative, cumulative[1:]):
                row += prev_row
            steps.append((offsets, cumulative))
            active = np.flatnonzero(offsets < ends)
            offsets = offsets.take(active)
            ends = ends.take(active)
            forward[offsets] = max_scores.take(active) + np.log(
                cumulative[-1].take(active)
            )

        base_counters = np.repeat(
            np.array(rng_counters, np.uint64) - bounds[:-1].astype(np.uint64),
            np.diff(bounds),
        )
        is_end = np.zeros(len(content) + 1, bool)
        sampled_ids = np.zeros(len(content) + 1, np.int32)
        is_end[split_points] = True
        for offsets, cumulative in reversed(steps):
            reached = np.flatnonzero(is_end.take(offsets))
            offsets = offsets.take(reached)
            cumulative = cumulative.take(reached, axis=1)
            random_bits = mix64(
                base_counters.take(offsets - 1) + offsets.astype(np.uint64)
            ) >> np.uint64(40)
            uniform = (random_bits.astype(np.float32) + 1) / (1 << 24)
            length_indexes = (cumulative < uniform * cumulative[-1]).sum(axis=0)
            sampled_ids[offsets] = lattice.take(
                length_indexes * lattice.shape[1] + offsets
            )
            is_end[offsets - length_indexes - 1] = True
        ends = np.flatnonzero(is_end)[1:]
        return np.split(
            sampled_ids.take(ends), ends.searchsorted(bounds[1:-1], "right")
        )

    def sample(self, texts: Iterable[bytes], seeds: np.ndarray) -> list[np.ndarray]:
        """Sample piece ids for each text. The result depends only on the text and its 64-bit seed."""
        ids_by_row = [[np.empty(0, np.int32)] for _ in seeds]
        pending = []
        pending_bytes = 0

        def flush() -> None:
            rows, chunks, rng_counters = zip(*pending)
            for row, ids in zip(rows, self._sample_block(chunks, rng_counters)):
                ids_by_row[row].append(ids)
            pending.clear()

        for row, (text, seed) in enumerate(
            zip(texts, mix64(seeds.astype(np.uint64)).tolist())
        ):
            for offset, chunk in self.vocabulary.split(
                text and self.vocabulary.prefix + text
            ):
                pending.append((row, chunk, (seed + offset) % 2**64))
                if (pending_bytes := pending_bytes + len(chunk)) >= BLOCK_BYTES:
                    flush()
                    pending_bytes = 0
        if pending:
            flush()
        return [
            chunks[-1] if len(chunks) <= 2 else np.concatenate(chunks)
            for chunks in ids_by_row
        ]

    def _sample_column(self, texts: pa.Array, seeds: pa.Array) -> pa.ListArray:
        ids = self.sample(iter_utf8_bytes(texts), seeds.to_numpy())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(map(len, ids)), np.concatenate(ids), mask=texts.is_null()
        )

    def encode(self, text: Column | str, key: Column | str, seed: int = 0) -> Column:
        """Encode the full text as sampled piece ids. Vary ``seed``, for example per epoch, to resample.

        Null input returns null and an empty text returns an empty array. Rows with the same text and key, including
        a null key, get the same ids. Special tokens such as ``<s>`` are treated as ordinary text.
        """

        @arrow_udf("array<int>")
        def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            return self._sample_column(texts, seeds)

        return sample_pieces(text, xxhash64(lit(seed), key))

    def round_trip(
        self, text: Column | str, key: Column | str, seed: int = 0
    ) -> Column:
        """Return a struct of the ``piece_ids`` from ``encode`` and whether decoding them is ``lossless``.

        Selecting both ``encode(...)`` and ``decode(encode(...))`` would make Spark sample every text twice.
        """

        @arrow_udf("piece_ids array<int>, lossless boolean")
        def sample_and_verify(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            ids = self._sample_column(texts, seeds)
            lossless = [
                text.as_py() == decoded
                for text, decoded in zip(texts, self.vocabulary.texts(ids))
            ]
            return pa.StructArray.from_arrays(
                [ids, pa.array(lossless)], ["piece_ids", "lossless"]
            )

        return sample_and_verify(text, xxhash64(lit(seed), key))


def decode(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. Null input returns null, null ids are skipped, and unknown ids raise.

    Invalid UTF-8 sequences, which a model may generate, are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return pa.array(vocabulary.texts(id_lists), pa.string())

    return decode_pieces(piece_ids)
