"""Text batches stored as a single byte array for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegate.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
    split_by_weight,
)

# Batches of this size keep their derived arrays in the CPU cache.
_PIECE_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges within a batch, and the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TextBatch:
    """UTF-8 texts concatenated in ``data``, each followed by a line feed.

    Text ``i`` and its line feed lie between ``bounds[i]`` and ``bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    @classmethod
    def pieces(cls, column: pa.Array | pa.ChunkedArray) -> Iterator[TextBatch]:
        """Split a binary column with no nulls into small batches of whole texts."""
        lengths = pc.binary_length(column).to_numpy().astype(np.int64) + 1
        for rows in split_by_weight(lengths, _PIECE_BYTES):
            joined = b"\n".join([*column[rows].to_pylist(), b""])
            yield cls(
                np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths[rows])
            )

    @classmethod
    def of_rows(
        cls, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
        """Split the ``text`` column into batches and yield each with its source rows."""
        for batch in batches:
            for texts in cls.pieces(batch["text"]):
                yield batch[: len(texts)], texts
                batch = batch[len(texts) :]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of bytes from ``low`` to ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of bytes that match any of a small set of ASCII characters."""
        return np.logical_or.reduce([self.data == ord(char) for char in characters])

    def letters(self) -> np.ndarray:
        """Return a mask of bytes that are ASCII letters or part of a non-ASCII character."""
        return self.between("a", "z") | self.between("A", "Z") | (self.data >= 0x80)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            self.data + self.between("A", "Z").view(np.uint8) * np.uint8(32),
            self.bounds,
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs((self.data != ord(" ")) & ~self.between("\t", "\r"))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            value = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
            return mix64(mix64(value) + lengths.view(np.uint64) * GOLDEN_GAMMA)

        # Hash each 8-byte block with its distance from the span's end, then sum the block hashes.
        lengths = spans.ends - spans.starts
        hashes = hash_blocks(spans.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_idx] - 1) >> 3
        starts = np.repeat(spans.starts[long_idx], extra_blocks) + 8 * concat_ranges(
            1, extra_blocks
        )
        extra_hashes = hash_blocks(
            starts, np.repeat(spans.ends[long_idx], extra_blocks) - starts
        )
        hashes[long_idx] += np.diff(
            np.cumsum(extra_hashes)[np.cumsum(extra_blocks) - 1], prepend=np.uint64(0)
        )
        return hashes


def hash_shingles(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and the count per text.

    A text shorter than ``width`` yields one shingle of all its words; a text with no words, none.
    """
    padded = np.insert(word_hashes, np.repeat(np.cumsum(counts), width - 1), 0)
    num_windows = len(padded) - width + 1
    hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + num_windows]
    shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return (
        mix64(
            hashes[
                concat_ranges(
                    lengths_to_offsets(counts + width - 1)[:-1], shingle_counts
                )
            ]
        ),
        shingle_counts,
    )


def occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each hash's frequency within its own text, given hashes concatenated in text order."""
    keys = hashes + owners(counts).view(np.uint64) * GOLDEN_GAMMA
    _, inverse, frequencies = np.unique(keys, return_inverse=True, return_counts=True)
    return frequencies[inverse]
