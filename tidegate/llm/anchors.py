"""Content-defined chunking of texts into overlapping pieces, so identical windows share a key.

A window's *anchor* is its minimizer: the substring with the smallest hash. It depends only on the
window's content, so identical windows have the same anchor at the same offset. A *piece* is a run
of consecutive windows with the same anchor, keyed by a hash of bytes common to all of them.
"""

from typing import NamedTuple

import numpy as np

from tidegate.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    distinct,
    mix64,
    owners,
    concat_ranges,
)
from tidegate.llm.texts import TextBatch

# Keep pieces under 1024 bytes, where Thue-Morse strings start to collide in polynomial hashes.
MAX_WINDOW = 512


class Pieces(NamedTuple):
    """Byte ranges in a batch. ``shifts`` are their start columns when aligned on the anchors."""

    text_of: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> "Pieces":
        """Select pieces by index array or boolean mask."""
        return Pieces(*(column[selection] for column in self))


class ContentDefinedChunker:
    """Splits text batches into pieces using a sliding window of ``window`` bytes.

    :meth:`cut` and :meth:`refine` return the deduplicated pieces and the spans covered by pieces
    that occur more than once in the batch. This avoids one piece per period in periodic text.
    """

    def __init__(self, window: int):
        self.window = window
        self.anchor = max(1, window // 6)
        self.choices = window - self.anchor + 1
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def _hash_prefixes(self, texts: TextBatch) -> np.ndarray:
        """Compute polynomial prefix hashes, from which any substring hash can be derived."""
        size = len(texts.data)
        if size > len(self._powers):
            inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
            self._powers, self._inverses = (
                np.cumprod(np.full(size + size // 4, base))
                for base in (GOLDEN_GAMMA, inverse)
            )
        prefix_hashes = np.zeros(size + 1, np.uint64)
        np.multiply(texts.data, self._powers[:size], out=prefix_hashes[1:])
        return np.cumsum(prefix_hashes, out=prefix_hashes)

    def _hashes(
        self, prefix_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return mix64(
            (prefix_hashes[ends] - prefix_hashes[starts]) * self._inverses[starts]
        ).view(np.int64)

    def cut(self, texts: TextBatch) -> tuple[Pieces, Pieces]:
        """Split full texts into pieces wherever the anchor changes."""
        text_starts = texts.bounds[:-1]
        window_counts = np.maximum(np.diff(texts.bounds) - self.window, 0)
        if not window_counts.any():
            return 2 * (Pieces(*np.zeros((5, 0), np.int64)),)
        prefix_hashes = self._hash_prefixes(texts)
        anchors = self._anchors(prefix_hashes)
        boundaries = np.sort(
            np.concatenate(
                [
                    np.flatnonzero(changes(anchors)),
                    text_starts,
                    text_starts + window_counts,
                ]
            )
        )
        boundaries = boundaries[changes(boundaries)]
        text_indices = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < (text_starts + window_counts)[text_indices]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] - 1 + self.window
        anchor_starts = anchors[starts].astype(np.int64)
        keys = self._hashes(prefix_hashes, anchor_starts, anchor_starts + self.anchor)
        shifts = self.choices - 1 - (anchor_starts - starts)
        return self._collapse(
            prefix_hashes, Pieces(text_indices[in_bounds], starts, ends, shifts, keys)
        )

    def _anchors(self, prefix_hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's anchor, choosing the leftmost on ties."""
        ranks = prefix_hashes[self.anchor :] - prefix_hashes[: -self.anchor]
        ranks *= self._inverses[: len(ranks)]
        ranks *= GOLDEN_GAMMA
        ranks.view("<u4")[::2] = np.arange(len(ranks), dtype=np.uint32)
        scratch, width = np.empty_like(ranks), 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(
                ranks[:-step], ranks[step:], out=scratch[: len(ranks) - step]
            )
            ranks, scratch, width = minima, ranks, width + step
        return ranks.astype(np.uint32)

    def refine(
        self, texts: TextBatch, shifts: np.ndarray, stride: int
    ) -> tuple[Pieces, Pieces]:
        """Split the pieces in ``texts`` into runs of at most ``stride`` windows with longer keys.

        Every piece is split at the same columns, so identical windows still share a key.
        """
        prefix_hashes = self._hash_prefixes(texts)
        base_offsets = texts.bounds[:-1] - shifts
        stops = shifts + np.diff(texts.bounds) - self.window
        run_counts = (stops - 1) // stride - shifts // stride + 1
        text_indices = owners(run_counts)
        splits = concat_ranges(shifts // stride, run_counts) * stride
        base_offsets = base_offsets[text_indices]
        first_columns = np.maximum(splits, shifts[text_indices])
        last_columns = np.minimum(splits + stride, stops[text_indices]) - 1
        keys = self._hashes(
            prefix_hashes,
            base_offsets + splits + stride - 1,
            base_offsets + splits + self.window,
        )
        pieces = Pieces(
            text_indices,
            base_offsets + first_columns,
            base_offsets + last_columns + self.window,
            first_columns,
            keys + splits,
        )
        return self._collapse(prefix_hashes, pieces)

    def _collapse(
        self, prefix_hashes: np.ndarray, pieces: Pieces
    ) -> tuple[Pieces, Pieces]:
        hashes = (
            self._hashes(prefix_hashes, pieces.starts, pieces.ends)
            + pieces.ends
            - pieces.starts
        )
        unique_indices, inverse_indices = distinct(hashes)
        duplicates = pieces.take(np.bincount(inverse_indices)[inverse_indices] > 1)
        is_span_start = np.append(True, duplicates.starts[1:] > duplicates.ends[:-1])[
            : len(duplicates.starts)
        ]
        duplicate_spans = duplicates.take(is_span_start)._replace(
            ends=duplicates.ends[np.roll(is_span_start, -1)]
        )
        return pieces.take(np.sort(unique_indices)), duplicate_spans
