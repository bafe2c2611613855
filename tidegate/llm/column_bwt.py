"""Column-wise construction of the Burrows-Wheeler transform and LCP array of string collections.

As in Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets" (2012), each iteration inserts one symbol of every string, from right to left. LF-mapping
gives the extended suffix's position from the previous iteration's, and its longest common prefix
(LCP) with the preceding suffix is one plus a range minimum over the previous LCP array.

The strings are aligned so that relevant matches start in the same column. A symbol is therefore
a byte combined with its collection and column. Each iteration's insertions then form a separate
contiguous segment of the transform, which is appended to two sequential files. Earlier segments
are never rewritten, so construction takes linear instead of quadratic time.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

from tidegate.llm.arrays import lengths_to_offsets

# Pads positions outside a string. Padding never extends an LCP, even if a text contains this byte.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class StringLayout:
    """The collection id (in ascending order), start column and length of each string."""

    collections: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def columns(self) -> range:
        """Return the column indices in processing order, from right to left."""
        return range(
            int((self.starts + self.lengths).max()) - 1, int(self.starts.min()) - 1, -1
        )

    def buckets(self) -> np.ndarray:
        """Return the offsets to add to each byte so that symbols sort by collection first."""
        return self.collections.astype(np.int32) << 8


def build(data: np.ndarray, layout: StringLayout, max_lcp: int) -> tuple[bytes, bytes]:
    """Build the compressed BWT and LCP files for the strings in ``data``.

    LCP values are capped at ``max_lcp`` and delta-encoded against the previous iteration. The
    deltas are nearly always 0 or 1.
    """
    num_strings = len(layout.starts)
    buckets = layout.buckets()
    offsets = lengths_to_offsets(layout.lengths)[:-1] - layout.starts
    ends = layout.starts + layout.lengths
    order = np.arange(num_strings)
    lcp = np.zeros(num_strings + 1, np.int32)
    buffers = io.BytesIO(), io.BytesIO()
    with _open_zstd_writer(buffers[0]) as bwt_file, _open_zstd_writer(
        buffers[1]
    ) as lcp_file:
        for column in layout.columns():
            in_bounds = (layout.starts <= column) & (column < ends)
            symbols = np.where(
                in_bounds, data.take(offsets + column, mode="clip"), _PADDING_BYTE
            )
            bwt = symbols[order]
            keys = buckets + bwt
            permutation = np.argsort(keys, kind="stable")
            order, keys = order[permutation], keys[permutation]
            in_bounds = in_bounds[order]

            extends_prefix = (keys[1:] == keys[:-1]) & in_bounds[1:] & in_bounds[:-1]
            range_minima = np.minimum.reduceat(lcp, permutation + 1)[:-1]
            next_lcp = np.minimum(range_minima + 1, max_lcp) * extends_prefix
            bwt_file.write(bwt)
            lcp_file.write((next_lcp - lcp[1:num_strings]).astype("<i2"))
            lcp[1:num_strings] = next_lcp
    return buffers[0].getvalue(), buffers[1].getvalue()


def _open_zstd_writer(file: io.BytesIO):
    return zstandard.ZstdCompressor(1).stream_writer(file, closefd=False)


def scan_columns(
    bwt: bytes, lcp: bytes, layout: StringLayout
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Read both files sequentially, yielding (column, suffix order, LCPs of adjacent suffixes)."""
    num_strings = len(layout.starts)
    buckets = layout.buckets()
    order = np.arange(num_strings)
    lcp_values = np.zeros(num_strings - 1, np.int16)
    bwt_file, lcp_file = (
        io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(payload))
        for payload in (bwt, lcp)
    )
    for column in layout.columns():
        symbols = np.frombuffer(bwt_file.read(num_strings), np.uint8)
        order = order[np.argsort(buckets + symbols, kind="stable")]
        lcp_values = lcp_values + np.frombuffer(
            lcp_file.read(2 * (num_strings - 1)), "<i2"
        )
        yield column, order, lcp_values


def repeats(
    bwt: bytes, lcp: bytes, layout: StringLayout, min_length: int
) -> tuple[np.ndarray, ...]:
    """Find spans covered by substrings of ``min_length`` bytes that repeat within a collection.

    Returns arrays of string indices, start offsets and exclusive end offsets.
    """
    last_start = int((layout.starts + layout.lengths).max()) - min_length
    is_match_start = np.zeros((last_start + 1, len(layout.starts)), bool)
    for column, order, lcp_values in scan_columns(bwt, lcp, layout):
        if column <= last_start:
            pair_indices = np.flatnonzero(lcp_values >= min_length)
            is_match_start[column][order[pair_indices]] = is_match_start[column][
                order[pair_indices + 1]
            ] = True
    string_indices, boundaries = np.nonzero(
        np.diff(is_match_start, axis=0, prepend=False, append=False).T
    )
    boundaries = boundaries - layout.starts[string_indices]
    return string_indices[::2], boundaries[::2], boundaries[1::2] - 1 + min_length
