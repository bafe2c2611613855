"""Patched frame-of-reference (PFOR) encoding of token ids (Zukowski et al., 2006).

A *segment* holds blocks of 256 ids. Each block stores offsets from its minimum, bit-packed at the
width needed for a given percentile of them. The high bits of larger values go to an exception list.
A segment has the following little-endian layout:

    uint32      number of ids
    INDEX_DTYPE one entry per block
    bytes       the packed low bits, 32 * width bytes per block, least significant bit first
    uint8       each exception's position in its block
    uint8...    the exceptions' high bits, in as many byte planes as needed, lowest byte first
"""

import math
from collections.abc import Iterator

import numpy as np

from tidegate.llm.arrays import lengths_to_offsets, owners

BLOCK_SIZE = 256
INDEX_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("bits_start", "<u4"),
        ("exceptions_start", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
    ]
)

# 64 values of any width fill a whole number of 64-bit words.
_LANES = 64


def encode(ids: np.ndarray, percentile: float = 90) -> bytes:
    """Encode unsigned 32-bit ``ids`` as a segment."""
    padded = np.append(ids, ids[-1:].repeat(-len(ids) % BLOCK_SIZE))
    blocks = padded.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    percentile_values = sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    index = np.zeros(len(blocks), INDEX_DTYPE)
    index["minimum"] = sorted_blocks[:, 0]
    index["width"] = np.frexp(percentile_values - sorted_blocks[:, 0])[1]
    values = blocks - sorted_blocks[:, :1]
    widths = index["width"].astype(np.int64)
    masks = (2**widths - 1).astype(np.uint32)[:, None]

    exception_blocks, positions = np.divmod(np.flatnonzero(values > masks), BLOCK_SIZE)
    high_bits = (
        values[exception_blocks, positions] >> widths[exception_blocks]
    ).astype("<u4")
    index["exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))
    index["exceptions_start"] = lengths_to_offsets(index["exceptions"])[:-1]

    word_offsets = lengths_to_offsets(widths * (BLOCK_SIZE // _LANES))
    index["bits_start"] = 8 * word_offsets[:-1]
    words = np.zeros(word_offsets[-1], "<u8")
    values &= masks
    for width, block_mask, word_indices in _group_by_bit_width(index):
        words[word_indices] = _pack(values[block_mask].reshape(-1, _LANES), width)

    n_planes = (int(high_bits.max(initial=0)).bit_length() + 7) // 8
    planes = high_bits.view(np.uint8).reshape(-1, 4)[:, :n_planes].T
    parts = (
        np.array([len(ids)], "<u4"),
        index,
        words,
        positions.astype(np.uint8),
        planes,
    )
    return b"".join(part.tobytes() for part in parts)


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, unpacking only the blocks that hold them."""
    n_ids = int.from_bytes(segment[:4], "little")
    stop = n_ids if stop is None else min(stop, n_ids)
    if start >= stop:
        return np.zeros(0, "<u4")
    full_index = np.frombuffer(segment, INDEX_DTYPE, math.ceil(n_ids / BLOCK_SIZE), 4)
    word_count = int(full_index["width"].sum()) * (BLOCK_SIZE // _LANES)
    words = np.frombuffer(segment, "<u8", word_count, 4 + full_index.nbytes)

    index = full_index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE)]
    values = np.zeros((len(index), BLOCK_SIZE), "<u4")
    for width, block_mask, word_indices in _group_by_bit_width(index):
        values[block_mask] = _unpack(words[word_indices], width).reshape(-1, BLOCK_SIZE)

    exception_blocks = owners(index["exceptions"])
    if len(exception_blocks):
        exception_bytes = np.frombuffer(
            segment, np.uint8, offset=4 + full_index.nbytes + words.nbytes
        )
        exceptions_start = int(index["exceptions_start"][0])
        exceptions = exception_bytes.reshape(-1, int(full_index["exceptions"].sum()))
        positions, *planes = exceptions[
            :, exceptions_start : exceptions_start + len(exception_blocks)
        ]
        high_bits = sum(
            plane.astype(np.uint32) << 8 * byte for byte, plane in enumerate(planes)
        )
        values[exception_blocks, positions] |= (
            high_bits << index["width"][exception_blocks]
        )
    values += index["minimum"][:, None]
    return values.ravel()[start % BLOCK_SIZE :][: stop - start]


def _group_by_bit_width(
    index: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each nonzero bit width with its block mask and word indices (``width`` per row)."""
    for width in np.unique(index["width"][index["width"] > 0]).tolist():
        block_mask = index["width"] == width
        word_indices = index["bits_start"][block_mask, None] // 8 + np.arange(
            width * BLOCK_SIZE // _LANES
        )
        yield width, block_mask, word_indices.reshape(-1, width)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((width, len(values)), np.uint64)
    for lane, column in enumerate(values.T.astype(np.uint64, order="C")):
        word_index, shift = divmod(lane * width, 64)
        words[word_index] |= column << shift
        if shift + width > 64:
            words[word_index + 1] |= column >> 64 - shift
    return words.T


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.T)
    values = np.empty((_LANES, len(packed)), np.uint32)
    for lane in range(_LANES):
        word_index, shift = divmod(lane * width, 64)
        column = words[word_index] >> shift
        if shift + width > 64:
            column |= words[word_index + 1] << 64 - shift
        values[lane] = column & 2**width - 1
    return values.T
