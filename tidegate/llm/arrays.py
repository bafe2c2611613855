"""NumPy helpers for hashing and for ragged arrays (variable-length lists in one flat array)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) * _MIX64_MULTIPLIERS[0]
    mixed ^= mixed >> 32
    mixed *= _MIX64_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def totals(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the integer ``values`` for each of ``num_groups`` groups."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and ``np.unique``-style inverse indices."""
    order = np.argsort(keys)
    is_first = changes(keys[order])
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse_indices


def find(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lookup key's insertion index in ``sorted_keys`` and whether it was found."""
    indices = np.searchsorted(sorted_keys, lookup_keys)
    if not len(sorted_keys):
        return indices, np.zeros(len(lookup_keys), bool)
    return indices, sorted_keys.take(indices, mode="clip") == lookup_keys


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``; oversized elements get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
