"""Exact search for short items in texts, allowing one word substitution, insertion or deletion.

A single edit leaves at least one half of an item intact. Each item's prefix and suffix are therefore
indexed as seeds, and every seed hit is extended word by word towards the item's other end.
"""

from collections.abc import Iterator

import numpy as np

from tidegate.llm.arrays import lengths_to_offsets, concat_ranges, split_by_weight
from tidegate.llm.texts import hash_shingles

_FILTER_MASK = 2**22 - 1

# (text words, item words) consumed by a substitution, an insertion and a deletion.
_EDITS = ((1, 1), (1, 0), (0, 1))


class ShortItemIndex:
    """Index of the items in ``item_ids``, keyed by up to ``max_width`` word hashes at each end.

    An item of ``n`` words may match with one edit if ``(n - 1) / n`` is at least ``min_similarity``.
    """

    def __init__(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        item_ids: np.ndarray,
        max_width: int,
        min_similarity: float,
    ):
        self._words = words = words[
            concat_ranges(lengths_to_offsets(counts)[item_ids], counts[item_ids])
        ]
        self._counts = counts = counts[item_ids]
        self._chosen = item_ids
        self._bounds = lengths_to_offsets(counts)
        self._editable = (counts - 1) / counts >= min_similarity
        widths = np.minimum(np.where(self._editable, counts // 2, counts), max_width)
        self._ends = []
        self._may_be_key = np.zeros(_FILTER_MASK + 1, bool)
        for width in np.unique(widths):
            hashes, shingle_counts = hash_shingles(words, counts, width)
            items = np.flatnonzero(widths == width)
            offsets = lengths_to_offsets(shingle_counts)
            keys = hashes[np.concatenate([offsets[items], offsets[items + 1] - 1])]
            order = np.argsort(keys)
            steps = np.repeat([1, -1], len(items))
            self._ends.append(
                (width, keys[order], np.tile(items, 2)[order], steps[order])
            )
            self._may_be_key[keys & _FILTER_MASK] = True

    def matches(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct ``text << 32 | item`` pairs and their scores, ``1 - edits / length``."""
        exact = [np.zeros(0, np.int64)]
        fuzzy = [np.zeros(0, np.int64)]
        for text_idx, items, steps, starts, remaining in self._places(words, counts):
            pairs = text_idx << 32 | self._chosen[items]
            lengths = self._counts[items]
            exact_len = self._reach(
                words, items, steps, starts, remaining, np.zeros_like(items)
            )
            exact.append(np.unique(pairs[exact_len == lengths]))
            for text_skip, item_skip in _EDITS:
                shift = text_skip - item_skip
                match_len = self._reach(
                    words,
                    items,
                    steps,
                    starts + steps * shift,
                    remaining - shift,
                    exact_len + item_skip,
                )
                fuzzy.append(
                    np.unique(pairs[(match_len == lengths) & self._editable[items]])
                )
        pairs = np.unique(np.concatenate(exact + fuzzy))
        lengths = self._counts[np.searchsorted(self._chosen, pairs % 2**32)]
        return pairs, np.where(
            np.isin(pairs, np.concatenate(exact)), 1.0, (lengths - 1) / lengths
        )

    def _places(
        self, words: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield seed hits as (text, item, direction, outermost word offset, remaining words)."""
        bounds = lengths_to_offsets(counts)
        for width, keys, items, steps in self._ends:
            hashes, shingle_counts = hash_shingles(words, counts, width)
            candidates = np.flatnonzero(self._may_be_key[hashes & _FILTER_MASK])
            offsets = lengths_to_offsets(shingle_counts)
            first_hit = np.searchsorted(keys, hashes[candidates])
            n_hits = np.searchsorted(keys, hashes[candidates], "right") - first_hit
            for batch in split_by_weight(n_hits, 2**18):
                pos = np.repeat(candidates[batch], n_hits[batch])
                seed_idx = concat_ranges(first_hit[batch], n_hits[batch])
                text_idx = np.searchsorted(offsets, pos, "right") - 1
                pos = pos - offsets[text_idx]
                text_len = counts[text_idx]
                is_forward = steps[seed_idx] > 0
                pos = np.where(is_forward, pos, np.minimum(pos + width, text_len) - 1)
                remaining = np.where(is_forward, text_len - pos, pos + 1)
                yield text_idx, items[seed_idx], steps[seed_idx], bounds[
                    text_idx
                ] + pos, remaining

    def _reach(
        self,
        words: np.ndarray,
        items: np.ndarray,
        steps: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
        initial_len: np.ndarray,
    ) -> np.ndarray:
        """Extend each match and return its length. The first ``initial_len`` words are not compared."""
        item_starts = np.where(
            steps > 0, self._bounds[items], self._bounds[items + 1] - 1
        )
        match_len = initial_len.copy()
        limits = np.minimum(remaining, self._counts[items])
        active = np.flatnonzero(match_len < limits)
        while len(active):
            offsets = steps[active] * match_len[active]
            active = active[
                words[starts[active] + offsets]
                == self._words[item_starts[active] + offsets]
            ]
            match_len[active] += 1
            active = active[match_len[active] < limits[active]]
        return match_len
