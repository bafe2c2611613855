"""Fuzzy-match words against a lexicon by edit distance, with one table lookup per character.

The automaton is the product of a Levenshtein automaton and the lexicon's trie. Each state maps the
trie nodes whose prefix is within the edit budget of the input so far to their minimum edit distance.
States are built lazily, and all words in a batch advance through the transition table together.
"""

from collections.abc import Sequence

import numpy as np

NO_MATCH = -1
_DEAD, _START, _UNKNOWN = 0, 1, -1
_NUM_CODE_POINTS = 0x110000


class LexiconAutomaton:
    """Case-insensitive matcher for the closest of ``terms`` within each term's ``max_edits``.

    An edit inserts, deletes or substitutes one character. Ties resolve to the earliest term.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        # Symbol 0 represents all characters that do not occur in any term.
        self._symbols = np.zeros(_NUM_CODE_POINTS, np.int32)
        alphabet = sorted({char for term in terms for char in term.lower()})
        for symbol, char in enumerate(alphabet, 1):
            case_variants = [
                variant for variant in (char.upper(), char) if variant.lower() == char
            ]
            self._symbols[[ord(variant) for variant in case_variants]] = symbol

        self._children: list[dict[int, int]] = [{}]
        self._budgets = [max(max_edits, default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_id, (term, edits) in enumerate(zip(terms, max_edits)):
            self._insert(term_id, term.lower(), edits)

        self._numbers: dict[frozenset, int] = {}
        self._states: list[dict[int, int]] = []
        self._table = np.zeros((0, len(alphabet) + 1), np.int32)
        self._nearest = np.zeros((0, 2), np.int32)
        self._state_of({})
        self._state_of(self._reach([(0, 0)]))

    def _insert(self, term_id: int, term: str, max_edits: int) -> None:
        node = 0
        for symbol in self._symbols[[ord(char) for char in term]].tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], max_edits)
        self._ends.setdefault(node, (term_id, max_edits))

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the term index (or ``NO_MATCH``) and edit distance for each non-empty word."""
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_idx = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_idx):
            states = self._advance(states, self._symbols.take(code_points[positions]))
            positions = positions + 1
            final_states[word_idx] = states
            active = np.flatnonzero((positions < ends) & (states != _DEAD))
            word_idx = word_idx[active]
            positions = positions[active]
            ends = ends[active]
            states = states[active]
        return self._nearest.take(final_states, axis=0).T

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        num_symbols = self._table.shape[1]
        flat_indices = states.astype(np.int64) * num_symbols + symbols
        next_states = self._table.take(flat_indices)
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for flat_index in set(flat_indices[cache_misses].tolist()):
            state, symbol = divmod(flat_index, num_symbols)
            next_state = self._state_of(self._step(self._states[state], symbol))
            self._table[state, symbol] = next_state
        next_states[cache_misses] = self._table.take(flat_indices[cache_misses])
        return next_states

    def _step(self, state: dict[int, int], symbol: int) -> dict[int, int]:
        transitions = []
        for node, edits in state.items():
            children = self._children[node]
            if symbol in children:
                transitions.append((children[symbol], edits))
            if edits < self._budgets[node]:
                transitions += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        return self._reach(transitions)

    def _reach(self, transitions: list[tuple[int, int]]) -> dict[int, int]:
        """Compute the epsilon closure over deleted term characters, with minimum edits per node."""
        state = {}
        while transitions:
            node, edits = transitions.pop()
            if edits < state.get(node, self._budgets[node] + 1):
                state[node] = edits
                if edits < self._budgets[node]:
                    transitions += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return state

    def _state_of(self, state: dict[int, int]) -> int:
        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                pad_width = ((0, state_id + 64), (0, 0))
                self._table = np.pad(self._table, pad_width, constant_values=_UNKNOWN)
                self._nearest = np.pad(self._nearest, pad_width)
            terminals = [
                (state[node], *self._ends[node])
                for node in state.keys() & self._ends.keys()
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            ]
            self._nearest[state_id] = min(matches, default=(0, NO_MATCH))[::-1]
        return state_id
