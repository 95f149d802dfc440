"""Vectorised fuzzy matching of words to their nearest term, using Levenshtein automata intersected with a trie."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# To bound memory, the automaton is reset and lazily rebuilt once it has cached more than this many transitions.
MOST_TRANSITIONS = 400_000
NO_TERM = -1

_DEAD, _START = 0, 1


class FuzzyTrie:
    """A trie of terms, each with its own maximum edit distance in ``max_edits``.

    A Levenshtein automaton state tracks the matched prefix of a term and the number of edits used.
    In a trie that prefix is a node, so terms with a common prefix share states. The intersection is
    determinised lazily: each DFA state is computed and cached the first time a word reaches it.
    After that, each character costs one lookup regardless of the number of terms.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]) -> None:
        self._children: list[dict[int, int]] = [{}]
        self._allowance = [max(max_edits, default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_index, (term, edit_limit) in enumerate(
            zip(terms, max_edits, strict=True)
        ):
            node = 0
            for code_point in map(ord, term):
                node = self._children[node].setdefault(code_point, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._allowance.append(0)
                self._allowance[node] = max(self._allowance[node], edit_limit)
            self._ends.setdefault(node, (term_index, edit_limit))
        self._forget()

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (or ``NO_TERM``) and edit distance. Ties go to the first term."""
        if len(self._transitions) > MOST_TRANSITIONS:
            self._forget()
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        ends = np.cumsum(lengths)
        positions = ends - lengths
        states = np.full(len(words), _START, np.int64)
        active = np.flatnonzero(lengths)
        while len(active):
            keys, key_indices = np.unique(
                states[active] << 32 | code_points[positions[active]],
                return_inverse=True,
            )
            states[active] = np.fromiter(
                map(self._follow, keys.tolist()), np.int64, len(keys)
            )[key_indices]
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < ends[active])
            ]
        end_states, inverse = np.unique(states, return_inverse=True)
        distances, terms = (
            np.array([self._matches[state] for state in end_states], np.int64)
            .reshape(-1, 2)[inverse]
            .T
        )
        return terms, distances

    def _forget(self) -> None:
        self._numbers: dict[tuple[int, ...], int] = {}
        self._states: list[tuple[int, ...]] = []
        self._matches: list[tuple[int, int]] = []
        self._transitions: dict[int, int] = {}
        self._state_of([])
        self._state_of([(0, 0)])

    def _follow(self, key: int) -> int:
        """Return the next state ID. ``key`` packs a state ID in its high 32 bits and a code point in its low 32."""
        if key not in self._transitions:
            state = self._states[key >> 32]
            code_point = key & 0xFFFFFFFF
            frontier = []
            for node, edits in zip(state[::2], state[1::2]):
                children = self._children[node]
                if edits < self._allowance[node]:
                    # Treat the character as an insertion or a substitution.
                    frontier += [
                        (next_node, edits + 1)
                        for next_node in (node, *children.values())
                    ]
                if code_point in children:
                    frontier.append((children[code_point], edits))
            self._transitions[key] = self._state_of(frontier)
        return self._transitions[key]

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state ID for the epsilon closure (deletions) of the given ``(node, edits)`` pairs."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                if edits < self._allowance[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(value for pair in sorted(min_edits.items()) for value in pair)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = [
                (min_edits[node], *self._ends[node])
                for node in min_edits
                if node in self._ends
            ]
            matches = [
                (edits, term_index)
                for edits, term_index, edit_limit in terminals
                if edits <= edit_limit
            ]
            self._matches.append(min(matches, default=(0, NO_TERM)))
        return self._numbers[state]
