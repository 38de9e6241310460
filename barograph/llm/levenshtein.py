"""Fuzzy word matching using a Levenshtein automaton intersected with a lexicon trie."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barograph.llm.batches import sizes_to_offsets

NO_TERM = -1

_DEAD, _START, _UNBUILT = 0, 1, -1


class FuzzyLexicon:
    """Finds the nearest term by Levenshtein distance, subject to a per-term maximum number of edits.

    Each automaton state is the set of trie nodes reachable from the input so far, with the minimum edit count for
    each. States and transitions are built lazily and cached in a transition table, which is used to advance all
    words in a batch together.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        alphabet = sorted(set("".join(terms)))
        # Letter ids start at 1. Letters that appear in no term are equivalent and share id 0.
        self._letter_nos = np.zeros(ord(alphabet[-1]) + 2 if alphabet else 1, np.int32)
        self._letter_nos[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        self._allowed_edits = max_edits
        self._children = [{}]
        self._allowance = [max(max_edits, default=0)]
        self._term_at = {}
        for term_idx, term in enumerate(terms):
            node = 0
            for letter_id in self._letter_nos[list(map(ord, term))].tolist():
                node = self._children[node].setdefault(letter_id, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._allowance.append(0)
                self._allowance[node] = max(self._allowance[node], max_edits[term_idx])
            self._term_at.setdefault(node, term_idx)

        self._states = []
        self._state_nos = {}
        self._verdicts = []
        self._moves = np.full((2, len(alphabet) + 1), _UNBUILT, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for the closure of these (node, edits) pairs under deletion of term letters."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                if edits < self._allowance[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = frozenset(min_edits.items())
        state_id = self._state_nos.setdefault(state, len(self._states))
        if state_id == len(self._states):
            candidates = (
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            )
            self._states.append(state)
            self._verdicts.append(
                min(
                    (c for c in candidates if c[0] <= self._allowed_edits[c[1]]),
                    default=(0, NO_TERM),
                )
            )
        if state_id == len(self._moves):
            self._moves = np.vstack([self._moves, np.full_like(self._moves, _UNBUILT)])
        return state_id

    def _build_move(self, state_id: int, letter_id: int) -> None:
        frontier = []
        for node, edits in self._states[state_id]:
            children = self._children[node]
            if letter_id in children:
                frontier.append((children[letter_id], edits))
            if edits < self._allowance[node]:
                frontier += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
        next_state_id = self._state_of(frontier)
        self._moves[state_id, letter_id] = next_state_id

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's edit distance and nearest term index (or ``NO_TERM``). Ties go to the first term."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
        )[0].as_py()
        letter_ids = self._letter_nos.take(
            np.frombuffer(joined.encode("utf-32-le"), np.int32), mode="clip"
        )
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        cursors = offsets[active]
        while len(active):
            current_states = states[active]
            current_letters = letter_ids[cursors]
            is_unbuilt = self._moves[current_states, current_letters] == _UNBUILT
            for transition in np.unique(
                current_states[is_unbuilt] << 32 | current_letters[is_unbuilt]
            ).tolist():
                self._build_move(*divmod(transition, 1 << 32))
            states[active] = next_states = self._moves[current_states, current_letters]
            is_active = (next_states != _DEAD) & (cursors + 1 < offsets[active + 1])
            active = active[is_active]
            cursors = cursors[is_active] + 1
        return tuple(np.array(self._verdicts)[states].T)
