"""A generalised suffix automaton for matching any substring of a set of token sequences."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Matches windows of named sequences against a token stream, in constant time per token and per match.

    A window is a token n-gram of a sequence, or the entire sequence if it is shorter than the window size.
    """

    moves: list[dict[Hashable, int]]
    links: list[
        int
    ]  # Suffix links: the state of the longest suffix that belongs to a different state.
    lengths: list[int]  # Length of each state's longest substring.
    windows: dict[
        int, dict[int, set]
    ]  # State -> window length -> names of the sequences containing that window.
    holders: list[
        int
    ]  # Nearest state with windows on the suffix link path, or the root if there is none.

    @classmethod
    def of(
        cls, sequences: Sequence[tuple[Hashable, Sequence[Hashable]]], window: int
    ) -> "SuffixAutomaton":
        automaton = cls([{}], [-1], [0], {}, [])
        for _, tokens in sequences:
            state = _ROOT
            for token in tokens:
                state = automaton._extend(state, token)

        windows = defaultdict(dict)
        for name, tokens in sequences:
            size = min(window, len(tokens))
            for state, length in automaton.longest_matches(tokens, size):
                if length == size:
                    windows[state].setdefault(size, set()).add(name)
        output_links = [_ROOT] * len(automaton.moves)
        for state in sorted(
            range(1, len(output_links)), key=automaton.lengths.__getitem__
        ):
            output_links[state] = (
                state if state in windows else output_links[automaton.links[state]]
            )
        return automaton._replace(windows=dict(windows), holders=output_links)

    def _new_state(self, length: int, suffix_link: int, transitions: dict) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._new_state(self.lengths[state] + 1, _ROOT, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def longest_matches(
        self, tokens: Iterable[Hashable], max_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, capped at ``max_length``."""
        transitions, suffix_links, lengths, *_ = self
        state, length = _ROOT, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if state := transitions[state].get(token, _ROOT):
                length += 1
            if length > max_length:
                length = max_length
                if lengths[suffix_links[state]] == max_length:
                    state = suffix_links[state]
            yield state, length

    def occurrences(
        self, tokens: Iterable[Hashable], window: int
    ) -> Iterator[tuple[int, int, set]]:
        """Yield the start, exclusive end and sequence names for every window found in ``tokens``."""
        for end, (state, length) in enumerate(
            self.longest_matches(tokens, window), start=1
        ):
            while state := self.holders[state]:
                yield from (
                    (end - size, end, names)
                    for size, names in self.windows[state].items()
                    if size <= length
                )
                state = self.links[state]
