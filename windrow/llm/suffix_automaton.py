"""A generalized suffix automaton over integer sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognizes every substring of the given sequences, using at most two states per symbol.

    Each state represents the substrings that share the same end positions. These are the suffixes
    of its longest substring, with lengths from `length[link[state]] + 1` to `length[state]`, where
    `link` holds the suffix links.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(symbol, ROOT)
            match_length = match_length + 1 if state != ROOT else 0
            yield state, match_length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last `length` symbols of a substring represented by `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._direct_successor(state, symbol)
        new_state = self._add_state(self.length[state] + 1, {}, ROOT)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._direct_successor(state, symbol)
        return new_state

    def _direct_successor(self, state: int, symbol: int) -> int:
        """Return the state reached on `symbol`, cloned if needed to be exactly one symbol longer."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, length: int, transitions: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.moves.append(transitions)
        self.link.append(link)
        return len(self.moves) - 1
