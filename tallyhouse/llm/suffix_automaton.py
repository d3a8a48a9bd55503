"""A generalised suffix automaton that recognises every substring of a collection of token sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton with at most two states per token. Each state groups substrings with the same end positions.

    These are the suffixes of the state's longest substring, with lengths from `longest[state]` down to,
    but excluding, `longest[link[state]]`, where `link` holds the suffix links.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def walk(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = ROOT
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last `length` tokens of a substring in `state`."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self.moves[last]:
            return self._exact_move(last, token)
        new_state = self._add({}, ROOT, self.longest[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_move(last, token)
        return new_state

    def _exact_move(self, source: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of `source` plus `token`, cloning a state if needed."""
        target = self.moves[source][token]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[source] + 1
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.link[source]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
