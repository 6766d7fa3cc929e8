"""A generalized suffix automaton that recognizes every substring of a set of sequences.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Automaton in which each state represents the substrings with the same set of end positions.

    ``ends[state]`` lists those positions as (sequence index, prefix length). ``whole[state]`` lists
    the sequences that occur in full as a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link: list[int | None] = [None]
        self._longest = [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        full_matches: list[list[int]] = [[] for _ in self._moves]
        for seq_id, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                for suffix in self._suffixes(state):
                    self.ends[suffix].append((seq_id, length))
                if length == len(sequence):
                    full_matches[state].append(seq_id)
        self.whole = [
            [
                seq_id
                for suffix in self._suffixes(state)
                for seq_id in full_matches[suffix]
            ]
            for state in range(len(self._moves))
        ]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _suffixes(self, state: int | None) -> Iterator[int]:
        while state is not None:
            yield state
            state = self._link[state]

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int | None, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        for state in self._suffixes(last_state):
            if token in self._moves[state]:
                self._link[new_state] = self._exact_successor(state, token)
                break
            self._moves[state][token] = new_state
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is this state's followed by ``token``.

        If no such state exists, create it by cloning the transition's target.
        """
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        for suffix in list(self._suffixes(state)):
            if self._moves[suffix].get(token) == target:
                self._moves[suffix][token] = clone
        self._link[target] = clone
        return clone
