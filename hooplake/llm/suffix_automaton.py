"""A suffix automaton (Blumer et al., 1985) that recognises every contiguous word sequence in a set of passages."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Sentinel ids that never occur in text, so a match cannot extend past the end of a passage or of the query text.
_END_OF_PASSAGE, _END_OF_TEXT = -1, -2


class Match(NamedTuple):
    """A match of `length` words, at word offset `start` in the query text and word offset `source` in `passage`."""

    start: int
    length: int
    passage: int
    source: int


class SuffixAutomaton:
    """Suffix automaton over passages of non-negative word ids, built in linear time and space."""

    def __init__(self, passages: Iterable[Sequence[int]]):
        # Per state: transitions, suffix link, longest match length, and (passage, end offset) of the first occurrence.
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_ends = [(0, 0)]
        last = 0
        for passage_index, words in enumerate(passages):
            for end, word in enumerate([*words, _END_OF_PASSAGE], 1):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                first_ends.append((passage_index, end))
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    suffix_links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                first_ends.append(first_ends[target])
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        self._moves = transitions
        self._links = suffix_links
        self._lengths = lengths
        self._ends = first_ends

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest match ending at each word."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = suffix_links[state]
                length = lengths[state]
            if target is not None:
                state = target
                length += 1
            yield length, state

    def maximal_matches(self, words: Sequence[int], min_length: int) -> Iterator[Match]:
        """Yield the matches in `words` that have at least `min_length` words and cannot be extended at either end."""
        length = state = 0
        for position, (next_length, next_state) in enumerate(
            self.matching_statistics([*words, _END_OF_TEXT])
        ):
            if next_length <= length and length >= min_length:
                passage_index, end = self._ends[state]
                yield Match(position - length, length, passage_index, end - length)
            length, state = next_length, next_state
