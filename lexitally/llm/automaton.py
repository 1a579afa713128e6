"""A word-level suffix automaton for finding repeated substrings."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

import numpy as np

from lexitally.llm.arrays import merge_spans


class SuffixAutomaton:
    """The minimal automaton accepting every substring of the passages (Blumer et al., 1985).

    Each passage is paired with its occurrence count. Size and construction time are linear in the
    number of words.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]):
        self._moves: list[dict] = [{}]
        self._links, self._lengths = [-1], [0]
        duplicate_states, last = [], 0
        for passage_id, (words, count) in enumerate(passages):
            # A unique separator prevents repeats from crossing passage boundaries.
            end_states = self._extend(last, [*words, (passage_id,)])
            last = end_states[-1]
            if count > 1:
                duplicate_states += end_states
        # A suffix link's target also has the end positions of its source, so it is repeated.
        is_repeated = np.zeros(len(self._links), bool)
        is_repeated[[0, *self._links[1:], *duplicate_states]] = True
        self._repeated = is_repeated.tobytes()

    def _extend(self, last: int, words: Sequence[Hashable]) -> list[int]:
        """Append ``words`` after state ``last`` and return the state reached after each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        end_states = []
        for word in words:
            state, last = last, len(transitions)
            end_states.append(last)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return end_states

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest repeated substring ending at each word.

        A substring is repeated if it occurs at least twice in the indexed passages.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        is_repeated = self._repeated
        state = match_length = 0
        match_lengths = []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length += 1
                if not is_repeated[state]:
                    state = links[state]
                    match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths

    def repeated_spans(
        self, words: Iterable[Hashable], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal matches of at least ``min_words`` words as merged half-open spans."""
        match_lengths = np.array(self.matching_statistics(words), np.int64)
        ends = 1 + np.flatnonzero(match_lengths >= min_words)
        starts, ends = merge_spans(ends - match_lengths[ends - 1], ends)
        return list(zip(starts.tolist(), ends.tolist(), strict=True))
