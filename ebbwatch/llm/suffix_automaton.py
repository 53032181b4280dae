"""Word-level suffix automaton (Blumer et al., 1985) for finding repeated substrings."""

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Indexes every word-level substring of the passages and tracks which occur more than once.

    Takes ``(words, occurrences)`` pairs. Time and memory are linear in the number of words.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], int]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._repeated: set[int] = set()
        last = 0
        for passage_id, (words, occurrences) in enumerate(passages):
            # Append the passage ID as a unique terminator so that matches cannot span passages.
            end_states = self._extend(last, [*words, passage_id])
            last = end_states[-1]
            if occurrences > 1:
                self._repeated.update(end_states)
        # A state has multiple end positions if and only if it is the target of a suffix link.
        self._repeated.update(self._links)

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest suffix repeated in the passages, at each position."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        repeated = self._repeated
        statistics = []
        state = match_len = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_len = lengths[state]
            state = transitions[state].get(word, 0)
            match_len = match_len + 1 if state else 0
            statistics.append(
                match_len if not state or state in repeated else lengths[links[state]]
            )
        return statistics

    def repeated_spans(
        self, words: Iterable[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return maximal end-exclusive spans covered by repeats of at least ``min_words`` words."""
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(self.matching_statistics(words), 1):
            if length >= min_words:
                extends_previous = spans and spans[-1][1] >= end - length
                spans.append(
                    (spans.pop()[0] if extends_previous else end - length, end)
                )
        return spans

    def _extend(self, last: int, symbols: Iterable[Hashable]) -> list[int]:
        """Extend the automaton from state ``last`` and return the end state for each symbol."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        end_states = []
        for symbol in symbols:
            state, last = last, len(links)
            end_states.append(last)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(links)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
        return end_states
