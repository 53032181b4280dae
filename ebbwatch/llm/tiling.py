"""Greedy string tiling with Karp-Rabin matching, based on Wise (1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from ebbwatch.llm.words import RollingHash


class Tile(NamedTuple):
    """A contiguous match between two sequences, with zero-based word offsets."""

    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A sequence of word hashes with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray, marked: np.ndarray):
        self.tokens, self.marked = tokens, marked
        self._hash = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows with no marked tokens."""
        marked_counts = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._hash.windows(length)[starts]

    def still_free(self, start: int, length: int) -> bool:
        """Return whether a previously unmarked window is still unmarked.

        Checks only the endpoints, so tiles added since must be the same length as the window.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


class Tiler:
    """Indexes one text so that any number of items can be tiled against it."""

    def __init__(self, tokens: np.ndarray, min_match: int):
        self._tokens, self._min_match = tokens, min_match
        seeds = RollingHash(tokens).windows(min_match)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, tokens: np.ndarray) -> list[Tile]:
        """Greedily select non-overlapping matches of at least ``min_match`` words, longest first.

        Ties are broken by earliest position in the item, then in the text.
        """
        positions, gap_mask = self._seeded_places(tokens)
        item = _TokenSequence(tokens, np.zeros(len(tokens), bool))
        text = _TokenSequence(self._tokens[positions], gap_mask)
        tiles: list[Tile] = []
        length = min(len(tokens), len(positions))
        while (
            length := _longest_match(item, text, self._min_match, length)
        ) >= self._min_match:
            tiles += _mark_matches(item, text, length)
            length -= 1
        return [
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        ]

    def _seeded_places(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate text positions, with a gap position after each range, and a gap mask."""
        seeds = np.unique(RollingHash(tokens).windows(self._min_match))
        ranges = zip(
            self._seeds.searchsorted(seeds), self._seeds.searchsorted(seeds, "right")
        )
        starts = np.concatenate(
            [self._starts[:0], *(self._starts[lo:hi] for lo, hi in ranges)]
        )
        covered = np.unique(starts[:, None] + np.arange(self._min_match))
        positions = np.union1d(covered, np.minimum(covered + 1, len(self._tokens) - 1))
        return positions, ~np.isin(positions, covered)


def _longest_match(
    item: _TokenSequence, text: _TokenSequence, min_len: int, max_len: int
) -> int:
    """Binary search for the longest unmarked match length; return ``min_len - 1`` if none."""

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item.free_windows(length)[1], text.free_windows(length)[1]
        ).any()

    return (
        min_len + bisect_left(range(min_len, max_len + 1), True, key=has_no_match) - 1
    )


def _mark_matches(
    item: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(*map(np.ndarray.tolist, text.free_windows(length))):
        starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(*map(np.ndarray.tolist, item.free_windows(length))):
        while starts_by_hash[window_hash] and item.still_free(start, length):
            text_start = starts_by_hash[window_hash].popleft()
            item_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if (
                text.still_free(text_start, length)
                and (item.tokens[item_span] == text.tokens[text_span]).all()
            ):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
