"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of passages against one reference block."""

import numpy as np

from skyledger.llm.arrays import expand_counts


class ReferenceBlock:
    """Concatenated passages of word ids, indexed by a suffix array.

    Each passage ends with a unique separator, so matches never cross passage boundaries. A passage is never
    matched against its own position in the block.
    """

    def __init__(self, word_ids: np.ndarray, lengths: np.ndarray) -> None:
        separators = np.arange(len(lengths))
        self.stops = np.cumsum(lengths) + separators
        self.starts = self.stops - lengths
        symbols = np.insert(
            word_ids.astype(np.int64) + len(lengths), np.cumsum(lengths), separators
        )
        # Prefix doubling: level k ranks the 2**k words that start at each position.
        self._levels = [rank := _dense_ranks(symbols)]
        while rank.max() + 1 < len(rank):
            next_rank = np.roll(rank, -(1 << (len(self._levels) - 1)))
            self._levels.append(rank := _dense_ranks(rank * len(rank) + next_rank))
        self._suffixes = np.argsort(rank)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        neighbours = self._suffixes.take(
            self._levels[-1][positions] + np.array([[-1], [1]]), mode="wrap"
        )
        lcp = np.zeros_like(neighbours)
        for level, rank in reversed(list(enumerate(self._levels[:-1]))):
            lcp += (rank[positions + lcp] == rank[neighbours + lcp]) * (1 << level)
        return lcp.max(axis=0)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted starts and stops of the greedy parse. Each factor is a longest match or one unique word."""
        positions = self.starts
        ends = self.stops
        bounds = []
        while len(positions):
            stops = positions + np.maximum(self.longest_match(positions), 1)
            bounds.append((positions, stops))
            positions = stops[stops < ends]
            ends = ends[stops < ends]
        starts, stops = np.sort(np.hstack(bounds), axis=1)
        return starts, stops

    def repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the positions that start a duplicated window of ``width`` words (at least two).

        A duplicated window lies inside a long factor or crosses one factor boundary. It cannot cross two, or the
        factor between them would have been longer. Windows that cross a boundary are therefore checked individually.
        """
        starts, stops = self.factors()
        is_duplicate = np.zeros(len(self._suffixes), bool)
        is_duplicate[_expand_ranges(starts, stops - width)] = True
        adjacent = np.flatnonzero(stops[:-1] == starts[1:])
        boundaries = stops[adjacent]
        min_starts = np.maximum(starts[adjacent], boundaries - width) + 1
        crossing_starts = _expand_ranges(
            min_starts, np.minimum(boundaries - 1, stops[adjacent + 1] - width)
        )
        is_duplicate[crossing_starts] = self.longest_match(crossing_starts) >= width
        return is_duplicate


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _expand_ranges(starts: np.ndarray, inclusive_ends: np.ndarray) -> np.ndarray:
    range_idx, offsets = expand_counts(np.maximum(inclusive_ends - starts + 1, 0))
    return starts[range_idx] + offsets
