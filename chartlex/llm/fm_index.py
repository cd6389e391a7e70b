"""An FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Suffix array of ``words``; every 0 ends a run and is smaller than the next 0.

    Sorts by twice as many words each time until all suffixes differ, which takes as many
    steps as the longest run has binary digits.
    """
    n = len(words)
    ends = words == 0
    rank = np.where(ends, np.cumsum(ends) - 1, words.astype(np.int64) + ends.sum())
    width = 1
    while True:
        follower = np.zeros(n, np.int64)
        follower[:n - width] = rank[width:] + 1
        keys = rank * (int(follower.max(initial=0)) + 1) + follower
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate([[0], np.diff(keys[order]) != 0])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(steps)
        width *= 2
        if n == 0 or rank[order[-1]] == n - 1 or width >= n:
            return order


class WaveletRanks:
    """How often a word occurs before a place, by one bit of the word per level."""

    def __init__(self, words: np.ndarray, bits: int):
        self.levels = []
        for level in range(bits - 1, -1, -1):
            bit = (words >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            zeros = len(words) - int(ones[-1])
            self.levels.append((level, ones, zeros))
            words = np.concatenate([words[bit == 0], words[bit == 1]])

    def rank(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        start = np.zeros_like(places)
        for level, ones, zeros in self.levels:
            one = ((words >> level) & 1) == 1
            places = np.where(one, zeros + ones[places], places - ones[places])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return places - start


class FMIndex:
    """Finds phrases in ``words``, runs of numbers above 0 that each end with a 0."""

    def __init__(self, words: np.ndarray, vocabulary: int, sample_every: int = 8):
        suffixes = sort_suffixes(words)
        self.size = len(words)
        self.before = words[suffixes - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=vocabulary + 1))])
        self.ranks = WaveletRanks(self.before, max(1, int(vocabulary).bit_length()))
        # Places of run starts are all kept, so that no walk leaves its run.
        self.sampled = (suffixes % sample_every == 0) | (self.before == 0)
        self.sample_no = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def _step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[words] + self.ranks.rank(words, rows)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and start places of all occurrences.

        ``phrases`` has one phrase per row, aligned to the right.
        """
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        found, width = [], phrases.shape[1]
        for back in range(1, width + 1):
            words = phrases[alive, width - back]
            low, high = self._step(words, low), self._step(words, high)
            done = (lengths[alive] == back) & (low < high)
            found.append((alive[done], low[done], high[done]))
            go_on = (lengths[alive] > back) & (low < high)
            alive, low, high = alive[go_on], low[go_on], high[go_on]
        numbers, low, high = (np.concatenate(x) for x in zip(*found))
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) \
            + np.arange(counts.sum())
        return np.repeat(numbers, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, walked = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            at = self.sampled[rows]
            places[left[at]] = self.samples[self.sample_no[rows[at]]] + walked
            left, rows = left[~at], rows[~at]
            rows = self._step(self.before[rows], rows)
            walked += 1
        return places
