"""Find stretches of text that repeat themselves, such as a sentence written ten times over.

A run is a longest stretch of words in which every word equals the one ``period`` words
before it, at least twice the period long.  Shifted by its period, a run lies on itself: the
overlap has ``max(min_length - period, period)`` equal words at least.  So every run shows as
two occurrences of the same k-gram, ``period`` words apart, with k as long as that overlap
allows.  Periods are searched in bands that double, with k doubling alongside.

Of the many pairs of occurrences that a very repetitive text has, only those are tried whose
earlier or later k-gram does not itself continue a shorter repetition: the start of each run
is always among them, and their number stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of several texts that are searched together.
BLOCK_WORDS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _Numbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _scatter(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def _shared_grams(grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of grams that occur more than once, by gram and place, with a number per gram."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    same = np.concatenate([[False], grams[1:] == grams[:-1], [False]])
    shared = same[1:] | same[:-1]
    return np.cumsum(~same[:-1])[shared], places[order][shared]


def _pairs(gram: np.ndarray, place: np.ndarray, k: int, lags: range,
           total: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the same gram as (earlier place, lag), one of them no continued repetition."""
    line = gram * total + place
    opening = np.ones(len(line), bool)
    opening[1:] = (gram[1:] != gram[:-1]) | (place[1:] - place[:-1] > k // 2)
    base, at = gram[opening] * total, place[opening]

    def partners(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(line, base + np.clip(low, 0, total))
        count = np.searchsorted(line, base + np.clip(high, 0, total)) - first
        own = np.repeat(at, count)
        steps = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        return own, place[np.repeat(first, count) + steps]

    early, late = partners(at + lags.start, at + lags.stop)
    later, earlier = partners(at - lags.stop + 1, at - lags.start + 1)
    start = np.concatenate([early, earlier])
    lag = np.concatenate([late - early, later - earlier])
    order = np.lexsort((start, lag))
    return start[order], lag[order]


def _matching(words: np.ndarray, start: int, lag: int, end: int) -> int:
    """Where the words from ``start`` stop to equal those ``lag`` later; looks up to ``end``."""
    step = 32
    while start + lag < end:
        upto = min(start + step, end - lag)
        different = words[start:upto] != words[start + lag:upto + lag]
        found = int(different.argmax())
        if different[found]:
            return start + found
        start, step = upto, 2 * step
    return start


def periodic_runs(words: np.ndarray, ends: np.ndarray, min_length: int = 12) -> list[Run]:
    """All runs of at least ``min_length`` words, each with its smallest period.

    ``words`` numbers the words of several texts in a row, which end at ``ends``.  Runs are
    ordered by start, then period; starts count from the first text.
    """
    k, total = -(-min_length // 2), len(words)
    lags = range(1, 2 * k)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    places = np.flatnonzero(np.arange(total) + k <= ends[text]) if total else np.zeros(0, np.int64)
    grams = _scatter(text[places].astype(np.uint64) + np.uint64(1))
    scattered = _scatter(words.astype(np.uint64) + np.uint64(1))
    for i in range(k):
        grams = grams * _MIX + scattered[places + i]
    runs: dict[int, list[Run]] = {}
    while len(places):
        gram, place = _shared_grams(grams, places)
        covered: dict[int, int] = {}
        for start, lag in zip(*(a.tolist() for a in _pairs(gram, place, k, lags, total))):
            if start < covered.get(lag, 0):
                continue
            shorter = [r for r in runs.get(start, ())
                       if lag % r.period == 0 and r.length >= 2 * lag]
            if shorter:
                covered[lag] = start + shorter[0].length - lag
                continue
            covered[lag] = stop = _matching(words, start, lag, int(ends[text[start]]))
            if stop - start >= max(min_length - lag, lag):
                runs.setdefault(start, []).append(Run(start, stop - start + lag, lag))
        # Only grams that occur again can begin longer ones that do.
        kept = np.isin(places, place, assume_unique=True)
        places, grams = places[kept], grams[kept]
        follower = np.searchsorted(places, places + k)
        follower[follower == len(places)] = 0
        whole = (places[follower] == places + k) if len(places) else np.zeros(0, bool)
        whole &= text[places] == text[places[follower]]
        grams = _scatter(grams[whole]) + grams[follower[whole]] * _MIX
        places, k = places[whole], 2 * k
        lags = range(k, 2 * k)
    return sorted(run for found in runs.values() for run in found)


def _search(texts: list[list[bytes]], min_length: int) -> Iterator[tuple[list[Run], bytes]]:
    """Runs of each text, starts counted in it, and the text with one period left of each."""
    numbers = _Numbers()
    sizes = [len(words) for words in texts]
    ends = np.cumsum(sizes, dtype=np.int64)
    coded = np.fromiter((n for words in texts for n in map(numbers.__getitem__, words)),
                        np.int64, sum(sizes))
    found = periodic_runs(coded, ends, min_length)
    at = 0
    for words, end in zip(texts, ends.tolist()):
        begin, runs = end - len(words), []
        while at < len(found) and found[at].start < end:
            runs.append(found[at]._replace(start=found[at].start - begin))
            at += 1
        if runs:
            repeated = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                repeated[run.start + run.period] += 1
                repeated[run.start + run.length] -= 1
            words = compress(words, (np.cumsum(repeated[:-1]) == 0).tolist())
        yield runs, b" ".join(words)


def with_periodic_runs(df: DataFrame, text: str = "text", name: str = "repetition",
                       min_length: int = 12) -> DataFrame:
    """Add what repeats periodically in each text, and the text without the repeats.

    Words stand between ASCII white space and are compared as they are.  Column ``name`` is a
    struct of ``runs``, an array of (``start``, ``length``, ``period``) in words, by start and
    period, and ``collapsed``, the words outside runs and the first period of each run, joined
    by single spaces.  Null and empty texts have no runs and an empty ``collapsed``.  A column
    called ``name`` is replaced.
    """
    fields = ["start", "length", "period"]

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed binary")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for bodies in batches:
            found, block, size = [], [], 0
            for body in bodies:
                block.append(body.split() if body else [])
                size += len(block[-1])
                if size >= BLOCK_WORDS:
                    found += _search(block, min_length)
                    block, size = [], 0
            found += _search(block, min_length)
            yield pd.DataFrame({
                **{f: pd.Series([[r[i] for r in runs] for runs, _ in found], dtype=object)
                   for i, f in enumerate(fields)},
                "collapsed": pd.Series([body for _, body in found], dtype=object)})

    return df.withColumn(name, search(F.col(text).cast("binary"))).withColumn(name, F.struct(
        F.arrays_zip(*[F.col(f"{name}.{f}").alias(f) for f in fields]).alias("runs"),
        F.col(f"{name}.collapsed").cast("string").alias("collapsed")))
