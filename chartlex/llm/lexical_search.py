"""Rank all texts for a set of search items, reading the texts and no index of them.

The terms of all items form one Aho-Corasick automaton, each term between spaces so that it
matches whole words only.  One pass over a text then gives the frequency of every item's
terms in it.  The first pass counts in how many texts each term stands; the second scores
the texts and keeps the best ones of each item inside every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlex.llm.token_files import NO_KEY
from chartlex.llm.words import WORD_BYTES, plain_words

#: Items and their terms that one automaton holds; more items take more passes.
BLOCK_ITEMS, BLOCK_TERMS = 256, 20_000
#: Bytes of text scanned together.
SCAN_BYTES = 1 << 19
#: Stands between texts; no term contains it.
_BREAK = b"\0"


class ItemBlock(NamedTuple):
    """Items, by number, and the numbers of the terms that each one holds."""

    keys: list[str | None]
    terms: list[bytes]
    held: list[list[int]]


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[ItemBlock]:
    """Items in blocks that fit one automaton; rows with the same key are one item."""
    rows = (items.select(F.col(key).cast("string").alias("key"), F.col(text).alias("body"))
            .orderBy("key").toLocalIterator())
    keys, numbers, held = [], {}, []
    for name, group in groupby(rows, key=itemgetter("key")):
        words = sorted({word for row in group for word in plain_words(row["body"])})
        if not words:
            continue
        if keys and (len(keys) == BLOCK_ITEMS or sum(map(len, held)) + len(words) > BLOCK_TERMS):
            yield ItemBlock(keys, list(numbers), held)
            keys, numbers, held = [], {}, []
        keys.append(name)
        held.append([numbers.setdefault(word, len(numbers)) for word in words])
    if keys:
        yield ItemBlock(keys, list(numbers), held)


class TermScanner:
    """Counts terms in many texts at once."""

    def __init__(self, terms: list[bytes]):
        self.n_terms = len(terms)
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.add_word(_BREAK.decode(), -1)
        self.automaton.make_automaton()

    def scan(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """Words per text; then text, term and frequency of each term found, by text."""
        bodies = [(text or b"").translate(WORD_BYTES) for text in texts]
        # Every text ends with a break.
        joined = b" " + b"".join(body + b" \0 " for body in bodies)
        found = np.fromiter(map(itemgetter(1), self.automaton.iter(joined.decode("latin-1"))),
                            np.int64)
        breaks = found < 0
        pair = (np.cumsum(breaks) * self.n_terms + found)[~breaks]
        pair, frequency = np.unique(pair, return_counts=True)
        letters = np.frombuffer(joined, np.uint8)
        word_starts = np.flatnonzero((letters[1:] != 32) & (letters[:-1] == 32)) + 1
        upto = np.searchsorted(word_starts, np.flatnonzero(letters == 0))
        # The break itself looks like a word.
        n_words = np.diff(upto, prepend=-1) - 1
        return n_words, pair // self.n_terms, pair % self.n_terms, frequency


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes | None]]]:
    """Keys and texts, some at a time."""
    for batch in batches:
        size = np.cumsum([len(t) if t else 0 for t in batch["body"]]) // SCAN_BYTES
        for _, part in batch.groupby(size, sort=False):
            yield part["key"].to_numpy(np.int64), part["body"].tolist()


def _best(rows: tuple[np.ndarray, ...], top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` rows of each item of (item, score, key), highest scores and lowest keys first."""
    item, score, key = rows
    order = np.lexsort((key, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    order = order[rank < top]
    return rows[0][order], score[order], key[order]


def _search_block(rows: DataFrame, block: ItemBlock, top: int) -> DataFrame:
    """(item, key, score) of the best texts, at most ``top`` per item and task."""
    # Bounded by BLOCK_ITEMS and BLOCK_TERMS.
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = TermScanner(shared.value.terms)
        holders, n_texts, n_words = np.zeros(scanner.n_terms, np.int64), 0, 0
        for _, texts in _slices(batches):
            words, _, term, _ = scanner.scan(texts)
            holders += np.bincount(term, minlength=scanner.n_terms)
            n_texts += int((words > 0).sum())
            n_words += int(words.sum())
        held = np.flatnonzero(holders)
        yield pd.DataFrame({"term": [-1, -2, *held], "n": [n_texts, n_words, *holders[held]]})

    counts = {r["term"]: r["n"] for r in rows.mapInPandas(count, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_texts, n_words = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(block.terms))], np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, terms, held = shared.value
        scanner = TermScanner(terms)
        # Sums of whole numbers below 2^53 are exact in doubles.
        holds = np.zeros((len(terms), len(keys)))
        for item, numbers in enumerate(held):
            holds[numbers, item] = 1
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(keys))
        for names, texts in _slices(batches):
            words, text, term, frequency = scanner.scan(texts)
            length = np.array([10 + 90 * n * n_texts // max(n_words, 1) for n in words.tolist()],
                              np.int64)
            part = weights[term] * (10**9 * frequency // (1000 * frequency + 8 * length[text]))
            edges = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
            scores = np.zeros((len(texts), len(keys)))
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    scores[i] = part[a:b] @ holds[term[a:b]]
            which, item = np.nonzero(scores >= least)
            found = (item, scores[which, item].astype(np.int64), names[which])
            best = _best(tuple(map(np.concatenate, zip(best, found))), top)
            last = np.flatnonzero(np.bincount(best[0], minlength=len(keys)) == top)
            least[last] = best[1][np.searchsorted(best[0], last, side="right") - 1]
        yield pd.DataFrame({"item": np.array(keys, object)[best[0]], "key": best[2],
                            "score": best[1]})

    return rows.mapInPandas(score, "item string, key long, score long")


def search_texts(df: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id",
                 text: str = "text", item_key: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """The ``top`` highest-scoring texts for each item: ``item_key``, ``rank``, ``key``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
    Scores follow BM25 (k1 0.8, b 0.9) in whole numbers; only scores above 0 count, and equal
    ones are ordered by ``key``, an integer column.  Item rows with the same key are one item
    with the terms of all.  Null and term-free items and texts give no rows; null keys come
    first among equal scores.  Items are read in blocks, and each block reads ``df`` twice.
    """
    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
                     F.col(text).cast("binary").alias("body"))
    found = [_search_block(rows, block, top) for block in item_blocks(items, item_key, item_text)]
    if not found:
        found = [df.sparkSession.createDataFrame([], "item string, key long, score long")]
    order = [F.col("score").desc(), F.col("key")]
    # Tasks k*k to (k+1)*(k+1)-1 form group k, so groups and their number grow alike.
    tasks = reduce(DataFrame.unionByName, found).withColumn(
        "tasks", F.floor(F.sqrt(F.spark_partition_id())))
    for group in (["item", "tasks"], ["item"]):
        tasks = tasks.withColumn("rank", F.row_number().over(
            Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return tasks.select(F.col("item").cast(items.schema[item_key].dataType).alias(item_key), "rank",
                        F.nullif("key", F.lit(NO_KEY)).alias(key), "score")
