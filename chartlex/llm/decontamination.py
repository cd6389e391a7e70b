"""Find passages of benchmark items in training texts with an FM-index per text shard.

Each task indexes the texts it has read, a shard of bounded size at a time, and searches the
index for all benchmark phrases together.  A phrase is ``window`` consecutive words of an
item, or the whole of a shorter item.  Words that no phrase has cut a text into runs, and
runs shorter than the shortest phrase cannot hold one, so only the other runs are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlex.llm.fm_index import FMIndex
from chartlex.llm.words import plain_words

#: Words to index at once, and bytes of benchmark text to search for at once.
SHARD_WORDS = 2_000_000
PHRASE_BYTES = 32 << 20

RESULT = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


@dataclass
class PhraseBook:
    """The distinct phrases of some benchmark items, as right-aligned word numbers."""

    vocabulary: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, bytes | None]], window: int) -> PhraseBook:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, body in items:
            numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_words(body)]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners.setdefault(tuple(numbers[i:i + window]), set()).add(item)
        phrases = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(phrases, owners):
            row[window - len(phrase):] = phrase
        return cls(vocabulary, phrases, np.array([len(p) for p in owners], np.int64),
                   [sorted(s) for s in owners.values()])

    def find(self, numbers: list[np.ndarray]) -> list[tuple[list[tuple[int, int]], set[str]]]:
        """Per text, given as word numbers with 0 for unknown words: merged spans and items."""
        result: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in numbers]
        if not len(self.phrases) or not numbers:
            return result
        joined = np.concatenate([part for x in numbers for part in (x, np.zeros(1, np.int64))])
        text_starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in numbers])])
        change = np.diff(np.concatenate([[0], (joined > 0).astype(np.int8), [0]]))
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long_enough = ends - starts >= self.lengths.min()
        starts, ends = starts[long_enough], ends[long_enough]
        if not len(starts):
            return result
        # Every run is followed by at least one 0, which closes it in the index too.
        sizes = ends - starts + 1
        run_at = np.concatenate([[0], np.cumsum(sizes)])
        picked = np.repeat(starts - run_at[:-1], sizes) + np.arange(run_at[-1])
        index = FMIndex(joined[picked], len(self.vocabulary))
        phrase, place = index.search(self.phrases, self.lengths)
        place = picked[place]
        order = np.argsort(place, kind="stable")
        for p, at in zip(phrase[order].tolist(), place[order].tolist()):
            text = int(np.searchsorted(text_starts, at, side="right")) - 1
            spans, items = result[text]
            start = at - int(text_starts[text])
            _extend(spans, start, start + int(self.lengths[p]))
            items.update(self.items[p])
        return result


def _extend(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that starts no earlier than the last one, merged if they touch."""
    if spans and start <= spans[-1][1]:
        spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
    else:
        spans.append((start, end))


def _search(book, window: int):
    @F.pandas_udf(RESULT)
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        phrases = PhraseBook.of(book.value, window)
        for bodies, earlier_hits, earlier_items in batches:
            counts, found, shard, words = [], [], [], 0
            for body in bodies:
                tokens = plain_words(body)
                counts.append(len(tokens))
                shard.append(np.fromiter(map(phrases.vocabulary.get, tokens, repeat(0)),
                                         np.int64, len(tokens)))
                words += len(tokens)
                if words >= SHARD_WORDS:
                    found += phrases.find(shard)
                    shard, words = [], 0
            found += phrases.find(shard)
            hits, items = [], []
            for (spans, names), old_spans, old_names in zip(found, earlier_hits, earlier_items):
                if old_spans is not None and len(old_spans):
                    merged: list[tuple[int, int]] = []
                    for span in sorted([*spans, *((s["start"], s["end"]) for s in old_spans)]):
                        _extend(merged, *span)
                    spans, names = merged, names | set(old_names)
                hits.append([{"start": s, "end": e} for s, e in spans])
                items.append(sorted(names))
            yield pd.DataFrame({"n_words": counts, "hits": hits, "items": items})

    return run


def mark_benchmark_text(df: DataFrame, benchmark: DataFrame, text: str = "text",
                        item: str = "item_id", item_text: str = "text", window: int = 13,
                        name: str = "overlap") -> DataFrame:
    """Add the struct ``name``: ``n_words``, ``hits`` and ``items``.

    ``hits`` are merged spans of word places (end exclusive) that lie inside benchmark
    phrases, ``items`` the sorted ids of the items they belong to.  Null and empty texts have
    no words; items without words match nothing.  Phrases are broadcast in slices of bounded
    size: a benchmark that is larger than one slice takes one more pass per slice.  A column
    called ``name`` is replaced.
    """
    spark = df.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).cast("binary").alias("body")).where("body is not null")
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    slices = 1 + size // PHRASE_BYTES
    hits, found = (F.lit(None).cast(t) for t in ("array<struct<start:int,end:int>>", "array<string>"))
    for number in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(slices)) == number).collect()
        book = spark.sparkContext.broadcast([(r["item"], bytes(r["body"])) for r in rows])
        df = df.withColumn(name, _search(book, window)(F.col(text).cast("binary"), hits, found))
        hits, found = F.col(name)["hits"], F.col(name)["items"]
    return df


def hit_words(overlap: str = "overlap") -> Column:
    """Number of words inside benchmark phrases."""
    return F.aggregate(F.col(overlap)["hits"], F.lit(0).cast("long"),
                       lambda n, s: n + s["end"] - s["start"])


def is_contaminated(overlap: str = "overlap", one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies inside a benchmark phrase."""
    hit = hit_words(overlap)
    return (hit > 0) & (hit * one_in >= F.col(overlap)["n_words"])
