"""Pack token ids of documents into training sequences by minimum bin slack.

Documents are first cut into full sequences and a rest.  The rests fill further sequences:
each takes the longest open rest, then the set of other rests that comes closest to filling
it up.  As only lengths matter, the search runs on how many rests of each length are open,
with the reachable sums kept as the bits of one integer.  A gap that no set fills is closed
by cutting one more rest.

Every task packs its own documents in windows and carries the ids that fill no whole sequence
over to the next window, so memory is bounded and nothing is shuffled.  What is left at the
end of a task goes into a few sequences whose lengths are powers of two, which training code
can batch without padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlex.llm.token_files import id_encoder, no_collector

#: Ids that a task packs together, at least.
WINDOW_IDS = 1 << 22
#: Sequences that one task can number.
TASK_SEQUENCES = 1 << 33


def fill(open_rests: dict[int, int], room: int) -> dict[int, int]:
    """How many rests of each length come closest to ``room`` without exceeding it.

    ``open_rests`` has the number of rests by length.  Long rests are tried first, so that
    short ones remain for later gaps.
    """
    upto = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((n for n in open_rests if n <= room), reverse=True):
        left, take = min(open_rests[length], room // length), 1
        while left > 0 and not reached >> room:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & upto
            left -= take
            take *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class Piece(NamedTuple):
    """Ids ``start`` to ``start + length`` of a document, and their place in a sequence."""

    doc: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Numbers sequences of at most ``size`` ids and deals documents to them."""

    def __init__(self, size: int, first_sequence: int = 0):
        self.size, self.sequence = size, first_sequence
        #: Open rests by length, as (document, start) pairs.
        self.rests: dict[int, list[tuple[int, int]]] = {}
        self.open_ids = 0

    def add(self, doc: int, n_ids: int) -> Iterator[Piece]:
        """Pieces of whole sequences; the rest of the document stays open."""
        full = n_ids // self.size * self.size
        for start in range(0, full, self.size):
            yield Piece(doc, start, self.size, self.sequence, 0)
            self.sequence += 1
        if full < n_ids:
            self._open(doc, full, n_ids - full)

    def _open(self, doc: int, start: int, length: int) -> None:
        self.rests.setdefault(length, []).append((doc, start))
        self.open_ids += length

    def _take(self, length: int) -> tuple[int, int]:
        found = self.rests[length].pop()
        if not self.rests[length]:
            del self.rests[length]
        self.open_ids -= length
        return found

    def pack(self, last: bool = False) -> Iterator[Piece]:
        """Fill sequences while the open ids suffice; with ``last``, until none are left."""
        while self.open_ids >= self.size or (last and self.open_ids):
            room = min(self.size, 1 << (self.open_ids.bit_length() - 1))
            yield from self._fill_sequences(room)

    def _fill_sequences(self, size: int) -> Iterator[Piece]:
        """One sequence of ``size`` ids, and all others that the same lengths fill."""
        longest = max(self.rests)
        lengths = {}
        if longest <= size:
            counts = {n: len(docs) for n, docs in self.rests.items()}
            counts[longest] -= 1
            lengths = fill({n: c for n, c in counts.items() if c}, size - longest)
            lengths[longest] = lengths.get(longest, 0) + 1
        gap = size - sum(n * c for n, c in lengths.items())
        times = 1 if gap else min(len(self.rests[n]) // c for n, c in lengths.items())
        if size < self.size:
            times = 1
        for _ in range(times):
            offset = 0
            for length in sorted(lengths, reverse=True):
                for _ in range(lengths[length]):
                    doc, start = self._take(length)
                    yield Piece(doc, start, length, self.sequence, offset)
                    offset += length
            if gap:
                # No rest fits into the gap, so each is longer than it.
                cut = max(self.rests)
                doc, start = self._take(cut)
                yield Piece(doc, start, gap, self.sequence, offset)
                self._open(doc, start + gap, cut - gap)
            self.sequence += 1


def pack_documents(df: DataFrame, tokenizer_path: str, size: int = 1024, key: str = "doc_id",
                   text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every text, with ``end_id`` after it, into sequences of at most ``size`` ids.

    Returns one row per piece of a document: ``key``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    as little-endian unsigned 32-bit integers.  A sequence without gaps is its pieces in order
    of ``offset``.  All sequences have ``size`` ids, except for a few per task whose lengths
    are lower powers of two.  Sequence numbers are unique, with gaps between tasks.

    Null and empty texts are just ``end_id``; repeated and null keys are packed like others;
    an empty table gives no rows.  Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = id_encoder(shared.value), np.array([end_id], "<u4")
        packer = Packer(size, TaskContext.get().partitionId() * TASK_SEQUENCES)
        docs: dict[int, tuple[str | None, np.ndarray]] = {}
        pieces: list[Piece] = []
        waiting = number = 0

        def table() -> pd.DataFrame:
            return pd.DataFrame({
                "key": pd.Series([docs[p.doc][0] for p in pieces], dtype=object),
                "start": [p.start for p in pieces], "length": [p.length for p in pieces],
                "doc_tokens": [len(docs[p.doc][1]) for p in pieces],
                "sequence_id": [p.sequence for p in pieces], "offset": [p.offset for p in pieces],
                "ids": [docs[p.doc][1][p.start:p.start + p.length].tobytes() for p in pieces]})

        for batch in batches:
            for name, body in zip(batch["key"], batch["body"]):
                with no_collector():
                    ids = np.concatenate([encode(body), end]) if body else end
                docs[number] = (name, ids)
                pieces += packer.add(number, len(ids))
                number += 1
                waiting += len(ids)
                if waiting >= WINDOW_IDS:
                    pieces += packer.pack()
                    yield table()
                    still_open = {doc for rests in packer.rests.values() for doc, _ in rests}
                    docs = {doc: docs[doc] for doc in still_open}
                    pieces, waiting = [], 0
        pieces += packer.pack(last=True)
        if pieces:
            yield table()

    # As text, keys keep their exact value beside nulls.
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(text).alias("body"))
    packed = rows.mapInPandas(
        pack, "key string, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
    return packed.select(F.col("key").cast(df.schema[key].dataType).alias(key), *packed.columns[1:])
