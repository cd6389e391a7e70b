"""Lexical search, packing and periodic runs against plain versions.  All small texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartlex.llm import jobs, lexical_search
from chartlex.llm.lexical_search import search_texts
from chartlex.llm.packing import Packer, fill, pack_documents
from chartlex.llm.periodic_runs import Run, periodic_runs, with_periodic_runs


def plain_search(docs, items, top=10):
    """BM25 as written down, one document after another."""
    def terms(text):
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)

    bags = [(d, Counter(terms(t))) for d, t in docs]
    bags = [(d, b, b.total()) for d, b in bags if b]
    n_docs, n_all = len(bags), sum(n for _, _, n in bags)
    holders = Counter(t for _, b, _ in bags for t in b)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, words in wanted.items():
        w = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in words}
        scores = []
        for d, b, n in bags:
            m = 10 + 90 * n * n_docs // n_all
            s = sum(w[t] * (10**9 * b[t] // (1000 * b[t] + 8 * m)) for t in words & b.keys())
            if s > 0:
                scores.append((-s, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_search_equals_the_plain_version(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs, items = (as_rows(jobs.table(spark, base, t).select(k, "text").na.fill("").repartition(3))
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert as_rows(jobs.search_job(spark, base)) == plain_search(docs, items)


def test_search_of_odd_rows(spark, monkeypatch):
    docs = [(1, "Red fox"), (2, "red, FOX!"), (3, None), (4, ""), (5, "...") , (6, "redfox red\0fox Über"),
            (7, "fox " * 9_000 + "Ärger"), (7, "fox")] + [(i, "red fox") for i in range(50, 90)]
    items = [(1, "fox; red"), (1, "über"), (2, None), (3, "!?"), (4, "nowhere"), (5, "fox fox Ärger")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "*", "1 AS rank", "2 AS score", "3 AS item_id").repartition(7)
    wanted = spark.createDataFrame(items, "item_id int, text string")
    want = plain_search(docs, items)
    assert as_rows(search_texts(rows, wanted)) == want
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 1)
    monkeypatch.setattr(lexical_search, "SCAN_BYTES", 10)
    assert as_rows(search_texts(rows, wanted)) == want
    assert as_rows(search_texts(rows.limit(0), wanted)) == []
    assert as_rows(search_texts(rows, wanted.limit(0))) == []


def check_sequences(pieces, sizes, size):
    """Every id lies in one piece, sequences have no gaps, and only powers of two are short."""
    ends, parts = Counter(), defaultdict(list)
    for doc, start, length, sequence, offset in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert length > 0 and offset == ends[sequence]
        ends[sequence] += length
        parts[doc].append((start, length))
    for doc, n in sizes.items():
        at = 0
        for start, length in sorted(parts[doc]):
            assert start == at
            at += length
        assert at == n
    short = [n for n in ends.values() if n != size]
    assert all(n < size and n & (n - 1) == 0 for n in short)
    return short


@pytest.mark.parametrize("lengths", [
    [700] * 3_000, [1_000] * 3_000 + [3] * 10, [5_000], [1], [], [1_024] * 5,
    np.random.default_rng(2).lognormal(6, 1, 4_000).astype(int).tolist()])
def test_sequences_are_full(lengths):
    lengths = [n for n in lengths if n]
    packer = Packer(1_024)
    pieces = [p for i, n in enumerate(lengths) for p in packer.add(i, n)]
    pieces += packer.pack(last=True)
    short = check_sequences(pieces, dict(enumerate(lengths)), 1_024)
    assert len(short) == len(set(short))


def test_fill_comes_closest():
    rng = random.Random(3)
    for _ in range(300):
        rests = Counter(rng.choice([3, 5, 8, 13, 21, 40]) for _ in range(rng.randint(0, 9)))
        room = rng.randint(0, 60)
        sums = {0}
        for n in rests.elements():
            sums |= {s + n for s in sums if s + n <= room}
        chosen = fill(dict(rests), room)
        assert sum(n * c for n, c in chosen.items()) == max(sums)
        assert all(c <= rests[n] for n, c in chosen.items())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_packed_ids_equal_the_library(spark, request, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    base = request.getfixturevalue(folder)
    library = Tokenizer.from_file(jobs.tokenizer_file())
    ids = {r["doc_id"]: np.array(library.encode(r["text"] or "", add_special_tokens=False).ids + [0], "<u4")
           for r in jobs.table(spark, base, "documents").collect()}
    rows = jobs.packing_job(spark, base).collect()
    for r in rows:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
    check_sequences([(r["doc_id"], r["start"], r["length"], r["sequence_id"], r["offset"]) for r in rows],
                    {d: len(x) for d, x in ids.items()}, 1_024)


def test_packing_of_odd_rows(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = [(2**60 + 1, "a b"), (None, "a b"), (2**60 + 1, None), (3, ""), (4, "word " * 9_000)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS start", "1 AS key")
    found = pack_documents(rows, jobs.tokenizer_file()).groupBy("doc_id").sum("length").collect()
    assert {tuple(r) for r in found} == {(2**60 + 1, 4), (None, 3), (3, 1), (4, 9_002)}
    assert pack_documents(rows.limit(0), jobs.tokenizer_file()).count() == 0


def plain_runs(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop - start + period >= max(min_length, 2 * period):
                found.setdefault((start, stop - start + period), period)
            start = max(stop, start + 1)
    return sorted(Run(s, n, p) for (s, n), p in found.items())


def test_runs_equal_the_plain_version():
    rng = random.Random(5)
    for _ in range(500):
        texts = []
        for _ in range(rng.randint(0, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.choice([0, 1, 12, 40, 90]))]
            for _ in range(rng.randint(0, 4)):
                at, period = rng.randint(0, len(words)), rng.randint(1, 15)
                words[at:at] = words[at:at + period] * rng.randint(1, 6)
            texts.append(words)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        least = rng.choice([12, 12, 1, 2, 5, 7])
        want = [r._replace(start=r.start + int(end) - len(t))
                for t, end in zip(texts, ends) for r in plain_runs(t, least)]
        assert periodic_runs(np.array(sum(texts, []), np.int64), ends, least) == want


def test_repeats_are_collapsed(spark):
    texts = ["say it  again " * 5 + "now", None, "", " \n", "no no", "ha " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").selectExpr("*", "1 AS runs")
    found = {r["id"]: ([tuple(x) for x in r["repetition"]["runs"]], r["repetition"]["collapsed"])
             for r in with_periodic_runs(rows).collect()}
    assert found == {0: ([(0, 15, 3)], "say it again now"), 1: ([], ""), 2: ([], ""), 3: ([], ""),
                     4: ([], "no no"), 5: ([(0, 100_000, 1)], "ha")}
    assert with_periodic_runs(rows.limit(0)).count() == 0
