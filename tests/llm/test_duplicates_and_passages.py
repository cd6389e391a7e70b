"""Near-duplicate groups and benchmark passages against brute force.  All texts here are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from chartlex.llm.components import connected_components
from chartlex.llm.decontamination import hit_words, is_contaminated, mark_benchmark_text
from chartlex.llm.fm_index import FMIndex
from chartlex.llm.simhash import (
    drop_near_duplicates, fingerprint_links, near_duplicate_groups, tree_links)
from chartlex.llm.words import plain_words


def groups_of(prints, radius):
    """Smallest member of each print's group, by comparing all pairs."""
    low = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= radius and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def some_prints(seed, centres, size):
    rng = random.Random(seed)
    found = set()
    for _ in range(centres):
        centre = rng.getrandbits(63)
        found |= {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5)))
                  for _ in range(size)}
    return sorted(found)


def test_tree_links_join_the_same_groups_as_all_pairs():
    for seed in range(30):
        prints = some_prints(seed, 3, 12)
        low = {p: {p} for p in prints}
        for a, b in tree_links(prints, 4):
            assert (a ^ b).bit_count() <= 4
            joined = low[a] | low[b]
            for p in joined:
                low[p] = joined
        assert {p: min(s) for p, s in low.items()} == groups_of(prints, 4)


def test_crowded_shards_lose_no_link(spark):
    prints = some_prints(1, 4, 25)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for shard_rows in (2048, 7):
        links = fingerprint_links(table, 4, shard_rows)
        found = {r["node"]: r["component"] for r in connected_components(links).collect()}
        assert {p: found.get(p, p) for p in prints} == groups_of(prints, 4)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (3, 2), (100, 101)],
                                  "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = spark.createDataFrame(
        [(4, text, "a"), (2, text + " more", "b"), (7, None, "c"), (8, " \n", "d"), (9, "one", "e"),
         (9, "one", "e"), (None, "two", "f")], "id long, text string, component string")
    found = {(r["id"], r["component_id"]) for r in near_duplicate_groups(rows, "id").collect()}
    assert found == {(4, 2), (2, 2), (7, 7), (8, 7), (9, 9), (None, None)}
    kept = drop_near_duplicates(rows, "id")
    assert kept.columns == rows.columns
    assert sorted(r["component"] for r in kept.collect()) == ["b", "c", "e", "f"]
    assert near_duplicate_groups(rows.limit(0), "id").count() == 0


def test_different_texts_stay_when_keys_are_null_or_repeated(spark):
    words = [" ".join(f"{w}{i}" for i in range(200)) for w in ("red", "blue", "green", "grey")]
    rows = spark.createDataFrame(
        [(None, words[0], 1), (None, words[1], 2), (None, words[1] + " more", 2), (3, words[2], 3),
         (3, words[3], 4), (3, words[3], 4), (3, words[3] + " more", 4)],
        "id long, text string, kept_place int")
    kept = drop_near_duplicates(rows, "id")
    assert sorted(r["kept_place"] for r in kept.collect()) == [1, 2, 3, 4]


def test_index_finds_all_phrases():
    rng = np.random.default_rng(3)
    for _ in range(40):
        words = rng.integers(0, 4, 200)
        words[-1] = 0
        lengths = rng.integers(1, 5, 20)
        phrases = np.zeros((20, 4), np.int64)
        for row, n in zip(phrases, lengths):
            row[4 - n:] = rng.integers(1, 4, n)
        number, place = FMIndex(words, 3).search(phrases, lengths)
        want = {(i, at) for i, n in enumerate(lengths) for at in range(len(words) - n + 1)
                if (words[at:at + n] == phrases[i, 4 - n:]).all()}
        assert sorted(zip(number.tolist(), place.tolist())) == sorted(want)


def test_benchmark_passages_with_odd_rows(spark, monkeypatch):
    item = " ".join(f"Item{i}" for i in range(15))
    benchmark = spark.createDataFrame(
        [(1, item), (2, "Short, phrase!"), (3, ""), (4, None), (10, "short phrase")],
        "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"before {item.upper()} after", 0), (2, "a short phrase and SHORT-phrase", 0),
         (3, None, 0), (4, "", 0), (5, " ".join(item.split()[:12]), 0),
         (6, "filler " * 100_000 + "short phrase", 0), (1, "nothing", 0)],
        "doc_id long, text string, overlap int")

    def result():
        marked = mark_benchmark_text(docs, benchmark)
        return sorted(tuple(r) for r in marked.select(
            "doc_id", "overlap.n_words", hit_words(), F.array_join("overlap.items", ","),
            is_contaminated()).collect())

    want = [(1, 1, 0, "", False), (1, 17, 15, "1", True), (2, 6, 4, "10,2", True),
            (3, 0, 0, "", False), (4, 0, 0, "", False), (5, 12, 0, "", False),
            (6, 100_002, 2, "10,2", False)]
    assert result() == want
    # A benchmark too large for one pass is searched for in several.
    monkeypatch.setattr("chartlex.llm.decontamination.PHRASE_BYTES", 40)
    assert result() == want
    assert mark_benchmark_text(docs, benchmark.limit(0)).where(hit_words() > 0).count() == 0
    assert plain_words("Ä-b  C1\x85") == ["Ä".encode(), b"b", "c1\x85".encode()]
