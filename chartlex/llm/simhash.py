"""Near-duplicate groups by SimHash fingerprints and BK-trees.

A text's 64-bit fingerprint has the majority bits of its shingles' hashes, so similar texts
differ in few bits.  Texts are linked when at most ``max_bits`` bits differ, and linked
texts form groups.

Fingerprints within the limit agree in all but ``max_bits`` of any blocks the bits are cut
into.  So every fingerprint goes to one shard for each choice of agreeing blocks, and each
shard is searched by a BK-tree of its own: no link is lost, and no fingerprint meets all
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlex.llm.components import connected_components, join_uneven

#: Shingles whose bits are counted at once; bounds the memory for very long texts.
CHUNK = 1 << 16


def text_fingerprint(body: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words.

    Words are the runs between ASCII white space, with A-Z in lower case.
    """
    words = (body or b"").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else None
    shingles = map(b" ".join, zip(*shifted)) if shifted else iter([b" ".join(words)])
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        octets = hashes[start:start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * counts > total, bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column form of :func:`text_fingerprint`."""
    @F.pandas_udf("long")
    def run(bodies: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(b, shingle_words) for b in bodies], dtype="int64")

    return run(text.cast("binary"))


def tree_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect every group of ``prints`` (unsigned, distinct) within ``radius``.

    A BK-tree keeps below each node one subtree per distance to it.  A search follows only
    the distances that the triangle inequality leaves, and skips a subtree whose members
    already share the group of the searching print.  At most ``len(prints) - 1`` links come
    out, however dense the group.
    """
    children: list[dict[int, int]] = []
    group = list(range(len(prints)))
    links = []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, mine in enumerate(prints):
        children.append({})
        stack = [0] if i else []
        while stack:
            node = stack.pop()
            distance = (mine ^ prints[node]).bit_count()
            same = root(i) == root(node)
            if distance <= radius and not same:
                group[root(i)] = root(node)
                links.append((mine, prints[node]))
                same = True
            for edge, child in children[node].items():
                if abs(edge - distance) <= radius and not (same and edge <= radius):
                    stack.append(child)
        node = 0
        while i:
            distance = (mine ^ prints[node]).bit_count()
            if distance not in children[node]:
                children[node][distance] = i
                break
            node = children[node][distance]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int, shard_rows: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    A shard of more than ``shard_rows`` fingerprints is cut into parts, and every pair of
    parts becomes a shard of its own.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    shards = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
        .alias("choice", "bits"))
    crowded = (shards.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > shard_rows)
               .select("choice", "bits", F.ceil(F.col("n") / shard_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
        lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part)))
    dealt = (shards.join(crowded, ["choice", "bits"], "left")
             .select("choice", "bits", "fingerprint", F.explode(cells).alias("cell")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ends = _run_ends(rest)
            yield _links_of(rest, ends[:-1], max_bits)
            rest = rest.iloc[ends[-2] if len(ends) > 1 else 0:]
        if rest is not None and len(rest):
            yield _links_of(rest, _run_ends(rest), max_bits)

    return (dealt.repartition("choice", "bits", "cell")
            .sortWithinPartitions("choice", "bits", "cell", "fingerprint")
            .mapInPandas(search, "a long, b long").distinct())


def _run_ends(rows: pd.DataFrame) -> np.ndarray:
    """End positions of the runs of rows that share a shard."""
    keys = rows[["choice", "bits", "cell"]].to_numpy()
    return np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys))


def _links_of(rows: pd.DataFrame, ends: np.ndarray, radius: int) -> pd.DataFrame:
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    starts = np.concatenate([[0], ends[:-1]]).astype(int) if len(ends) else np.zeros(0, int)
    links = [link for s, e in zip(starts, ends) if e - s > 1
             for link in tree_links(prints[s:e].tolist(), radius)]
    pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicate_groups(df: DataFrame, key: str, text: str = "text", shingle_words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (the group's smallest key) of every row.

    Texts without words, null ones included, share the fingerprint 0.  Null keys come after
    all others, so a group's id is null only if all its keys are.  An empty table gives an
    empty table.  The text is read once; all later steps move fingerprints only.
    """
    prints = df.select(F.col(key).alias("key"),
                       fingerprint(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(
        F.min("key").alias("first_key"), F.count(F.lit(1)).alias("rows")).checkpoint()
    parts = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    named = firsts.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    ids = named.groupBy("component").agg(F.min("first_key").alias("component_id"),
                                         F.count(F.lit(1)).alias("n"))
    groups = join_uneven(named, ids, "component", named.count()).select(
        "fingerprint", "component_id", F.col("rows").alias("n"))
    return join_uneven(prints, groups, "fingerprint", prints.count()).select(
        F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, key: str, text: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """The row with the smallest key of every near-duplicate group, with all its columns.

    Null keys come last.  Rows of a group that share its smallest key are told apart by their
    text's 64-bit digest, and only one of them stays.  Rows of different groups never replace each other,
    whatever their keys.
    """
    place = F.struct(df[key].isNull().alias("no_key"), df[key].alias("key"),
                     F.xxhash64(df[text]).alias("digest"))
    groups = near_duplicate_groups(df.select(place.alias("place"), df[text].alias("body")),
                                   "place", "body", shingle_words, max_bits)
    kept = groups.where(F.col("place") == F.col("component_id")).select("place").distinct()
    # The join deals rows by place already, so repeats go without moving texts again.
    rows = df.select(F.struct("*").alias("row"), place.alias("place"))
    return rows.join(kept, "place", "left_semi").dropDuplicates(["place"]).select("row.*")
