"""Sharding, mixing, divergence rules and the whole pipeline.  All texts here are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from chartlex.llm import jobs
from chartlex.llm.divergence import _with_repeated_words, judge_divergence
from chartlex.llm.mixing import mix_sources
from chartlex.llm.sharding import assign_shards, rendezvous_shard


def test_shards_are_gapless_and_growth_moves_rows_to_the_new_one_only(spark, odd):
    rows = jobs.sharding_job(spark, odd).toPandas()
    assert len(rows) == jobs.table(spark, odd, "documents").count()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {40}


def test_shares_follow_weights_and_odd_keys_have_a_place(spark):
    ids = spark.range(20_000).select(rendezvous_shard(F.col("id"), [1, 0, 3]).alias("s"))
    counts = {r["s"]: r["count"] for r in ids.groupBy("s").count().collect()}
    assert set(counts) == {0, 2} and 2.8 < counts[2] / counts[0] < 3.2
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 5), (3, 3, 5), (3, 3, 5)],
                                 "id long, other long, slot long")
    placed = assign_shards(rows, "id", [1, 1], ["other"])
    assert placed.count() == 4 and set(placed.columns) == {"id", "other", "shard", "slot"}
    assert assign_shards(rows.limit(0), "id", [1]).count() == 0


def test_mix_meets_targets(spark, sf001):
    rows = jobs.mixing_job(spark, sf001).toPandas()
    again = jobs.mixing_job(spark, sf001).toPandas()
    assert Counter(zip(rows["doc_id"], rows["taken"])) == Counter(zip(again["doc_id"], again["taken"]))
    assert (rows["taken"] <= 3 * rows["size"]).all()
    sources = rows.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    # Shares by weight with a cap, found by sharing the excess until there is none.
    names, sizes = sorted(sources.index), sources["source_size"].to_dict()
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set[str] = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else
                  rest * weight[s] / sum(weight[t] for t in names if t not in full) for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s] + 1e-6}
        if not over:
            break
        full |= over
    for s in names:
        assert abs(sources["target"][s] - target[s]) < 1e-6 * target[s] + 1e-6
        assert abs(sources["taken"][s] - target[s]) < 0.1 * target[s]


def test_mix_of_odd_rows(spark):
    rows = spark.createDataFrame(
        [(None, None, None, 1), (None, "a", 5, 1), (1, "a", 5, 1), (1, "a", 5, 1), (2, "b", 0, 1)],
        "id long, source string, size long, copies int")
    mixed = mix_sources(rows, "source", "size", ["id"])
    assert mixed.count() == 5 and mixed.where("copies between 0 and 3").count() == 5
    assert mix_sources(rows.limit(0), "source", "size", ["id"]).count() == 0


def test_unusual_texts_are_told_apart(spark, sf001):
    rows = jobs.divergence_job(spark, sf001).join(jobs.table(spark, sf001, "labels"), "doc_id")
    judged = rows.where("not base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r["quality"]: r["kept"] for r in judged}
    assert kept[1] > 0.99 and kept[0] < 0.3


def judged_among_usual_texts(spark, texts):
    """Each text's ``usual``, in a language of made-up words, half of them common ones."""
    rng = random.Random(3)
    common, rest = "la ne ta vo ri su".split(), [a + b + c for a in ("mo", "pel", "gri") for b in (
        "ran", "tis", "vol", "dem", "kur") for c in ("a", "en", "ist", "ol")]

    def usual(n):
        return " ".join(rng.choice(rng.choice((common, rest))) for _ in range(n))

    rows = [(t(usual), "x") for t in texts] + [(usual(150), "x") for _ in range(100)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, text string, lang string")
    found = {r["id"]: r["usual"] for r in judge_divergence(table, ["id"]).collect()}
    assert all(found[i] for i in found if i >= len(texts))
    return [found[i] for i in range(len(texts))]


def test_texts_without_common_words_are_unusual(spark):
    assert judged_among_usual_texts(spark, [
        lambda usual: usual(120), lambda usual: "grivolist pelturen mokurista " * 40]) == [True, False]


def test_short_texts_are_judged_too(spark):
    assert judged_among_usual_texts(spark, [
        lambda usual: usual(60), lambda usual: "grivolist pelturen mokurista " * 20]) == [True, False]


def test_close_hashes_are_no_repeats_in_long_texts(spark):
    """Made-up word hashes: two windows differ by 2, and three words occur twice."""
    many = "transform(sequence({}, {}), i -> xxhash64(i))"
    near = 150_000 * 10**9 * 2
    rows = spark.range(1).selectExpr(
        f"concat({many.format(1, 60_000)}, array({near}L, 0L, 0L), {many.format(60_001, 90_000)},"
        f"array({near + 2}L, 0L, 0L), {many.format(90_001, 120_000)}, {many.format(7, 9)}) as hashes")
    assert _with_repeated_words(rows).first()["n_repeat_words"] == 6


def test_text_counts_of_odd_texts(spark):
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\n\nx #", "w " * 30_000, "a b a b a", "\x1cé é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn(
        "lang", F.lit(None).cast("string"))
    found = {r["id"]: tuple(r)[1:6] for r in judge_divergence(rows, ["id"]).collect()}
    assert found == {0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (6, 6, 0, 0, 6),
                     4: (4, 4, 1, 1, 0), 5: (30_000, 30_000, 0, 0, 30_000), 6: (5, 5, 0, 0, 5),
                     7: (2, 3, 0, 0, 0)}
    assert judge_divergence(rows.limit(0), ["id"]).count() == 0


def test_pipeline_runs_on_odd_rows(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count()
        docs = kept
    assert corpus_pipeline.write_tokens(spark, docs, odd).count() == docs.count()


def test_stages_keep_all_columns_and_take_empty_tables(spark, odd):
    names = ["toxic_score", "benchmark_overlap", "COPIES", "source_size", "target", "score", "document"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select(
        "*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        rows = kept.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
    assert corpus_pipeline.write_tokens(spark, docs.limit(0), odd).count() == 0
