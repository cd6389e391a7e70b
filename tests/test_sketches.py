"""Approximate results against exact counts, within their stated error bounds."""

from __future__ import annotations

import math


from chartlex.functions.chart import month_bucket
from chartlex.operators.sketches import distinct_sketch, estimate, merge_distinct_sketches
from chartlex.plans import sketches
from chartlex.plans.chart_audits import distinct_tracks_per_country_month
from chartlex.plans.chart_reports import charted_rows
from chartlex.plans.word_counts import word_count, word_count_per_file
from chartlex.sources.tables import read_table


def test_distinct_tracks_within_five_percent_and_mergeable(spark, sf001):
    entries = read_table(spark, sf001, "chart_entries")
    exact = {(r.country, r.month): r.n_tracks
             for r in distinct_tracks_per_country_month(entries).collect()}
    est = {(r.country, r.month): r.n_tracks_est
           for r in sketches.approx_distinct_tracks(entries).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    per_file = distinct_sketch(charted_rows(entries),
                                        ["source_file", "country",
                                         month_bucket("snapshot_date").alias("month")], "track_id")
    merged = merge_distinct_sketches(per_file, ["country", "month"])
    for r in merged.select("country", "month", estimate("sketch").alias("e")).collect():
        assert abs(r.e - exact[(r.country, r.month)]) <= 0.05 * exact[(r.country, r.month)]


def test_quantiles_within_rank_bound(spark, sf001):
    entries = read_table(spark, sf001, "chart_entries")
    got = {(r.country, r.month): r for r in sketches.approx_danceability_quantiles(entries).collect()}
    vals = {}
    for r in charted_rows(entries).select("country", month_bucket("snapshot_date").alias("m"),
                                          "danceability").collect():
        v = r.danceability
        vals.setdefault((r.country, r.m), [])
        if v is not None and not math.isnan(v):
            vals[(r.country, r.m)].append(v)
    assert got.keys() == vals.keys()
    for k, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert got[k].n_values == n
        for q, p in ((got[k].p50, 0.5), (got[k].p90, 0.9)):
            if n == 0:
                assert q is None
                continue
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_top_words_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        corpus = read_table(spark, folder, "corpus_lines")
        exact = {r.word: r.n for r in word_count(corpus).collect() if r.word != ""}
        total = sum(exact.values())
        for source in (corpus, corpus.repartition(23)):
            got = {r.word: r.n_est for r in sketches.approx_top_words(source).collect()}
            assert len(got) <= 100
            for w, n in exact.items():
                if n > 0.01 * total:
                    assert w in got
            for w, n_est in got.items():
                assert exact[w] <= n_est <= exact[w] + 0.001 * total
                assert exact[w] >= 0.001 * total


def test_distinct_words_within_five_percent(spark, sf001):
    corpus = read_table(spark, sf001, "corpus_lines")
    per_file = {}
    for r in word_count_per_file(corpus).groupBy("file_path").count().collect():
        per_file[r.file_path] = r["count"]
    per_file[None] = word_count(corpus).count()
    got = {r.file_path: r.n_words_est for r in sketches.approx_distinct_words(corpus).collect()}
    assert got.keys() == per_file.keys()
    assert all(abs(got[k] - per_file[k]) <= 0.05 * per_file[k] for k in per_file)
