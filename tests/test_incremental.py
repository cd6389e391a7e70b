"""Stored partial results: merging in any order and depth equals one pass; reruns add nothing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chartlex.functions.chart import month_bucket
from chartlex.operators.aggregates import count_by_key, merge_counts, merge_summaries, partial_summary
from chartlex.plans import incremental
from chartlex.plans.chart_reports import charted_rows, monthly_chart_report
from chartlex.sources import batches
from chartlex.sources.tables import read_table
from tests.helpers import normalize

KEYS = ["country", "month"]


def _summaries(entries, batch_expr):
    rows = charted_rows(entries).withColumn("batch", batch_expr)
    return partial_summary(rows, ["batch", "country", month_bucket("snapshot_date").alias("month")],
                           "danceability", "name", "ingest_seq")


def _report(merged):
    return merged.select(*KEYS, "top_name", "max_score", "avg_score")


def test_merge_order_and_depth_do_not_matter(spark, sf0001, odd):
    for folder in (sf0001, odd):
        entries = read_table(spark, folder, "chart_entries")
        want = normalize(monthly_chart_report(entries).collect(), 9)
        for k in (2, 3, 5):
            parts = _summaries(entries, F.col("ingest_seq") % k).persist()
            flat = merge_summaries(parts.drop("batch"), KEYS)
            assert normalize(_report(flat).collect(), 9) == want
            batches = list(range(k))
            random.Random(k).shuffle(batches)
            acc = merge_summaries(parts.where(F.col("batch") == batches[0]).drop("batch"), KEYS)
            for b in batches[1:]:
                acc = merge_summaries([acc.drop("avg_score"),
                                       parts.where(F.col("batch") == b).drop("batch")], KEYS)
            assert normalize(_report(acc).collect(), 9) == want
            parts.unpersist()


def test_merge_counts_any_grouping(spark, odd):
    entries = read_table(spark, odd, "chart_entries")
    want = sorted(map(tuple, count_by_key(entries, ["track_id", "country"]).collect()), key=repr)
    parts = count_by_key(entries.withColumn("b", F.col("ingest_seq") % 4), ["b", "track_id", "country"])
    left = merge_counts(parts.where("b < 2").drop("b"), ["track_id", "country"])
    both = merge_counts([left, parts.where("b >= 2").drop("b")], ["track_id", "country"])
    assert sorted(map(tuple, both.collect()), key=repr) == want
    assert sum(r.n for r in both.collect()) == entries.count()


def test_stored_summaries_are_written_once(spark, tmp_path, sf0001):
    entries = read_table(spark, sf0001, "chart_entries")
    root = str(tmp_path / "summaries")
    files = [r.source_file for r in entries.select("source_file").distinct().collect()]
    first = set(files[: len(files) // 2])
    incremental.store_batch_summaries(entries.where(F.col("source_file").isin(first)), root)
    incremental.store_batch_summaries(entries, root)
    incremental.store_batch_summaries(entries, root)
    stored = incremental.read_batch_summaries(spark, root)
    assert stored.groupBy("source_file", "country", "month").count().where("count > 1").count() == 0
    got = normalize(incremental.report_from_summaries(stored).collect(), 9)
    assert got == normalize(monthly_chart_report(entries).collect(), 9)


def test_upsert_day_by_day_equals_all_at_once_and_reruns_are_noops(spark, tmp_path, sf0001):
    entries = read_table(spark, sf0001, "chart_entries")
    days = sorted(r.d for r in entries.select(F.to_date("received_at").alias("d")).distinct().collect())
    stepwise = str(tmp_path / "stepwise")
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    for cut in (cut1, cut2, days[-1]):
        incremental.upsert_increments(entries.where(F.to_date("received_at") <= cut), stepwise)
    v = incremental.upsert_increments(entries, stepwise)
    assert v == incremental.latest_version(spark, stepwise) == 3
    once = str(tmp_path / "once")
    incremental.upsert_increments(entries, once)
    a = normalize(incremental.read_report_table(spark, stepwise).collect(), 9)
    b = normalize(incremental.read_report_table(spark, once).collect(), 9)
    assert a == b
    report = monthly_chart_report(entries).join(
        charted_rows(entries).groupBy("country", month_bucket("snapshot_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows")), KEYS)
    assert a == normalize(report.collect(), 9)


def test_an_empty_chart_table_gives_an_empty_report(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "chart_entries").limit(0).write.parquet(f"{tmp_path}/chart_entries.parquet")
    report = incremental.monthly_chart_report_upsert_job(spark, str(tmp_path))
    assert report.columns == [*KEYS, "top_name", "max_score", "avg_score", "n_rows"]
    assert report.count() == 0


@pytest.mark.parametrize("most_named", [1000, 0])
def test_rows_of_listed_batches(spark, monkeypatch, most_named):
    monkeypatch.setattr(batches, "NAMED_BATCHES", most_named)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("a", 4)], "batch string, n int")
    listing = spark.createDataFrame([("a",), ("a",), ("c",), ("d",)], "batch string")
    found = batches.rows_of_batches(rows, listing, "batch").select("n").collect()
    assert sorted(r["n"] for r in found) == [1, 3, 4]
    assert batches.rows_of_batches(rows, listing.limit(0), "batch").count() == 0
