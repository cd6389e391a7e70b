"""Streams resume from their checkpoint and end where the batch jobs do."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from chartlex.plans.chart_reports import monthly_chart_report
from chartlex.plans.word_counts import word_count
from chartlex.sources.tables import read_table
from chartlex.streaming import jobs
from tests.helpers import normalize


def stage_batches(df, folder, order_col, batches):
    """Write ``df`` as ``batches`` Parquet files, one after another, in ``order_col`` order."""
    keyed = df.withColumn("_b", F.ntile(batches).over(Window.orderBy(order_col)))
    out = []
    for b in range(1, batches + 1):
        path = os.path.join(folder, f"batch-{b:03d}")
        keyed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def land(parts, landing):
    """Copy the Parquet files of staged batches into the watched folder, in order."""
    os.makedirs(landing, exist_ok=True)
    for p in parts:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))


def test_word_count_stream_resumes(spark, tmp_path, sf0001):
    corpus = read_table(spark, sf0001, "corpus_lines")
    parts = stage_batches(corpus, str(tmp_path / "staged"), "line_no", 4)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(parts[:2], landing)
    jobs.word_count_stream(spark, landing, out, ck, schema=corpus.schema)
    partial = spark.read.parquet(out).count()
    land(parts[2:], landing)
    jobs.word_count_stream(spark, landing, out, ck, schema=corpus.schema)
    jobs.word_count_stream(spark, landing, out, ck, schema=corpus.schema)
    got = normalize(spark.read.parquet(out).collect())
    assert partial > 0
    assert got == normalize(word_count(corpus).collect())


def test_chart_report_stream_and_dedup_stream_resume(spark, tmp_path, odd):
    entries = read_table(spark, odd, "chart_entries")
    parts = stage_batches(entries, str(tmp_path / "staged"), "received_at", 4)
    landing = str(tmp_path / "in")
    report, report_ck = str(tmp_path / "report"), str(tmp_path / "report_ck")
    once, once_ck = str(tmp_path / "once"), str(tmp_path / "once_ck")
    for chunk in (parts[:1], parts[1:3], parts[3:]):
        land(chunk, landing)
        jobs.monthly_chart_report_stream(spark, landing, report, report_ck, schema=entries.schema)
        jobs.chart_entries_stream_dedup(spark, landing, once, once_ck, schema=entries.schema)
    assert normalize(spark.read.parquet(report).collect(), 9) == \
        normalize(monthly_chart_report(entries).collect(), 9)
    passed = spark.read.parquet(once)
    assert passed.count() == entries.select("ingest_seq").distinct().count()
    assert normalize(passed.collect()) == normalize(entries.distinct().collect())


def test_passed_numbers_are_kept_on_disk(spark, tmp_path, odd):
    entries = read_table(spark, odd, "chart_entries")
    land(stage_batches(entries, str(tmp_path / "staged"), "received_at", 1), str(tmp_path / "in"))
    query = jobs.chart_entries_stream_dedup(spark, str(tmp_path / "in"), str(tmp_path / "out"),
                                            str(tmp_path / "ck"), schema=entries.schema)
    assert any(m.startswith("rocksdb") for m in query.lastProgress.stateOperators[0].customMetrics)


@pytest.mark.parametrize("job", [jobs.monthly_chart_report_watermark,
                                 jobs.monthly_chart_report_stream])
def test_report_state_has_no_more_parts_than_the_cores_need(spark, tmp_path, odd, job):
    entries = read_table(spark, odd, "chart_entries")
    land(stage_batches(entries, str(tmp_path / "staged"), "received_at", 1), str(tmp_path / "in"))
    most, before = 2 * spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 5))
    try:
        query = job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"),
                    schema=entries.schema)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == most


def test_watermark_report_closes_months_and_drops_late_rows(spark, tmp_path):
    schema = ("country string, snapshot_date string, name string, danceability float, "
              "ingest_seq bigint, received_at timestamp_ntz")
    waves = [
        [("GR", "2024-01-10", "Jan", 0.5, 1), ("GR", "2024-01-20", "Jan2", 0.75, 2)],
        [("GR", "2024-02-20", "Feb", 0.25, 3)],
        [("GR", "2024-01-25", "TooLate", 1.0, 4), ("GR", "2024-02-21", "Feb2", 0.5, 5)],
        [("GR", "2024-04-01", "Apr", 0.5, 6)],
    ]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, wave in enumerate(waves):
        rows = [(c, d, n, s, q, None) for c, d, n, s, q in wave]
        df = spark.createDataFrame(rows, schema).withColumn("snapshot_date", F.to_date("snapshot_date"))
        df.coalesce(1).write.parquet(os.path.join(str(tmp_path / "staged"), str(i)))
        land([os.path.join(str(tmp_path / "staged"), str(i))], landing)
        jobs.monthly_chart_report_watermark(spark, landing, out, ck, lateness="7 days",
                                            schema=df.schema)
    got = {(r.country, r.month): (r.top_name, r.max_score, r.avg_score, r.n_rows)
           for r in spark.read.parquet(out).collect()}
    assert got == {("GR", "2024-01"): ("Jan2", 0.75, 0.625, 2),
                   ("GR", "2024-02"): ("Feb2", 0.5, 0.375, 2)}


def test_stream_stopped_mid_run_resumes_to_the_same_result(spark, tmp_path, sf0001):
    import time

    corpus = read_table(spark, sf0001, "corpus_lines")
    parts = stage_batches(corpus, str(tmp_path / "staged"), "line_no", 6)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(parts, landing)
    query = jobs.word_count_stream(spark, landing, out, ck, schema=corpus.schema,
                                   available_now=False, interval="200 milliseconds")
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None
                                      or query.lastProgress.get("batchId", -1) < 1):
        time.sleep(0.2)
    query.stop()
    jobs.word_count_stream(spark, landing, out, ck, schema=corpus.schema)
    assert normalize(spark.read.parquet(out).collect()) == normalize(word_count(corpus).collect())
