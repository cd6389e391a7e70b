"""Late rows, repeated loads, odd CSV lines and unsafe paths.  All rows here are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from chartlex.operators.aggregates import group_argmax
from chartlex.plans import  incremental, sketches
from chartlex.streaming import jobs

ENTRY = ("country string, snapshot_date string, name string, danceability float, "
         "ingest_seq bigint, received_at string")


def entries(spark, rows):
    return spark.createDataFrame(rows, ENTRY).select(
        "country", F.to_date("snapshot_date").alias("snapshot_date"), "name", "danceability",
        "ingest_seq", F.col("received_at").cast("timestamp_ntz").alias("received_at"))


def put(folder, name, lines):
    path = os.path.join(str(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(x + "\n" for x in lines))
    return path


def chart_line(name, day="2024-01-05", score="0.5"):
    fields = [""] * 25
    fields[1], fields[6], fields[7], fields[13] = name, "GR", day, score
    return ",".join(f'"{f}"' for f in fields)


def test_rows_hours_out_of_order_pass_the_redelivery_filter(spark, tmp_path):
    times = ["12:00", "13:00", "09:00", "13:00", "14:00"]
    landing, out, state = (str(tmp_path / x) for x in ("in", "out", "state"))
    for i, t in enumerate(times):
        df = entries(spark, [("GR", "2024-01-01", "x", 0.5, i % 4, f"2024-01-02 {t}:00")])
        df.write.mode("append").parquet(landing)
        jobs.chart_entries_stream_dedup(spark, landing, out, state, schema=df.schema)
    assert sorted(r["ingest_seq"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3]


def test_late_rows_of_open_months_count_and_nan_spoils_the_mean(spark, tmp_path):
    waves = [[("GR", "2024-01-26", "a", 0.5, 1, None)], [("GR", "2024-01-10", "b", 0.75, 2, None)],
             [("US", "2024-01-11", "c", float("nan"), 3, None), ("US", "2024-01-12", "d", 0.5, 4, None)],
             [("GR", "2024-03-20", "e", 0.5, 5, None)], [("GR", "2024-01-09", "late", 1.0, 6, None)],
             [("GR", "2024-03-21", "f", 0.5, 7, None)]]
    landing, out, state = (str(tmp_path / x) for x in ("in", "out", "state"))
    for wave in waves:
        df = entries(spark, wave)
        df.coalesce(1).write.mode("append").parquet(landing)
        jobs.monthly_chart_report_watermark(spark, landing, out, state, schema=df.schema)
    found = {r["country"]: r for r in spark.read.parquet(out).collect()}
    assert (found["GR"]["top_name"], found["GR"]["avg_score"], found["GR"]["n_rows"]) == ("b", 0.625, 2)
    assert found["US"]["avg_score"] != found["US"]["avg_score"]


def test_a_day_still_filling_waits_for_a_later_upsert(spark, tmp_path):
    rows = [("GR", "2024-01-01", "a", 0.5, 1, "2024-01-02 08:00:00"),
            ("GR", "2024-01-01", "b", 0.25, 2, "2024-01-03 08:00:00")]
    more = [*rows, ("GR", "2024-01-01", "c", 0.75, 3, "2024-01-03 20:00:00")]
    root = str(tmp_path / "report")
    incremental.upsert_increments(entries(spark, rows), root, through="2024-01-02")
    incremental.upsert_increments(entries(spark, more), root, through="2024-01-03")
    row = incremental.read_report_table(spark, root).first()
    assert (row["top_name"], row["avg_score"], row["n_rows"]) == ("c", 0.5, 3)


def test_best_of_negative_scores(spark):
    rows = spark.createDataFrame([("a", -5.0, "x", 1), ("a", -2.0, 'y"', 2), ("b", None, "z", 3)],
                                 "k string, s float, name string, seq long")
    found = group_argmax(rows, ["k"], "s", "name", "seq", floor=None).collect()
    assert {tuple(r) for r in found} == {("a", "y", 2, -2.0), ("b", "", None, None)}


def test_the_empty_token_is_a_word_to_sketches(spark):
    books = spark.createDataFrame([("blank", 1, ""), ("two", 1, "a b"), ("two", 2, "")],
                                  "file_path string, line_no long, value string")
    found = [round(r[-1]) for r in sketches.approx_distinct_words(books).collect()]
    assert sorted(found) == [1, 3, 3]
