"""Hand-made chart rows: report values and sentences, malformed lines, summary merging."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from chartlex.operators.aggregates import merge_summaries, partial_summary
from chartlex.plans.chart_reports import monthly_chart_report


def chart_line(name: str, country: str, day: str, score: str, n_fields: int = 25,
               quoted: bool = True) -> str:
    fields = ["x"] * n_fields
    for i, v in ((1, name), (6, country), (7, day), (13, score)):
        if i < n_fields:
            fields[i] = v
    if quoted:
        return ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    return ",".join(fields)


# (name, country, chart day, score) -- made-up rows covering ties, NaN, exponents and empty codes.
EDGE_ROWS = [
    ("Zed", "GR", "2024-01-05", "0.75"), ("Abe", "GR", "2024-01-06", "0.75"),
    ("Low", "GR", "2024-01-31", "0.375"), ('Say "hi", ok', "GR", "2024-02-01", "0.5"),
    ("Old", "GR", "2023-01-10", "0.25"), ("Global", "", "2024-01-05", "0.125"),
    ("Zero", "US", "2024-01-05", "0.0"), ("Neg", "US", "2024-01-06", "-0.5"),
    ("Bad", "FR", "2024-01-05", "NaN"), ("Good", "FR", "2024-01-06", "0.5"),
    ("Tiny", "JP", "2024-01-05", "5e-04"), ("Rep", "DE", "2024-01-01", "1.0"),
    ("Rep", "DE", "2024-01-02", "1.0"), ("One", "DE", "2024-01-02", "0.25"),
]

EDGE_REPORT = [
    "DE_2024-01\tsong= Rep , max danceablity= 1.0, average danceability= 0.75",
    "FR_2024-01\tsong= Good , max danceablity= 0.5, average danceability= NaN",
    "GR_2023-01\tsong= Old , max danceablity= 0.25, average danceability= 0.25",
    "GR_2024-01\tsong= Zed , max danceablity= 0.75, average danceability= 0.625",
    "GR_2024-02\tsong= Say hi, ok , max danceablity= 0.5, average danceability= 0.5",
    "JP_2024-01\tsong= Tiny , max danceablity= 5.0E-4, average danceability= 5.0E-4",
    "US_2024-01\tsong=  , max danceablity= 0.0, average danceability= -0.25",
    "_2024-01\tsong= Global , max danceablity= 0.125, average danceability= 0.125",
]


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_report_from_typed_rows(spark):
    rows = [(r[0], r[1], r[2], float(r[3]), i) for i, r in enumerate(EDGE_ROWS)]
    df = spark.createDataFrame(rows, "name string, country string, day string, danceability float, "
                                     "ingest_seq bigint")
    df = df.withColumn("snapshot_date", F.to_date("day"))
    got = {(r.country, r.month): (r.top_name, r.max_score, r.avg_score)
           for r in monthly_chart_report(df).collect()}
    assert got[("GR", "2024-01")] == ("Zed", 0.75, 0.625)
    assert got[("US", "2024-01")] == ("", 0.0, -0.25)
    assert got[("FR", "2024-01")][0:2] == ("Good", 0.5) and got[("FR", "2024-01")][2] != got[("FR", "2024-01")][2]
    assert got[("DE", "2024-01")] == ("Rep", 1.0, 0.75)
    assert got[("", "2024-01")] == ("Global", 0.125, 0.125)


def test_tie_goes_to_lowest_sequence_then_smallest_title(spark):
    df = spark.createDataFrame(
        [("b", "X", "2024-01-01", 0.5, 3), ("a", "X", "2024-01-02", 0.5, 3),
         ("c", "X", "2024-01-03", 0.5, 2), ("d", "X", "2024-01-04", 0.25, 1)],
        "name string, country string, day string, danceability float, ingest_seq bigint",
    ).withColumn("snapshot_date", F.to_date("day"))
    assert monthly_chart_report(df).first().top_name == "c"
    assert monthly_chart_report(df.where("ingest_seq = 3")).first().top_name == "a"


def split_by_quote_parity(line: str) -> list[str]:
    """The chart job's own rule: split at commas followed by an even number of quotes."""
    return re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)


def test_merge_of_summaries_is_a_true_mean(spark):
    rows = [("a", 0.25, 1, 1), ("b", 0.75, 2, 1), ("c", 0.5, 3, 1), ("d", 1.0, 4, 2)]
    df = spark.createDataFrame(rows, "name string, danceability float, ingest_seq bigint, batch int")
    df = df.withColumn("k", F.lit("K"))
    parts = partial_summary(df, ["batch", "k"], "danceability", "name", "ingest_seq")
    by_batch = {r.batch: (r.top_name, r.max_score, r.total, r.n) for r in parts.collect()}
    assert by_batch == {1: ("b", 0.75, 1.5, 3), 2: ("d", 1.0, 1.0, 1)}
    merged = merge_summaries(parts.drop("batch"), ["k"]).first()
    assert (merged.top_name, merged.max_score, merged.total, merged.n, merged.avg_score) == \
        ("d", 1.0, 2.5, 4, 0.625)
    again = merge_summaries([merge_summaries(parts.where("batch = 1").drop("batch"), ["k"]).drop("avg_score"),
                             parts.where("batch = 2").drop("batch")], ["k"]).first()
    assert again.avg_score == 0.625


def test_late_rows_boundary_and_floor(spark):
    import datetime as dt

    from chartlex.plans.chart_audits import late_chart_rows
    day = dt.date(2024, 1, 10)
    start = dt.datetime(2024, 1, 10)
    rows = [("GR", day, start + dt.timedelta(hours=48)),
            ("GR", day, start + dt.timedelta(hours=48, microseconds=1)),
            ("GR", day, start + dt.timedelta(hours=73, minutes=59)),
            ("US", day, start - dt.timedelta(minutes=30))]
    df = spark.createDataFrame(rows, "country string, snapshot_date date, received_at timestamp_ntz")
    got = {r.country: (r.n_rows, r.n_late, r.max_delay_hours) for r in late_chart_rows(df).collect()}
    assert got == {"GR": (3, 2, 73), "US": (1, 0, -1)}


def test_completeness_counts_gaps_below_the_lowest_position(spark):
    import datetime as dt

    from chartlex.plans.chart_audits import chart_completeness
    day = dt.date(2024, 1, 10)
    rows = [("GR", day, 1), ("GR", day, 3), ("GR", day, 3), ("GR", day, 5),
            ("US", day, 0), (None, day, 1), ("FR", None, 2)]
    df = spark.createDataFrame(rows, "country string, snapshot_date date, daily_rank int")
    got = {r.country: (r.n_rows, r.n_positions, r.max_rank, r.missing_positions)
           for r in chart_completeness(df).collect()}
    assert got == {"GR": (4, 3, 5, 2), "US": (1, 1, 0, 0)}
