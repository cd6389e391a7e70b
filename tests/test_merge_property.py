"""Generated rows: merging per-batch summaries in any grouping equals the one-pass report."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlex.operators.aggregates import merge_summaries, partial_summary
from chartlex.plans.chart_reports import chart_report
from tests.helpers import normalize

SCORES = st.sampled_from([0.5, 0.5, 0.25, 1.0, 0.0, -0.5, math.nan, None, 5e-4, 0.75])
ROWS = st.lists(
    st.tuples(st.sampled_from(["US", "", " us", "GR"]),
              st.sampled_from([dt.date(2024, 1, 5), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]),
              st.sampled_from(['a', 'b', 'Say "hi"', '"q"', 'é']),
              SCORES, st.integers(0, 6), st.integers(0, 3)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_merged_summaries_equal_one_pass(spark, rows):
    df = spark.createDataFrame(rows, "country string, snapshot_date date, name string, "
                                     "danceability float, ingest_seq bigint, batch int")
    keys = [F.col("country"), F.date_format("snapshot_date", "yyyy-MM").alias("month")]
    want = normalize(chart_report(df, keys).collect(), 9)
    parts = partial_summary(df, ["batch", *keys], "danceability", "name", "ingest_seq")
    flat = merge_summaries(parts.drop("batch"), ["country", "month"])
    nested = merge_summaries(
        [merge_summaries(parts.where("batch < 2").drop("batch"), ["country", "month"]).drop("avg_score"),
         parts.where("batch >= 2").drop("batch")], ["country", "month"])
    for merged in (flat, nested):
        got = merged.select("country", "month", "top_name", "max_score", "avg_score")
        assert normalize(got.collect(), 9) == want
