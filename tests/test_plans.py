"""Physical plans: pushed filters, pruned columns, partial aggregation, one shuffle, no Python."""

from __future__ import annotations

import contextlib
import io
import re

from chartlex.plans import chart_reports, market_reports, word_counts
from chartlex.sources.tables import read_table


def plan_of(df, mode: str = "simple") -> str:
    """The text that ``df.explain`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_monthly_report_plan(spark, sf0001):
    plan = plan_of(chart_reports.monthly_chart_report(read_table(spark, sf0001, "chart_entries")))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(snapshot_date)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == \
        ["country", "danceability", "ingest_seq", "name", "snapshot_date"]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan and "partial_avg" in plan
    assert "Python" not in plan


def test_word_count_combines_before_shuffle(spark, sf0001):
    plan = plan_of(word_counts.word_count(read_table(spark, sf0001, "corpus_lines")))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan and "Generate" in plan and "Python" not in plan


def test_top_titles_limits_each_group_before_the_shuffle(spark, sf0001):
    df = chart_reports.top_titles_per_market_month(read_table(spark, sf0001, "chart_entries"))
    assert "WindowGroupLimit" in plan_of(df, "formatted")


def test_artist_report_moves_rows_once_and_then_sums(spark, sf0001):
    plan = plan_of(market_reports.artist_chart_report(read_table(spark, sf0001, "chart_entries")))
    assert plan.count("Exchange hashpartitioning") == 2
