"""Corrected charts and turnover against SQL, their laws, and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from chartlex.plans import chart_changes as cc
from chartlex.plans.chart_audits import chart_position_conflicts_job
from chartlex.sources.tables import read_table
from tests.conftest import duck
from tests.helpers import assert_same_rows, normalize


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (cc.daily_chart_corrected_job, cc.DAILY_CHART_CORRECTED_SQL),
    (cc.chart_turnover_job, cc.CHART_TURNOVER_SQL)], ids=["corrected", "turnover"])
def test_job_matches_sql_statement(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base).sql(sql))


def test_corrections_follow_arrival_not_input_order(spark, odd):
    entries = read_table(spark, odd, "chart_entries")
    want = normalize(cc.corrected_charts(entries).collect())
    assert normalize(cc.corrected_charts(entries.union(entries).orderBy("name")).collect()) == want
    conflicts = chart_position_conflicts_job(spark, odd).select(*cc.POSITION)
    alone = cc.corrected_charts(entries).where("n_replaced = 0")
    assert alone.join(conflicts, cc.POSITION).count() == 0


def test_turnover_of_made_up_charts(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("US", day(1), t) for t in "aab"] + [("US", day(2), t) for t in "bcd"] + \
        [("US", day(9), "a"), ("DE", day(2), "b"), (None, day(1), "x"), ("US", None, "x")]
    entries = spark.createDataFrame(rows, "country string, snapshot_date date, track_id string")
    assert sorted(map(tuple, cc.chart_turnover(entries).collect())) == [
        ("DE", day(2), None, 1, None, None, None), ("US", day(1), None, 2, None, None, None),
        ("US", day(2), day(1), 3, 2, 1, 1), ("US", day(9), day(2), 1, 1, 0, 3)]
    assert cc.chart_turnover(entries.limit(0)).count() == 0
