"""The report after each day, and the report whose months close by arrival time."""

from __future__ import annotations

import datetime as dt

import pytest

from chartlex.plans import report_history as rh
from chartlex.plans.incremental import monthly_chart_report_upsert_job
from chartlex.sources.schemas import CHART_ENTRIES
from chartlex.sources.tables import read_table, scratch_path
from chartlex.streaming.closing_report import (
    closing_chart_report_stream,
    fold_arrivals,
    read_closed_report,
)
from tests.conftest import duck
from tests.helpers import assert_same_rows, normalize


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_states_match_the_sql_statement(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = rh.monthly_chart_report_upsert_steps_job(spark, base).checkpoint()
    assert_same_rows(got, duck(base).sql(rh.MONTHLY_CHART_REPORT_UPSERT_STEPS_SQL), digits=10)
    last = got.agg({"applied_day": "max"}).first()[0]
    final = got.where(got["applied_day"] == last).drop("applied_day")
    assert normalize(final.collect(), 10) == \
        normalize(monthly_chart_report_upsert_job(spark, base).collect(), 10)


def test_days_are_applied_once_and_in_order(spark, sf0001):
    entries = read_table(spark, sf0001, "chart_entries")
    root = scratch_path(spark, "history-test")
    late = entries.where("received_at >= '2024-06-01'")
    rh.apply_days(late, root)
    want = normalize(rh.report_states(spark, root).collect())
    rh.apply_days(late, root)
    assert normalize(rh.report_states(spark, root).collect()) == want
    with pytest.raises(ValueError, match="comes after"):
        rh.apply_days(entries, root)
    empty = scratch_path(spark, "history-test")
    rh.apply_days(entries.limit(0), empty)
    assert rh.report_states(spark, empty).count() == 0


def test_arriving_rows_are_read_twice(spark, sf0001):
    source, root, checkpoint = (scratch_path(spark, f"closing-{x}") for x in ("in", "out", "state"))
    entries = read_table(spark, sf0001, "chart_entries")
    entries.write.parquet(source)
    query = closing_chart_report_stream(spark, source, root, checkpoint, schema=CHART_ENTRIES,
                                        files_per_batch=None)
    # Once for the late rows with the latest arrival, once for the summaries.
    assert query.lastProgress.numInputRows == 2 * entries.count()
    clock = spark.read.parquet(f"{root}/clock").select("received_at").collect()
    assert clock == entries.agg({"received_at": "max"}).toDF("received_at").collect()


def test_arrivals_of_no_rows_leave_the_clock_unset(spark, sf0001):
    root = scratch_path(spark, "closing-none")
    fold_arrivals(read_table(spark, sf0001, "chart_entries").limit(0), root, "none")
    assert [tuple(r) for r in spark.read.parquet(f"{root}/clock").select("received_at").collect()] == [(None,)]
    assert spark.read.parquet(f"{root}/dropped").count() == spark.read.parquet(f"{root}/summaries").count() == 0


# Made-up chart rows: (market, chart day, arrival, title, score).
ARRIVALS = [
    ("US", "2024-01-31", "2024-02-01 08:00", "a", 0.5), ("US", "2024-01-02", "2024-03-16 23:59:59.999999", "b", 0.9),
    ("US", "2024-01-03", "2024-03-17 00:00", "late", 1.0), ("DE", "2017-05-05", "2024-03-17 01:00", "late", 1.0),
    ("US", "2024-02-01", "2024-03-18 00:00", "open", 0.4), (None, "2024-01-01", "2024-03-19 00:00", "x", 0.1),
    ("US", "2024-01-04", "2024-03-20 00:00", "late", 1.0)]


@pytest.mark.parametrize("rows_per_file,files_per_batch,stops", [(1, 1, False), (7, 1, False), (2, 3, True)])
def test_months_close_by_arrival(spark, rows_per_file, files_per_batch, stops):
    source, root, checkpoint = (scratch_path(spark, f"closing-{x}") for x in ("in", "out", "state"))
    times = [dt.datetime.fromisoformat(r[2]) for r in ARRIVALS]
    rows = [(c, dt.date.fromisoformat(d), t, n, s, i)
            for i, ((c, d, _, n, s), t) in enumerate(zip(ARRIVALS, times))]
    for at in range(0, len(rows), rows_per_file):
        part = spark.createDataFrame(
            rows[at:at + rows_per_file], "country string, snapshot_date date, received_at timestamp_ntz, "
                                         "name string, danceability float, ingest_seq long")
        part.coalesce(1).write.mode("append").parquet(source)
        if stops:
            closing_chart_report_stream(spark, source, root, checkpoint, schema=CHART_ENTRIES,
                                        files_per_batch=files_per_batch)
    closing_chart_report_stream(spark, source, root, checkpoint, schema=CHART_ENTRIES,
                                files_per_batch=files_per_batch)
    found = [tuple(r) for r in read_closed_report(spark, root).collect()]
    assert normalize(found, 6) == normalize([("US", "2024-01", "b", 0.9, 0.7, 2, 2),
                                             ("DE", "2017-05", "", 0.0, None, 0, 1)], 6)
