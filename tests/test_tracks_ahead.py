"""Similar tracks against all distances, and the chart forecast against what happened."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlex.plans import similar_tracks as st
from chartlex.plans.chart_forecast import next_month_hits, next_month_hits_job
from chartlex.plans.sound_groups import track_sounds
from chartlex.sources.tables import read_table
from tests.conftest import duck


def assert_nearest(tracks, found, k):
    """Every track has its k nearest others, in order of distance and id."""
    rows = sorted(map(tuple, tracks.collect()))
    ids, points = [r[0] for r in rows], np.array([r[1:] for r in rows], float).reshape(len(rows), -1)
    got = {}
    for track, rank, other, distance in sorted(map(tuple, found.collect())):
        got.setdefault(track, []).append((rank, other, distance))
    assert len(got) == (len(ids) if len(ids) > 1 else 0)
    place = {t: i for i, t in enumerate(ids)}
    for track, near in got.items():
        far = np.sqrt(((points - points[place[track]]) ** 2).sum(axis=1))
        n = min(k, len(ids) - 1)
        assert [r for r, _, _ in near] == list(range(1, n + 1))
        assert len({o for _, o, _ in near} - {track}) == n
        assert np.allclose([d for _, _, d in near], [far[place[o]] for _, o, _ in near], atol=1e-9)
        assert [(d, o) for _, o, d in near] == sorted((d, o) for _, o, d in near)
        assert np.allclose([d for _, _, d in near], np.sort(np.delete(far, place[track]))[:n], atol=1e-9)


@pytest.mark.parametrize("folder,box", [("sf001", 1000), ("sf001", 44), ("odd", 100)])
def test_similar_tracks_are_the_nearest(spark, request, monkeypatch, folder, box):
    monkeypatch.setattr(st, "BOX_POINTS", box)
    monkeypatch.setattr(st, "SEARCHES_PER_TASK", 50)
    tracks = track_sounds(read_table(spark, request.getfixturevalue(folder), "chart_entries"))
    assert_nearest(tracks, st.similar_tracks(tracks), 10)


def test_similar_tracks_with_equal_sounds(spark, monkeypatch):
    monkeypatch.setattr(st, "SAMPLE", 60)
    rows = [(f"c{i:03d}", 1.0, 2.0) for i in range(60)] + [(f"g{i:03d}", float(i % 11), float(i // 11))
                                                          for i in range(200)]
    tracks = spark.createDataFrame(rows, "track_id string, a double, b double")
    assert_nearest(tracks, st.similar_tracks(tracks, k=3), 3)
    for n in (1, 2):
        few = spark.createDataFrame(rows[-n:], tracks.schema)
        assert_nearest(few, st.similar_tracks(few, k=3), 3)
    assert st.similar_tracks(tracks.limit(0)).count() == 0


def test_similar_tracks_equally_far_go_by_id(spark):
    """A hundred corners are equally far from the centre and from each other."""
    corners = [(f"t{i:03d}", *[float(i == m) for m in range(100)]) for i in range(100)]
    tracks = spark.createDataFrame([("x", *[0.0] * 100), *corners],
                                   ", ".join(["track_id string", *[f"m{m} double" for m in range(100)]]))
    near = {}
    for track, _, other, _ in sorted(map(tuple, st.similar_tracks(tracks, k=3).collect())):
        near.setdefault(track, []).append(other)
    assert near["x"] == ["t000", "t001", "t002"]
    assert near["t099"] == ["x", "t000", "t001"]
    assert near["t000"] == ["x", "t001", "t002"]


def test_nearest_in_leaves_equals_all_distances():
    held = np.random.default_rng(3).normal(size=(3000, 9)) * 5 + 100
    asked, k = held[:1500] + 0.01, 10
    leaves = st._leaves(held)
    assert len(leaves) > 10 and sorted(np.concatenate(leaves)) == list(range(len(held)))
    far = np.sqrt(((asked[:, None] - held[None]) ** 2).sum(axis=2))
    want = np.argsort(far, axis=1, kind="stable")[:, :k + 1]
    reach = np.take_along_axis(far, want, axis=1)[:, -1] * (1 + 1e-9)
    rows, places, found = st._nearest(asked, reach, held, leaves, k)
    assert np.array_equal(rows, np.repeat(np.arange(len(asked)), k + 1))
    assert np.array_equal(places.reshape(want.shape), want)
    assert np.allclose(found, far[rows, places])


def test_forecast_beats_the_average(spark, sf001):
    found = {(r["country"], r["track_id"]): r for r in next_month_hits_job(spark, sf001).collect()}
    want = duck(sf001).sql("""
        WITH months AS (SELECT DISTINCT country, track_id, date_trunc('month', snapshot_date) AS month
                        FROM chart_entries WHERE country IS NOT NULL AND snapshot_date IS NOT NULL),
        latest AS (SELECT max(month) AS month FROM months)
        SELECT country, track_id, EXISTS (FROM months n, latest l WHERE n.month = l.month
               AND n.country = m.country AND n.track_id = m.track_id)
        FROM months m WHERE month = (SELECT month - INTERVAL 1 MONTH FROM latest)""").fetchall()
    assert {(c, t): y for c, t, y in want} == {key: r["charted"] for key, r in found.items()}
    charted = np.array([r["charted"] for r in found.values()], float)
    forecast = np.array([r["probability"] for r in found.values()])
    assert forecast.min() >= 0 and forecast.max() <= 1
    assert ((forecast - charted) ** 2).mean() <= 0.85 * charted.mean() * (1 - charted.mean())


def test_latest_month_does_not_change_the_forecast(spark, sf0001):
    entries = read_table(spark, sf0001, "chart_entries")
    latest = F.col("snapshot_date") >= F.lit(dt.date(2024, 12, 1))
    fewer = entries.where(~F.coalesce(latest, F.lit(False)) | (F.col("snapshot_date") == dt.date(2024, 12, 30)))
    before = {r[:2]: r[2] for r in map(tuple, next_month_hits(entries).collect())}
    after = {r[:2]: r[2] for r in map(tuple, next_month_hits(fewer).collect())}
    assert before.keys() == after.keys()
    assert all(after[key] == pytest.approx(before[key], abs=1e-6) for key in before)


def test_forecast_without_earlier_months(spark):
    rows = [("US", "a", dt.date(2024, 12, 31)), ("US", "b", dt.date(2024, 12, 1)), ("US", "a", dt.date(2025, 1, 1)),
            (None, "b", dt.date(2025, 1, 1)), ("US", "b", None)]
    entries = spark.createDataFrame(rows, "country string, track_id string, snapshot_date date")
    assert sorted(map(tuple, next_month_hits(entries).collect())) == [("US", "a", 0.5, True), ("US", "b", 0.5, False)]
    assert next_month_hits(entries.limit(0)).count() == 0
