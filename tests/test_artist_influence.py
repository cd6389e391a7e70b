"""Influence of artists against the exact solution of its equations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from chartlex.plans.artist_influence import artist_influence, artist_influence_job, collaborations
from chartlex.sources.tables import read_table


def exact_influence(rows):
    """``{artist: (partners, influence)}`` by solving the linear equations."""
    tracks = defaultdict(set)
    for track, artists in rows:
        names = {name for name in (artists or "").split(", ") if name}
        for a in names:
            for b in names - {a}:
                tracks[a, b].add(track)
    names = sorted({a for a, _ in tracks})
    place = {a: i for i, a in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for (a, b), common in tracks.items():
        weights[place[a], place[b]] = len(common)
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0),
                             np.full(len(names), 0.15 / len(names)))
    return {a: (int((weights[i] > 0).sum()), solved[i]) for a, i in place.items()}


def assert_influence(found, want):
    rows = {r["artist"]: (r["n_partners"], r["influence"]) for r in found.collect()}
    assert rows.keys() == want.keys()
    assert all(rows[a][0] == want[a][0] for a in want)
    assert max(abs(rows[a][1] / want[a][1] - 1) for a in want) < 1e-4
    assert sum(v for _, v in rows.values()) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_influence_solves_its_equations(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = read_table(spark, base, "chart_entries").select("track_id", "artists").distinct().collect()
    assert_influence(artist_influence_job(spark, base), exact_influence(rows))


def test_influence_of_made_up_artists(spark):
    rows = [("t1", "A, B"), ("t1", "B, A"), ("t2", "A, B, A"), ("t3", "A, C"), ("t4", "D, E, , F"),
            ("t5", "G"), ("t6", None), ("t7", ""), *[(f"h{i}", f"A, x{i}") for i in range(40)]]
    entries = spark.createDataFrame(rows, "track_id string, artists string")
    assert_influence(artist_influence(collaborations(entries)), exact_influence(rows))
    assert artist_influence(collaborations(entries.where("track_id = 't5'"))).count() == 0
