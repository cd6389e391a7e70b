"""Play-count reports against a plain-Python version, on the shipped tables and made-up lines."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from chartlex.plans.play_reports import counted_plays, play_weighted_report, play_weighted_report_job
from chartlex.sources.tables import read_table
from tests.helpers import normalize


def plain_fields(line):
    """Split where an even number of quotes follows the comma."""
    fields, start = [], 0
    for i, c in enumerate(line):
        if c == "," and line.count('"', i) % 2 == 0:
            fields.append(line[start:i])
            start = i + 1
    fields.append(line[start:])
    return [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def plain_report(lines, entries):
    last = {}
    for track, seq, score in entries:
        if track not in last or seq > last[track][0]:
            last[track] = (seq, score)
    groups = defaultdict(list)
    for text in lines:
        for line in re.split("\r\n|\r|\n", text):
            f = plain_fields(line)
            if len(f) < 5 or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", f[0]) \
                    or not re.fullmatch("[0-9]{1,9}", f[4]):
                continue
            try:
                dt.date.fromisoformat(f[0])
            except ValueError:
                continue
            score = last.get(f[2], (0, None))[1]
            groups[f[1], f[0][:7]].append((int(f[4]), score if score is not None and math.isfinite(score) else None))
    out = []
    for key, rows in groups.items():
        scored = sum(n for n, s in rows if s is not None)
        total = math.fsum(n * s for n, s in rows if s is not None)
        out.append((*key, sum(n for n, _ in rows), scored, total / scored if scored else None))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_equals_the_plain_version(spark, request, folder):
    base = request.getfixturevalue(folder)
    lines = [r[0] for r in read_table(spark, base, "play_csv_lines").select("line").collect()]
    entries = read_table(spark, base, "chart_entries").select("track_id", "ingest_seq", "danceability")
    got = play_weighted_report_job(spark, base)
    assert got.columns == ["market", "month", "plays", "scored_plays", "avg_score"]
    assert normalize(got.collect(), 10) == normalize(plain_report(lines, entries.collect()), 10)


# Made-up lines: bad dates and plays, quotes without a partner, line ends inside.
LINES = [
    "2024-02-29,US,a,t,10,1", "2023-02-29,US,a,t,10,1", '2024-02-01,US,a,"x, y",5,1\r',
    '2024-02-01,US,b,Song 12",7,1', "2024-02-01,US,none,t,1,1", "2024-02-01,,a,t,0,1",
    "2024-02,US,a,t,9,1", "2024-02-01,US,a,t, 9,1", "2024-02-01,US,a,t,1234567890,1",
    "2024-02-01,US,a,t,٣,1", "2024-02-01,US,a,t", "2024-02-01,US,a,t,3", "", "\r",
    "2024-02-01,US,A,t,2,1\r2024-03-01,US,a,t,4,1",
]
ENTRIES = [("a", 1, 0.9), ("a", 5, 0.5), ("a", 3, None), ("b", 2, 0.7), ("b", 9, float("nan"))]


def test_odd_lines(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string").repartition(3)
    entries = spark.createDataFrame(ENTRIES, "track_id string, ingest_seq long, danceability float")
    got = play_weighted_report(counted_plays(lines), entries).collect()
    assert normalize(got) == normalize(plain_report(LINES, ENTRIES))
    assert ("US", "2024-02", 21, 18, 0.5) in [tuple(r) for r in got]
    assert play_weighted_report(counted_plays(lines.limit(0)), entries).collect() == []


def test_charting_more_often_changes_nothing(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    entries = spark.createDataFrame(ENTRIES, "track_id string, ingest_seq long, danceability float")
    plays = counted_plays(lines)
    assert normalize(play_weighted_report(plays, entries).collect()) == \
        normalize(play_weighted_report(plays, entries.union(entries)).collect())
