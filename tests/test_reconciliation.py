"""Hit origins against SQL, and the two feeds compared by plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from chartlex.plans.market_reports import HIT_ORIGINS_SQL, hit_origins, hit_origins_job
from chartlex.plans.play_reports import chart_play_reconciliation_job, counted_plays
from chartlex.sources.tables import read_table
from tests.conftest import duck
from tests.helpers import assert_same_rows, normalize


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hit_origins_match_the_sql_statement(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(hit_origins_job(spark, base), duck(base).sql(HIT_ORIGINS_SQL))
    entries = read_table(spark, base, "chart_entries")
    assert normalize(hit_origins(entries.union(entries)).collect()) == \
        normalize(hit_origins(entries).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconciliation_equals_the_plain_version(spark, request, folder):
    base = request.getfixturevalue(folder)
    days, ranks, plays = defaultdict(set), {}, defaultdict(int)
    rows = read_table(spark, base, "chart_entries").select("country", "snapshot_date", "track_id", "daily_rank")
    for country, day, track, rank in rows.collect():
        if country is not None and day is not None:
            key = (country, f"{day:%Y-%m}", track)
            days[key].add(day)
            ranks[key] = min(rank, ranks.get(key, rank))
    for day, market, track, n in counted_plays(read_table(spark, base, "play_csv_lines")).collect():
        plays[market, f"{day:%Y-%m}", track] += n
    want = [(*k, len(days[k]) if k in ranks else None, ranks.get(k), plays.get(k))
            for k in ranks.keys() | plays.keys()]
    got = chart_play_reconciliation_job(spark, base)
    assert got.columns == ["market", "month", "track_id", "chart_days", "best_rank", "plays"]
    assert normalize(got.collect()) == normalize(want)
