"""Reports across markets: which ones share their tracks, and how far each artist reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.plans.chart_reports import charted_rows, label_months, month_start
from chartlex.sources.tables import read_table


def market_similarity(entries: DataFrame) -> DataFrame:
    """Share of charting tracks that two markets have in common, per month.

    One row per pair of markets with a common track; ``similarity`` is ``n_shared`` divided
    by ``n_union``.  The all-market chart (``""``) is left out.  Tracks that charted in the same
    markets are counted first, so that pairs are formed once per set of markets and not once
    per track: hits that chart everywhere share one set.
    """
    markets = F.array_sort(F.collect_set("country"))
    sets = (charted_rows(entries).where("country <> ''")
            .groupBy(month_start().alias("month"), "track_id").agg(markets.alias("_markets"))
            .groupBy("month", "_markets").agg(F.count("*").alias("_n")))
    # Each market is also paired with itself, which gives its number of tracks.
    pairs = F.flatten(F.transform("_markets", lambda a, i: F.transform(
        F.slice("_markets", i + 1, F.size("_markets")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    common = (sets.select("month", "_n", F.explode(pairs).alias("_pair"))
              .groupBy("month", "_pair.a", "_pair.b").agg(F.sum("_n").alias("n_shared")))
    # Bounded by months and pairs of markets.
    size = common.where("a = b").select("month", "a", F.col("n_shared").alias("_size"))
    sized = (common.where("a <> b")
             .join(size.withColumnRenamed("_size", "_size_a"), ["month", "a"])
             .join(size.select("month", F.col("a").alias("b"), F.col("_size").alias("_size_b")),
                   ["month", "b"]))
    union = F.col("_size_a") + F.col("_size_b") - F.col("n_shared")
    return label_months(sized.select(
        "month", F.col("a").alias("market_a"), F.col("b").alias("market_b"), "n_shared",
        union.alias("n_union"), (F.col("n_shared") / union).alias("similarity")))


def artist_chart_report(entries: DataFrame) -> DataFrame:
    """Chart entries, tracks, markets and best position per artist and month.

    Every different name in ``artists`` is credited with the whole row.  Copies of a delivered
    row count once.  Rows are shuffled once, by track and month: copies go, entries are added up
    and tracks are told apart within those parts, so only sums per artist and month move again.
    """
    # The calendar and the number of markets bound the rows of a track in a month.
    rows = (charted_rows(entries)
            .select("ingest_seq", month_start().alias("month"), "artists", "track_id", "country", "daily_rank")
            .repartition("month", "track_id").dropDuplicates(["month", "track_id", "ingest_seq"]))
    sums = rows.groupBy("month", "track_id", "country", "artists").agg(
        F.count("*").alias("_n"), F.min("daily_rank").alias("_best"))
    names = F.array_distinct(F.filter(F.split("artists", ", "), lambda name: name != ""))
    credited = sums.select(F.explode(names).alias("artist"), "month", "track_id", "country", "_n", "_best")
    # A set of markets is small; only tracks need a distinct count.
    return label_months(credited.groupBy("artist", "month").agg(
        F.sum("_n").alias("n_entries"), F.count_distinct("track_id").alias("n_tracks"),
        F.size(F.collect_set(F.nullif("country", F.lit("")))).cast("long").alias("n_markets"),
        F.min("_best").alias("best_rank")))


def hit_origins(entries: DataFrame) -> DataFrame:
    """How often tracks of several markets began in each market, and how late it usually is.

    A track's delay in a market is the days since its first chart day anywhere.  The window
    holds one row per market of a track, and the median counts equal delays together.
    """
    entered = (charted_rows(entries).where("country <> ''").groupBy("track_id", "country")
               .agg(F.min("snapshot_date").alias("_entered")))
    track = Window.partitionBy("track_id")
    spread = entered.select(
        "country", F.date_diff("_entered", F.min("_entered").over(track)).alias("_delay"),
        F.count("*").over(track).alias("_markets")).where("_markets > 1")
    return spread.groupBy("country").agg(
        F.count("*").alias("n_tracks"), F.count_if(F.col("_delay") == 0).alias("n_first"),
        F.median("_delay").alias("median_delay"))


# ---- jobs over the tables folder -------------------------------------------------


def hit_origins_job(spark: SparkSession, base: str) -> DataFrame:
    """Markets that spot hits first."""
    return hit_origins(read_table(spark, base, "chart_entries"))


def market_similarity_job(spark: SparkSession, base: str) -> DataFrame:
    """Markets that chart the same tracks, per month."""
    return market_similarity(read_table(spark, base, "chart_entries"))


def artist_chart_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Chart success per artist and month."""
    return artist_chart_report(read_table(spark, base, "chart_entries"))


# ---- the same results stated in SQL (DuckDB), used to test the jobs ----------------

MARKET_SIMILARITY_SQL = """
WITH tracks AS (
    SELECT DISTINCT strftime(snapshot_date, '%Y-%m') AS month, country, track_id
    FROM chart_entries WHERE snapshot_date IS NOT NULL AND country <> ''),
sizes AS (SELECT month, country, count(*) AS n FROM tracks GROUP BY month, country),
shared AS (
    SELECT a.month, a.country AS market_a, b.country AS market_b, count(*) AS n_shared
    FROM tracks a JOIN tracks b ON a.month = b.month AND a.track_id = b.track_id
                               AND a.country < b.country
    GROUP BY ALL)
SELECT s.month, market_a, market_b, n_shared, a.n + b.n - n_shared AS n_union,
       n_shared / (a.n + b.n - n_shared) AS similarity
FROM shared s JOIN sizes a ON a.month = s.month AND a.country = market_a
              JOIN sizes b ON b.month = s.month AND b.country = market_b
"""

HIT_ORIGINS_SQL = """
WITH entered AS (
    SELECT track_id, country, min(snapshot_date) AS day FROM chart_entries
    WHERE snapshot_date IS NOT NULL AND country <> '' GROUP BY track_id, country),
spread AS (
    SELECT country, day - min(day) OVER track AS delay, count(*) OVER track AS markets
    FROM entered WINDOW track AS (PARTITION BY track_id))
SELECT country, count(*) AS n_tracks, count(*) FILTER (WHERE delay = 0) AS n_first,
       median(delay) AS median_delay
FROM spread WHERE markets > 1 GROUP BY country
"""

ARTIST_CHART_REPORT_SQL = """
WITH credited AS (
    SELECT *, strftime(snapshot_date, '%Y-%m') AS month,
           unnest(list_distinct(string_split(artists, ', '))) AS artist
    FROM chart_entries WHERE country IS NOT NULL AND snapshot_date IS NOT NULL)
SELECT artist, month, count(DISTINCT ingest_seq) AS n_entries,
       count(DISTINCT track_id) AS n_tracks, count(DISTINCT nullif(country, '')) AS n_markets,
       min(daily_rank) AS best_rank
FROM credited WHERE artist <> ''
GROUP BY artist, month
"""
