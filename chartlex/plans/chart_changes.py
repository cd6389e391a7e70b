"""How charts change: corrections of a day's chart, and tracks that come and go between days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.plans.chart_reports import charted_rows
from chartlex.sources.tables import read_table, scratch_path

POSITION = ["country", "snapshot_date", "daily_rank"]
_ENTRY = ["received_at", "ingest_seq", "track_id", "name", "artists", "danceability"]


def corrected_charts(entries: DataFrame) -> DataFrame:
    """The entry that arrived last for each (market, day, position), and how many it replaced.

    The latest ``received_at`` stands, then the highest ``ingest_seq``.  The whole entry is the
    aggregate, so each task sends one entry per position and nothing is joined back.
    ``n_replaced`` counts other reports of the position; copies of one report count once.
    """
    latest = charted_rows(entries).groupBy(*POSITION).agg(
        F.max(F.struct(*_ENTRY)).alias("_last"),
        (F.count_distinct("ingest_seq") - 1).alias("n_replaced"))
    return latest.select(
        *POSITION, *[F.col(f"_last.{c}") for c in _ENTRY[2:] + _ENTRY[:2]], "n_replaced")


def write_corrected_charts(entries: DataFrame, path: str) -> None:
    """Write the corrected charts as a Parquet table at ``path``, which must be new.

    Rows are dealt by market and day, so that a reader of some days opens few files.
    """
    (corrected_charts(entries).repartition("country", "snapshot_date")
     .sortWithinPartitions(*POSITION).write.mode("errorifexists").parquet(path))


def chart_turnover(entries: DataFrame) -> DataFrame:
    """Per market and chart day: tracks that are new, stayed or left since its previous day.

    Each track's own days in a market are put in order, which pairs every day with the track's
    day before it.  A track stayed if that is also the market's previous day.  So a chart is
    never gathered as a whole, and only one count per pair of days goes on.
    """
    track_days = charted_rows(entries).groupBy("country", "track_id").agg(
        F.array_sort(F.collect_set("snapshot_date")).alias("_days"))
    steps = track_days.select("country", F.explode(F.transform("_days", lambda day, i: F.struct(
        day.alias("day"), F.when(i > 0, F.get("_days", i - 1)).alias("before")))).alias("_step"))
    moves = steps.groupBy("country", F.col("_step.day").alias("snapshot_date"),
                          F.col("_step.before").alias("before")).agg(F.count("*").alias("n"))
    # From here on, rows are bounded by markets and pairs of calendar days.
    by_day = moves.groupBy("country", "snapshot_date").agg(
        F.sum("n").alias("n_tracks"),
        F.map_from_entries(F.collect_list(F.when(F.col("before").isNotNull(), F.struct("before", "n"))))
        .alias("_from"))
    market = Window.partitionBy("country").orderBy("snapshot_date")
    compared = by_day.select(
        "*", F.lag("snapshot_date").over(market).alias("previous_day"),
        F.lag("n_tracks").over(market).alias("_previous_tracks"))
    stayed = F.when(F.col("previous_day").isNotNull(),
                    F.coalesce(F.try_element_at("_from", F.col("previous_day")), F.lit(0)))
    return compared.select("*", stayed.alias("n_stayed")).select(
        "country", "snapshot_date", "previous_day", "n_tracks",
        (F.col("n_tracks") - F.col("n_stayed")).alias("n_new"), "n_stayed",
        (F.col("_previous_tracks") - F.col("n_stayed")).alias("n_left"))


# ---- jobs over the tables folder -------------------------------------------------


def daily_chart_corrected_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the corrected daily charts as a table and return it."""
    path = scratch_path(spark, "corrected_charts")
    write_corrected_charts(read_table(spark, base, "chart_entries"), path)
    return spark.read.parquet(path)


def chart_turnover_job(spark: SparkSession, base: str) -> DataFrame:
    """New, staying and leaving tracks per market and chart day."""
    return chart_turnover(read_table(spark, base, "chart_entries"))


# ---- the same results stated in SQL (DuckDB), used to test the jobs ----------------

DAILY_CHART_CORRECTED_SQL = """
SELECT country, snapshot_date, daily_rank, track_id, name, artists, danceability, received_at,
       ingest_seq, n_reports - 1 AS n_replaced
FROM (SELECT *, count(DISTINCT ingest_seq) OVER position AS n_reports,
             row_number() OVER (position ORDER BY received_at DESC, ingest_seq DESC) AS place
      FROM chart_entries
      WHERE country IS NOT NULL AND snapshot_date IS NOT NULL
      WINDOW position AS (PARTITION BY country, snapshot_date, daily_rank))
WHERE place = 1
"""

CHART_TURNOVER_SQL = """
WITH charts AS (
    SELECT DISTINCT country, snapshot_date, track_id FROM chart_entries
    WHERE country IS NOT NULL AND snapshot_date IS NOT NULL),
days AS (
    SELECT country, snapshot_date, count(*) AS n_tracks,
           lag(snapshot_date) OVER market AS previous_day, lag(count(*)) OVER market AS n_previous
    FROM charts GROUP BY country, snapshot_date
    WINDOW market AS (PARTITION BY country ORDER BY snapshot_date)),
stayed AS (
    SELECT d.country, d.snapshot_date, count(*) AS n_stayed
    FROM days d JOIN charts a USING (country, snapshot_date)
    JOIN charts b ON b.country = d.country AND b.snapshot_date = d.previous_day
                 AND b.track_id = a.track_id
    GROUP BY d.country, d.snapshot_date)
SELECT country, snapshot_date, previous_day, n_tracks,
       CASE WHEN previous_day IS NOT NULL THEN n_tracks - coalesce(n_stayed, 0) END AS n_new,
       CASE WHEN previous_day IS NOT NULL THEN coalesce(n_stayed, 0) END AS n_stayed,
       n_previous - coalesce(n_stayed, 0) AS n_left
FROM days LEFT JOIN stayed USING (country, snapshot_date)
"""
