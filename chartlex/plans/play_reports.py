"""Reports that weigh tracks by how often they were played, from a feed of play counts.

Play-count files have no header and six fields a line.  They name tracks by the code that
charts use, so audio scores come from the chart table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.functions.text import drop_final_empty, split_at_line_breaks
from chartlex.plans.chart_reports import charted_rows, label_months, month_start
from chartlex.sources.csv import chart_fields_text
from chartlex.sources.tables import read_table

#: The fields of a play-count line, in file order.
PLAY_FIELDS = ["play_date", "market", "track_id", "title", "plays", "listeners"]


def counted_plays(lines: DataFrame, line: str = "line") -> DataFrame:
    """``play_date``, ``market``, ``track_id`` and ``plays`` of every usable play-count line.

    A line is usable if its date is a real ``yyyy-MM-dd`` day and its plays are 1 to 9
    digits; later fields do not matter.  A CR inside a line ends it, as it does in a file.
    """
    parts = lines.select(F.when(F.col(line).contains("\r"), split_at_line_breaks(line))
                         .otherwise(F.array(line)).alias("_parts"))
    fields = chart_fields_text(parts.select(F.explode("_parts").alias("line")), fields=PLAY_FIELDS)
    dated = F.col("play_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    whole = F.col("plays").rlike(r"\A[0-9]{1,9}\z")
    return fields.where(dated & whole).select(
        F.col("play_date").try_cast("date").alias("play_date"), "market", "track_id",
        F.col("plays").try_cast("long").alias("plays")).where("play_date IS NOT NULL")


def latest_scores(entries: DataFrame, score: str = "danceability") -> DataFrame:
    """``track_id`` and ``score`` as of each track's last loaded chart row; only finite scores."""
    value = F.col("score")
    return (entries.groupBy("track_id").agg(F.max_by(score, "ingest_seq").alias("score"))
            .where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))))


def play_weighted_report(plays: DataFrame, entries: DataFrame,
                         score: str = "danceability") -> DataFrame:
    """Mean score per market and month, every play counting once.

    ``plays`` adds up all plays, ``scored_plays`` those of tracks with a score.  Plays are
    added up per market, month and track before the join, so a track that is played
    everywhere brings one row per market and month, not one per line.
    """
    per_track = plays.groupBy("market", month_start("play_date").alias("month"), "track_id").agg(
        F.sum("plays").alias("plays"))
    known = per_track.join(latest_scores(entries, score), "track_id", "left")
    scored = F.when(F.col("score").isNotNull(), F.col("plays"))
    report = known.groupBy("market", "month").agg(
        F.sum("plays").alias("plays"), F.coalesce(F.sum(scored), F.lit(0)).alias("scored_plays"),
        F.sum(scored * F.col("score").cast("double")).alias("_total"))
    return label_months(report.select(
        "market", "month", "plays", "scored_plays",
        F.try_divide("_total", "scored_plays").alias("avg_score")))


def chart_play_reconciliation(plays: DataFrame, entries: DataFrame) -> DataFrame:
    """Tracks that chart, are played, or both, per market and month.

    ``chart_days`` and ``best_rank`` are null for tracks that do not chart there, ``plays`` for
    tracks without a usable play-count line.  Both feeds are added up per market, month and
    track before they meet.
    """
    keys = ["market", "month", "track_id"]
    charted = charted_rows(entries).groupBy(
        F.col("country").alias("market"), month_start().alias("month"), "track_id").agg(
        F.size(F.collect_set("snapshot_date")).cast("long").alias("chart_days"),
        F.min("daily_rank").alias("best_rank"))
    played = plays.groupBy("market", month_start("play_date").alias("month"), "track_id").agg(
        F.sum("plays").alias("plays"))
    return label_months(charted.join(played, keys, "full").select(
        *keys, "chart_days", "best_rank", "plays"))


def chart_play_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Compare the chart table with the landed play-count lines."""
    return chart_play_reconciliation(counted_plays(read_table(spark, base, "play_csv_lines")),
                                     read_table(spark, base, "chart_entries"))


def play_weighted_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The play-weighted danceability of the landed play-count lines."""
    return play_weighted_report(counted_plays(read_table(spark, base, "play_csv_lines")),
                                read_table(spark, base, "chart_entries"))
