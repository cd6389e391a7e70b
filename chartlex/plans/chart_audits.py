"""Quality and coverage figures of the loaded chart table.

Distinct counts are written as two grouped aggregations (first by the group key
plus the counted value, then by the group key), so a market holding a large
share of all rows still spreads its distinct values over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.functions.chart import composite_key, month_bucket, month_prefix, strip_quotes
from chartlex.operators.aggregates import (
    count_by_key,
    group_argmax,
    group_max,
    group_mean,
    merge_counts,
    partial_summary,
)
from chartlex.operators.filters import drop_missing_key
from chartlex.plans.chart_reports import charted_rows, label_months, month_start
from chartlex.sources.tables import read_table, scratch_path

# Lateness threshold of a chart row: received more than 48 hours after the chart day began.
LATE_AFTER_HOURS = 48
_MICROS_PER_HOUR = 3_600_000_000


def _month() -> F.Column:
    return month_start().alias("month")


def chart_load_audit(entries: DataFrame) -> DataFrame:
    """Per source file: rows, distinct deliveries, copies, arrival window, day range."""
    per_seq = entries.groupBy("source_file", "ingest_seq").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"),
        F.min("snapshot_date").alias("_min_day"), F.max("snapshot_date").alias("_max_day"),
        F.sum(F.when(F.col("country").isNull(), 1).otherwise(0)).alias("_null_country"),
    )
    out = per_seq.groupBy("source_file").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_unique"),
        F.min("_first").alias("first_received"), F.max("_last").alias("last_received"),
        F.min("_min_day").alias("min_day"), F.max("_max_day").alias("max_day"),
        F.sum("_null_country").alias("n_null_country"),
    )
    return out.select("source_file", F.col("n_rows").cast("bigint").alias("n_rows"), "n_unique",
                      (F.col("n_rows") - F.col("n_unique")).cast("bigint").alias("n_copies"),
                      "first_received", "last_received", "min_day", "max_day",
                      F.col("n_null_country").cast("bigint").alias("n_null_country"))


def chart_completeness(entries: DataFrame) -> DataFrame:
    """Per (country, chart day): rows, filled positions, lowest position, gaps below it."""
    per_rank = charted_rows(entries).groupBy("country", "snapshot_date", "daily_rank").agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_rank.groupBy("country", "snapshot_date").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_positions"),
        F.max("daily_rank").alias("max_rank"),
        F.count(F.when(F.col("daily_rank") >= 1, 1)).alias("_in_range"),
    )
    missing = F.greatest(F.col("max_rank"), F.lit(0)).cast("bigint") - F.col("_in_range")
    return out.select("country", "snapshot_date", "n_rows", "n_positions", "max_rank",
                      missing.alias("missing_positions"))


def chart_position_conflicts(entries: DataFrame) -> DataFrame:
    """Positions claimed by more than one different track on the same market and day."""
    keys = ["country", "snapshot_date", "daily_rank"]
    return (charted_rows(entries).groupBy(*keys)
            .agg(F.count_distinct("track_id").alias("n_tracks"),
                 F.count_distinct("source_file").alias("n_files"))
            .where(F.col("n_tracks") > 1))


def late_chart_rows(entries: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per (country, month): rows, rows received late, and the longest delay in hours."""
    day_start = F.col("snapshot_date").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", day_start, F.col("received_at"))
    rows = charted_rows(entries).select("country", _month(), delay.alias("_delay"))
    out = rows.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > late_after_hours * _MICROS_PER_HOUR, 1)).alias("n_late"),
        F.max("_delay").alias("_max"),
    )
    hours = F.floor(F.col("_max") / F.lit(_MICROS_PER_HOUR)).cast("bigint")
    return label_months(out).select("country", "month", "n_rows", "n_late",
                                    hours.alias("max_delay_hours"))


def chart_streaks(entries: DataFrame) -> DataFrame:
    """Longest run of consecutive chart days per (track, country).

    The window runs over one track's distinct chart days in one market, which the
    calendar bounds, however many rows the track has.
    """
    days = charted_rows(entries).select("track_id", "country", "snapshot_date").distinct()
    order = Window.partitionBy("track_id", "country").orderBy("snapshot_date")
    # Consecutive days keep the same difference between day and rank.
    islands = days.withColumn("_island", F.date_sub("snapshot_date", F.row_number().over(order)))
    streaks = islands.groupBy("track_id", "country", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("_len"), F.min("snapshot_date").alias("_start"))
    best = streaks.groupBy("track_id", "country").agg(
        F.min(F.struct((-F.col("_len")).alias("neg"), F.col("_start").alias("start"))).alias("_b"),
        F.count(F.lit(1)).alias("n_streaks"))
    return best.select("track_id", "country", (-F.col("_b.neg")).alias("longest"),
                       F.col("_b.start").alias("streak_start"), "n_streaks")


def track_chart_days(entries: DataFrame) -> DataFrame:
    """Per (track, country): distinct chart days, first and last day, best rank, rows."""
    per_day = charted_rows(entries).groupBy("track_id", "country", "snapshot_date").agg(
        F.min("daily_rank").alias("_best"), F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("track_id", "country").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
        F.min("_best").alias("best_rank"), F.sum("_n").cast("bigint").alias("n_rows"))


def distinct_tracks_per_country_month(entries: DataFrame) -> DataFrame:
    """Exact number of different tracks and of rows per (country, month)."""
    per_track = charted_rows(entries).groupBy("country", _month(), "track_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return label_months(per_track.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("n_tracks"), F.sum("_n").cast("bigint").alias("n_rows")))


def chart_entries_dedup(entries: DataFrame) -> DataFrame:
    """One row per set of identical rows; re-delivered copies share ``ingest_seq``.

    Rows are hashed on all columns (a hash aggregate, no sort), which keeps
    every row that differs from the others in any column.
    """
    cols = ["ingest_seq"] + [c for c in entries.columns if c != "ingest_seq"]
    return entries.select(*cols).distinct()


def write_chart_entries_dedup(entries: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the de-duplicated chart rows as a Parquet table at ``path``.

    By default ``path`` must not exist yet; ``mode="overwrite"`` replaces it.
    """
    chart_entries_dedup(entries).write.mode(mode).parquet(path)


def strip_quotes_rows(entries: DataFrame) -> DataFrame:
    """``(ingest_seq, name_clean)`` once per delivery."""
    return entries.select("ingest_seq", strip_quotes("name").alias("name_clean")).distinct()


def month_bucket_rows(entries: DataFrame) -> DataFrame:
    """``(ingest_seq, snapshot_month, release_month)`` once per delivery."""
    return entries.select(
        "ingest_seq", month_bucket("snapshot_date").alias("snapshot_month"),
        month_prefix("album_release_date").alias("release_month")).distinct()


def composite_key_rows(entries: DataFrame) -> DataFrame:
    """``(ingest_seq, report_key = country_yyyy-MM)`` once per delivery; null if a part is."""
    key = composite_key("country", month_bucket("snapshot_date"))
    return entries.select("ingest_seq", key.alias("report_key")).distinct()


# ---- jobs over the tables folder -------------------------------------------------


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "chart_entries")


def chart_load_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return chart_load_audit(_entries(spark, base))


def chart_completeness_job(spark: SparkSession, base: str) -> DataFrame:
    return chart_completeness(_entries(spark, base))


def chart_position_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return chart_position_conflicts(_entries(spark, base))


def late_chart_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return late_chart_rows(_entries(spark, base))


def chart_streaks_job(spark: SparkSession, base: str) -> DataFrame:
    return chart_streaks(_entries(spark, base))


def track_chart_days_job(spark: SparkSession, base: str) -> DataFrame:
    return track_chart_days(_entries(spark, base))


def distinct_tracks_per_country_month_job(spark: SparkSession, base: str) -> DataFrame:
    return distinct_tracks_per_country_month(_entries(spark, base))


def chart_entries_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicate the chart table, write it, and return the written table."""
    out = scratch_path(spark, "chart_entries_dedup")
    write_chart_entries_dedup(_entries(spark, base), out)
    return spark.read.parquet(out)


def strip_quotes_job(spark: SparkSession, base: str) -> DataFrame:
    return strip_quotes_rows(_entries(spark, base))


def month_bucket_job(spark: SparkSession, base: str) -> DataFrame:
    return month_bucket_rows(_entries(spark, base))


def composite_key_job(spark: SparkSession, base: str) -> DataFrame:
    return composite_key_rows(_entries(spark, base))


def drop_missing_country_job(spark: SparkSession, base: str, drop_empty: bool = False) -> DataFrame:
    return drop_missing_key(_entries(spark, base), "country", drop_empty=drop_empty)


def count_by_key_job(spark: SparkSession, base: str) -> DataFrame:
    return count_by_key(_entries(spark, base), ["track_id", "country"])


def merge_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Partial (track, country) counts per source file, merged into one count table."""
    partial = count_by_key(_entries(spark, base), ["source_file", "track_id", "country"])
    return merge_counts(partial.drop("source_file"), ["track_id", "country"])


def group_max_job(spark: SparkSession, base: str) -> DataFrame:
    return label_months(group_max(charted_rows(_entries(spark, base)), ["country", _month()],
                                  "danceability"))


def group_argmax_job(spark: SparkSession, base: str) -> DataFrame:
    return label_months(group_argmax(charted_rows(_entries(spark, base)), ["country", _month()],
                                     "danceability", "name", "ingest_seq"))


def group_argmax_no_floor_job(spark: SparkSession, base: str) -> DataFrame:
    """Loudest title per market and month; loudness is mostly negative."""
    return label_months(group_argmax(charted_rows(_entries(spark, base)), ["country", _month()],
                                     "loudness", "name", "ingest_seq", floor=None))


def group_mean_job(spark: SparkSession, base: str) -> DataFrame:
    return label_months(group_mean(charted_rows(_entries(spark, base)), ["country", _month()],
                                   "danceability"))


def partial_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Mergeable summary per (source_file, country, month)."""
    return label_months(partial_summary(charted_rows(_entries(spark, base)),
                                        ["source_file", "country", _month()],
                                        "danceability", "name", "ingest_seq"))


# ---- the same results stated in SQL (DuckDB), used to test the jobs ----------------

_CHARTED = "country IS NOT NULL AND snapshot_date IS NOT NULL"
_MONTH = "strftime(snapshot_date, '%Y-%m')"
_POSITIVE = "danceability > 0 AND (isfinite(danceability) OR isinf(danceability))"

CHART_LOAD_AUDIT_SQL = """
SELECT source_file, count(*)::BIGINT AS n_rows, count(DISTINCT ingest_seq)::BIGINT AS n_unique,
       (count(*) - count(DISTINCT ingest_seq))::BIGINT AS n_copies,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(snapshot_date) AS min_day, max(snapshot_date) AS max_day,
       count(*) FILTER (WHERE country IS NULL)::BIGINT AS n_null_country
FROM chart_entries GROUP BY source_file"""

CHART_COMPLETENESS_SQL = f"""
SELECT country, snapshot_date, count(*)::BIGINT AS n_rows,
       count(DISTINCT daily_rank)::BIGINT AS n_positions, max(daily_rank) AS max_rank,
       (greatest(max(daily_rank), 0)
        - count(DISTINCT daily_rank) FILTER (WHERE daily_rank >= 1))::BIGINT AS missing_positions
FROM chart_entries WHERE {_CHARTED} GROUP BY country, snapshot_date"""

CHART_POSITION_CONFLICTS_SQL = f"""
SELECT country, snapshot_date, daily_rank, count(DISTINCT track_id)::BIGINT AS n_tracks,
       count(DISTINCT source_file)::BIGINT AS n_files
FROM chart_entries WHERE {_CHARTED}
GROUP BY country, snapshot_date, daily_rank HAVING count(DISTINCT track_id) > 1"""

LATE_CHART_ROWS_SQL = f"""
SELECT country, {_MONTH} AS month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(snapshot_date::TIMESTAMP)
                              > 48 * 3600000000)::BIGINT AS n_late,
       floor(max(epoch_us(received_at) - epoch_us(snapshot_date::TIMESTAMP))
             / 3600000000)::BIGINT AS max_delay_hours
FROM chart_entries WHERE {_CHARTED} GROUP BY ALL"""

CHART_STREAKS_SQL = f"""
WITH days AS (SELECT DISTINCT track_id, country, snapshot_date FROM chart_entries WHERE {_CHARTED}),
islands AS (
  SELECT track_id, country, snapshot_date,
         snapshot_date - (row_number() OVER (PARTITION BY track_id, country
                                            ORDER BY snapshot_date))::INTEGER AS grp
  FROM days),
streaks AS (
  SELECT track_id, country, grp, count(*)::INTEGER AS len, min(snapshot_date) AS start
  FROM islands GROUP BY ALL)
SELECT track_id, country, max(len) AS longest, arg_min(start, (-len, start)) AS streak_start,
       count(*)::BIGINT AS n_streaks
FROM streaks GROUP BY track_id, country"""

TRACK_CHART_DAYS_SQL = f"""
SELECT track_id, country, count(DISTINCT snapshot_date)::BIGINT AS n_days,
       min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       min(daily_rank) AS best_rank, count(*)::BIGINT AS n_rows
FROM chart_entries WHERE {_CHARTED} GROUP BY track_id, country"""

DISTINCT_TRACKS_PER_COUNTRY_MONTH_SQL = f"""
SELECT country, {_MONTH} AS month, count(DISTINCT track_id)::BIGINT AS n_tracks,
       count(*)::BIGINT AS n_rows
FROM chart_entries WHERE {_CHARTED} GROUP BY ALL"""

CHART_ENTRIES_DEDUP_SQL = "SELECT DISTINCT ingest_seq, * EXCLUDE (ingest_seq) FROM chart_entries"

STRIP_QUOTES_SQL = """
SELECT DISTINCT ingest_seq, replace(name, '"', '') AS name_clean FROM chart_entries"""

MONTH_BUCKET_SQL = f"""
SELECT DISTINCT ingest_seq, {_MONTH} AS snapshot_month,
       left(album_release_date, 7) AS release_month
FROM chart_entries"""

COMPOSITE_KEY_SQL = f"""
SELECT DISTINCT ingest_seq, country || '_' || {_MONTH} AS report_key FROM chart_entries"""

DROP_MISSING_COUNTRY_SQL = "SELECT * FROM chart_entries WHERE country IS NOT NULL"

COUNT_BY_KEY_SQL = """
SELECT track_id, country, count(*)::BIGINT AS n FROM chart_entries GROUP BY track_id, country"""

MERGE_COUNTS_SQL = f"""
SELECT track_id, country, sum(n)::BIGINT AS n
FROM (SELECT source_file, track_id, country, count(*) AS n FROM chart_entries GROUP BY ALL)
GROUP BY track_id, country"""

GROUP_MAX_SQL = f"""
SELECT country, {_MONTH} AS month,
       coalesce(max(danceability) FILTER (WHERE {_POSITIVE}), 0)::FLOAT AS max_score,
       max(danceability) FILTER (WHERE isfinite(danceability) OR isinf(danceability))::FLOAT AS true_max
FROM chart_entries WHERE {_CHARTED} GROUP BY ALL"""

GROUP_ARGMAX_SQL = f"""
SELECT country, {_MONTH} AS month,
       coalesce(arg_min(replace(name, '"', ''), (-danceability, ingest_seq, replace(name, '"', '')))
                FILTER (WHERE {_POSITIVE}), '') AS top_name,
       arg_min(ingest_seq, (-danceability, ingest_seq, replace(name, '"', '')))
                FILTER (WHERE {_POSITIVE}) AS top_seq
FROM chart_entries WHERE {_CHARTED} GROUP BY ALL"""

GROUP_MEAN_SQL = f"""
SELECT country, {_MONTH} AS month, avg(danceability::DOUBLE) AS avg_score,
       count(danceability)::BIGINT AS n_scores
FROM chart_entries WHERE {_CHARTED} GROUP BY ALL"""


def _summary_sql(batch: str) -> str:
    return f"""
SELECT {batch}country, {_MONTH} AS month,
       coalesce(arg_min(replace(name, '"', ''), (-danceability, ingest_seq, replace(name, '"', '')))
                FILTER (WHERE {_POSITIVE}), '') AS top_name,
       arg_min(ingest_seq, (-danceability, ingest_seq, replace(name, '"', '')))
                FILTER (WHERE {_POSITIVE}) AS top_seq,
       coalesce(max(danceability) FILTER (WHERE {_POSITIVE}), 0)::FLOAT AS max_score,
       sum(danceability::DOUBLE) AS total, count(danceability)::BIGINT AS n"""


PARTIAL_SUMMARY_SQL = _summary_sql("source_file, ") + f"""
FROM chart_entries WHERE {_CHARTED} GROUP BY ALL"""

MERGED_SUMMARY_SQL = _summary_sql("") + f""",
       sum(danceability::DOUBLE) / nullif(count(danceability), 0) AS avg_score
FROM chart_entries WHERE {_CHARTED} GROUP BY ALL"""
