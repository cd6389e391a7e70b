"""The chart report: per market and period, the most danceable track, the top
score and the row-weighted mean score.

Every variant is one grouped aggregation over the chart rows: Spark computes a
partial result per input split, shuffles only those partial rows by the group
key and finishes the aggregation after the shuffle.  A market that holds a large
share of all rows therefore costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.functions.chart import (
    composite_key,
    month_bucket,
    report_sentence,
    strip_quotes,
)
from chartlex.operators.aggregates import best_row, positive_score, report_from_best
from chartlex.operators.ordering import sort_by_key
from chartlex.sources.sinks import read_key_values, write_key_values
from chartlex.sources.tables import read_table, scratch_path

# Audio scores reported by the all-features report, in report order.
AUDIO_MEASURES = [
    "danceability", "energy", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
]

def month_start(day: str = "snapshot_date") -> Column:
    """First day of the calendar month: a compact grouping key.

    Grouping on this date and writing the ``yyyy-MM`` label only on the
    aggregated rows avoids formatting a date on every input row.
    """
    return F.trunc(F.col(day), "month")


def label_months(df: DataFrame, col: str = "month") -> DataFrame:
    """Replace a month-start date column by its ``yyyy-MM`` label, in place."""
    return df.withColumn(col, month_bucket(col))


def charted_rows(entries: DataFrame) -> DataFrame:
    """Rows that belong to a market chart day: country and snapshot_date known."""
    return entries.where(F.col("country").isNotNull() & F.col("snapshot_date").isNotNull())


def chart_report(rows: DataFrame, keys: list[Column], score: str = "danceability",
                 label: str = "name", seq: str = "ingest_seq",
                 extra: list[Column] | None = None) -> DataFrame:
    """Report per group ``keys``: ``top_name``, ``max_score``, ``avg_score`` (+ ``extra``).

    Positive, non-NaN scores compete for the top (floor 0.0), ties go to the
    lowest ``seq`` and then the smallest title; the mean is over all non-null
    scores, repeats counted, NaN making it NaN.
    """
    s = F.col(score)
    agg = rows.groupBy(*keys).agg(
        best_row(s, seq, strip_quotes(label)).alias("_best"),
        F.avg(s.cast("double")).alias("avg_score"),
        *(extra or []),
    )
    top, _, top_score = report_from_best("_best")
    base = agg.columns[: len(keys)]
    extra_names = agg.columns[len(keys) + 2:]
    return agg.select(*base, top.alias("top_name"), top_score.alias("max_score"),
                      "avg_score", *extra_names)


def monthly_chart_report(entries: DataFrame) -> DataFrame:
    """Report per (country, month) over rows with a market and a chart day."""
    return label_months(chart_report(charted_rows(entries),
                                     [F.col("country"), month_start().alias("month")]))


def weekly_chart_report(entries: DataFrame) -> DataFrame:
    """Report per (country, week_start); weeks run Monday to Sunday."""
    week = F.date_trunc("week", F.col("snapshot_date")).cast("date").alias("week_start")
    return chart_report(charted_rows(entries), [F.col("country"), week])


def yearly_chart_report(entries: DataFrame) -> DataFrame:
    """Report per (country, calendar year)."""
    return chart_report(charted_rows(entries),
                        [F.col("country"), F.year("snapshot_date").alias("year")])


def all_markets_monthly_report(entries: DataFrame) -> DataFrame:
    """Report per month with every market pooled (null and empty codes too)."""
    rows = entries.where(F.col("snapshot_date").isNotNull())
    return label_months(chart_report(rows, [month_start().alias("month")],
                                     extra=[F.count(F.lit(1)).alias("n_rows")]))


def monthly_report_dedup(entries: DataFrame) -> DataFrame:
    """Monthly report after dropping exact re-delivered copies, with ``n_rows``.

    Copies share ``ingest_seq`` and rows that share it are identical, so distinct
    rows of the narrow projection that includes ``ingest_seq`` are exactly the
    distinct rows of the table; only five columns are shuffled to remove them.
    """
    narrow = charted_rows(entries).select(
        "ingest_seq", "country", "snapshot_date", "name", "danceability").distinct()
    return label_months(chart_report(narrow, [F.col("country"), month_start().alias("month")],
                                     extra=[F.count(F.lit(1)).alias("n_rows")]))


def monthly_report_all_features(entries: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Monthly report for each audio score: one row per (country, month, measure).

    All measures are aggregated in a single pass (one shuffle of partial rows),
    and the small result is then unpivoted to one row per measure.
    """
    measures = measures or AUDIO_MEASURES
    rows = charted_rows(entries).withColumn("_title", strip_quotes("name"))
    aggs = []
    for i, m in enumerate(measures):
        aggs.append(best_row(F.col(m), "ingest_seq", "_title").alias(f"_b{i}"))
        aggs.append(F.avg(F.col(m).cast("double")).alias(f"_a{i}"))
    wide = label_months(rows.groupBy("country", month_start().alias("month")).agg(*aggs))
    per_measure = []
    for i, m in enumerate(measures):
        top, _, top_score = report_from_best(f"_b{i}")
        per_measure.append(F.struct(F.lit(m).alias("measure"), top.alias("top_name"),
                                    top_score.alias("max_score"),
                                    F.col(f"_a{i}").alias("avg_score")))
    return (wide.select("country", "month", F.explode(F.array(*per_measure)).alias("_r"))
            .select("country", "month", "_r.measure", "_r.top_name", "_r.max_score",
                    "_r.avg_score"))


def top_titles_per_market_month(entries: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most danceable different tracks per (country, month), ``rank`` 1..k.

    Each track is represented by its best row (highest score, then lowest
    ``ingest_seq``); tracks are ranked by that score, then by the row's
    ``ingest_seq``, then by ``track_id``.  The rank filter lets Spark keep only
    the best ``k`` tracks per group on each task before the shuffle.
    """
    rows = charted_rows(entries).where(positive_score("danceability"))
    per_track = rows.groupBy("country", month_start().alias("month"),
                             "track_id").agg(
        best_row("danceability", "ingest_seq", strip_quotes("name")).alias("_b"))
    order = Window.partitionBy("country", "month").orderBy(
        F.col("_b.neg"), F.col("_b.seq"), F.col("track_id"))
    ranked = per_track.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return label_months(ranked).select("country", "month", F.col("rank").cast("int").alias("rank"), "track_id",
                         F.col("_b.label").alias("top_name"),
                         (-F.col("_b.neg")).cast("float").alias("score"))


def format_report_lines(report: DataFrame) -> DataFrame:
    """``(country, month, line)`` with the chart job's sentence for each report row."""
    return report.select("country", "month",
                         report_sentence("top_name", "max_score", "avg_score").alias("line"))


def report_key_values(report: DataFrame) -> DataFrame:
    """``key = country_month`` and ``value = sentence`` for each report row."""
    return report.select(
        composite_key("country", "month").alias("key"),
        report_sentence("top_name", "max_score", "avg_score").alias("value"),
    )


def write_report_text(report: DataFrame, path: str, single_file: bool = True,
                      inputs: list[str] | None = None) -> None:
    """Write ``key<TAB>sentence`` lines in ascending byte order of the key.

    Earlier output at ``path`` is replaced; a path that overlaps ``inputs`` is refused.
    """
    lines = report_key_values(report).orderBy("key")
    write_key_values(lines, path, "key", "value", single_file=single_file, inputs=inputs)


def sorted_report(report: DataFrame) -> DataFrame:
    """Report rows with their joined key and dense position in key byte order."""
    keyed = report.select(composite_key("country", "month").alias("key"),
                          "top_name", "max_score", "avg_score")
    return sort_by_key(keyed, "key").select("pos", "key", "top_name", "max_score", "avg_score")


# ---- jobs over the tables folder -------------------------------------------------


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "chart_entries")


def monthly_chart_report_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_chart_report(_entries(spark, base))


def weekly_chart_report_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_chart_report(_entries(spark, base))


def yearly_chart_report_job(spark: SparkSession, base: str) -> DataFrame:
    return yearly_chart_report(_entries(spark, base))


def all_markets_monthly_report_job(spark: SparkSession, base: str) -> DataFrame:
    return all_markets_monthly_report(_entries(spark, base))


def monthly_report_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_report_dedup(_entries(spark, base))


def monthly_report_all_features_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_report_all_features(_entries(spark, base))


def format_report_line_job(spark: SparkSession, base: str) -> DataFrame:
    return format_report_lines(monthly_chart_report(_entries(spark, base)))


def sort_by_key_job(spark: SparkSession, base: str) -> DataFrame:
    return sorted_report(monthly_chart_report(_entries(spark, base)))


def monthly_chart_report_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the report as one ordered text file and return its lines read back."""
    out = scratch_path(spark, "monthly_chart_report_text")
    write_report_text(monthly_chart_report(_entries(spark, base)), out, single_file=True,
                      inputs=[f"{base}/chart_entries.parquet"])
    return read_key_values(spark, out, split_at="first")


def top_titles_per_market_month_job(spark: SparkSession, base: str) -> DataFrame:
    return top_titles_per_market_month(_entries(spark, base))


# ---- the same results stated in SQL (DuckDB), used to test the jobs ----------------

_POSITIVE = "danceability > 0 AND (isfinite(danceability) OR isinf(danceability))"


def _report_sql(keys: str, where: str, extra: str = "", source: str = "chart_entries") -> str:
    return f"""
SELECT {keys},
       coalesce(arg_min(replace(name, '"', ''),
                        (-danceability, ingest_seq, replace(name, '"', '')))
                FILTER (WHERE {_POSITIVE}), '') AS top_name,
       coalesce(max(danceability) FILTER (WHERE {_POSITIVE}), 0)::FLOAT AS max_score,
       avg(danceability::DOUBLE) AS avg_score{extra}
FROM {source}
WHERE {where}
GROUP BY ALL"""


MONTHLY_CHART_REPORT_SQL = _report_sql(
    "country, strftime(snapshot_date, '%Y-%m') AS month",
    "country IS NOT NULL AND snapshot_date IS NOT NULL")

WEEKLY_CHART_REPORT_SQL = _report_sql(
    "country, date_trunc('week', snapshot_date)::DATE AS week_start",
    "country IS NOT NULL AND snapshot_date IS NOT NULL")

YEARLY_CHART_REPORT_SQL = _report_sql(
    "country, year(snapshot_date)::INTEGER AS year",
    "country IS NOT NULL AND snapshot_date IS NOT NULL")

ALL_MARKETS_MONTHLY_REPORT_SQL = _report_sql(
    "strftime(snapshot_date, '%Y-%m') AS month", "snapshot_date IS NOT NULL",
    extra=",\n       count(*)::BIGINT AS n_rows")

MONTHLY_REPORT_DEDUP_SQL = _report_sql(
    "country, strftime(snapshot_date, '%Y-%m') AS month",
    "country IS NOT NULL AND snapshot_date IS NOT NULL",
    extra=",\n       count(*)::BIGINT AS n_rows",
    source="(SELECT DISTINCT * FROM chart_entries)")


def _feature_sql(m: str) -> str:
    pos = f"{m} > 0 AND (isfinite({m}) OR isinf({m}))"
    return f"""
SELECT country, strftime(snapshot_date, '%Y-%m') AS month, '{m}' AS measure,
       coalesce(arg_min(replace(name, '"', ''), (-{m}, ingest_seq, replace(name, '"', '')))
                FILTER (WHERE {pos}), '') AS top_name,
       coalesce(max({m}) FILTER (WHERE {pos}), 0)::FLOAT AS max_score,
       avg({m}::DOUBLE) AS avg_score
FROM chart_entries
WHERE country IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL"""


MONTHLY_REPORT_ALL_FEATURES_SQL = "\nUNION ALL".join(_feature_sql(m) for m in AUDIO_MEASURES)

SORT_BY_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY key)::BIGINT AS pos, key, top_name, max_score, avg_score
FROM (SELECT country || '_' || month AS key, top_name, max_score, avg_score
      FROM ({MONTHLY_CHART_REPORT_SQL}))"""

TOP_TITLES_PER_MARKET_MONTH_SQL = f"""
WITH best AS (
  SELECT country, strftime(snapshot_date, '%Y-%m') AS month, track_id,
         arg_min(replace(name, '"', ''), (-danceability, ingest_seq)) AS top_name,
         max(danceability) AS score,
         arg_min(ingest_seq, (-danceability, ingest_seq)) AS seq
  FROM chart_entries
  WHERE country IS NOT NULL AND snapshot_date IS NOT NULL AND {_POSITIVE}
  GROUP BY ALL)
SELECT country, month, rank::INTEGER AS rank, track_id, top_name, score
FROM (SELECT *, row_number() OVER (PARTITION BY country, month
                                   ORDER BY score DESC, seq, track_id) AS rank FROM best)
WHERE rank <= 3"""
