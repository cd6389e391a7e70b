"""Approximate figures for very large chart sets and corpora, from mergeable sketches.

Each sketch is a fixed-size binary value built by Spark's partial aggregation on
every task and merged after the shuffle, so memory per group stays bounded and
sketches stored per batch can be merged later without the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.operators.sketches import distinct_sketch, estimate
from chartlex.operators.tokens import word_tokens
from chartlex.plans.chart_reports import charted_rows, label_months, month_start
from chartlex.sources.tables import read_table

# Rank accuracy of the quantile summaries: relative rank error 1 / accuracy (0.1 %),
# ten times inside the 1 % needed, with summaries a tenth the size of the default.
QUANTILE_ACCURACY = 1_000
# Frequent-items sketch: items tracked per sketch (upper bound 1,000,000).
TOP_ITEMS_TRACKED = 65_536


def approx_distinct_tracks(entries: DataFrame) -> DataFrame:
    """Estimated distinct tracks per (country, month)."""
    rows = charted_rows(entries)
    sk = distinct_sketch(rows, ["country", month_start().alias("month")], "track_id")
    return label_months(sk).select("country", "month", estimate("sketch").alias("n_tracks_est"))


def approx_danceability_quantiles(entries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of non-NaN danceability per (country, month)."""
    m = F.col("danceability")
    v = F.when(~F.isnan(m), m)
    out = charted_rows(entries).groupBy("country", month_start().alias("month")).agg(
        F.percentile_approx(v, [0.5, 0.9], accuracy).alias("_q"),
        F.count(v).alias("n_values"))
    return label_months(out).select("country", "month", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), "n_values")


def approx_distinct_words(corpus: DataFrame) -> DataFrame:
    """Estimated vocabulary per book, plus a row with null ``file_path`` for the corpus.

    The corpus figure is the union of the per-book sketches; both branches share
    the same shuffle of per-book partial sketches.
    """
    per_book = distinct_sketch(word_tokens(corpus, keep=["file_path"]), ["file_path"], "word")
    whole = per_book.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("file_path"), "sketch")
    return per_book.unionByName(whole).select("file_path", estimate("sketch").alias("n_words_est"))


def approx_top_words(corpus: DataFrame, k: int = 100,
                     items_tracked: int = TOP_ITEMS_TRACKED,
                     min_share: float = 0.001) -> DataFrame:
    """Frequent non-empty tokens with over-estimated counts, from a frequent-items sketch.

    ``n_est`` lies between a word's exact count and that count plus the sketch's
    error, which is far below ``min_share`` of all tokens.  Words whose estimate
    does not clear ``min_share`` by more than that error are left out, so every
    returned word is at least that frequent.

    Sketches are merged as a two-level tree whose levels grow alike: tasks k*k to
    (k+1)*(k+1)-1 form group k, and only the groups' sketches meet in the final merge.
    With a million input splits, no task merges more than 2,000 sketches.
    """
    words = word_tokens(corpus).where(F.col("word") != "")
    tagged = words.select("word", F.floor(F.sqrt(F.spark_partition_id())).alias("_g"))
    groups = tagged.groupBy("_g").agg(
        F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(items_tracked)).alias("_s"),
        F.count(F.lit(1)).alias("_n"))
    merged = groups.agg(
        F.call_function("approx_top_k_combine", F.col("_s"), F.lit(items_tracked)).alias("_s"),
        F.sum("_n").alias("_total"))
    top = F.call_function("approx_top_k_estimate", F.col("_s"), F.lit(k))
    # Frequent-items sketches over-count by at most 3.5 / (tracked items) of all items.
    slack = 3.5 / items_tracked
    rows = merged.select("_total", F.explode(top).alias("_t"))
    floor = (F.lit(min_share + slack) * F.col("_total"))
    return rows.where(F.col("_t.count") >= floor).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("bigint").alias("n_est"))


# ---- jobs over the tables folder -------------------------------------------------


def approx_distinct_tracks_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_tracks(read_table(spark, base, "chart_entries"))


def approx_danceability_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_danceability_quantiles(read_table(spark, base, "chart_entries"))


def approx_distinct_words_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_words(read_table(spark, base, "corpus_lines"))


def approx_top_words_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_words(read_table(spark, base, "corpus_lines"))
