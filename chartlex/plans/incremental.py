"""Reports kept as stored partial results that are merged later.

* Per-batch partial summaries of the chart report (best row, score total, count)
  and per-batch partial word counts are stored once per batch; merging them in
  any order or grouping gives the exact result without rescanning raw rows.
* A stored report table is upserted with daily increments: each day's rows are
  summarized and merged into the table by (country, month); applied days are
  recorded so that a rerun is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.operators.aggregates import count_by_key, merge_counts, merge_summaries, partial_summary
from chartlex.operators.tokens import word_tokens
from chartlex.plans.chart_audits import MERGED_SUMMARY_SQL
from chartlex.plans.chart_reports import (
    MONTHLY_CHART_REPORT_SQL,
    _report_sql,
    charted_rows,
    label_months,
    month_start,
)
from chartlex.plans.word_counts import WORD_COUNT_SQL
from chartlex.sources import batches
from chartlex.sources.tables import read_table, scratch_path

REPORT_KEYS = ["country", "month"]
#: Columns of the upserted report table.
REPORT_TABLE = ("country string, month string, top_name string, max_score float, avg_score double, "
                "n_rows bigint")


def _month():
    return month_start().alias("month")


# ---- stored per-batch chart summaries ---------------------------------------------


def batch_summaries(entries: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Partial summary per (batch, country, month) over charted rows."""
    return label_months(partial_summary(charted_rows(entries), [batch_col, "country", _month()],
                                        "danceability", "name", "ingest_seq"))


def store_batch_summaries(entries: DataFrame, root: str, batch_col: str = "source_file") -> None:
    """Store one partial summary per batch not stored yet under ``root``."""
    log = f"{root}/batches"
    pending = batches.pending_batches(entries, log, batch_col)
    run = batches.new_run_id()
    batches.write_run(batch_summaries(pending, batch_col), f"{root}/summaries", run)
    batches.commit_batches(pending, log, batch_col, run)


def read_batch_summaries(spark: SparkSession, root: str) -> DataFrame | None:
    return batches.read_committed(spark, f"{root}/summaries", f"{root}/batches")


def report_from_summaries(summaries: DataFrame) -> DataFrame:
    """Merge stored summaries and finalize the report; the mean is formed only here."""
    merged = merge_summaries(summaries.drop("source_file"), REPORT_KEYS)
    return merged.select(*REPORT_KEYS, "top_name", "max_score", "avg_score")


# ---- stored per-batch word counts -------------------------------------------------


def batch_word_counts(lines: DataFrame, batch_col: str = "file_path") -> DataFrame:
    """Partial ``(batch, word, n)`` counts."""
    return count_by_key(word_tokens(lines, keep=[batch_col]), [batch_col, "word"])


def store_batch_word_counts(lines: DataFrame, root: str, batch_col: str = "file_path") -> None:
    """Store one partial count table per batch not stored yet under ``root``."""
    log = f"{root}/batches"
    pending = batches.pending_batches(lines, log, batch_col)
    run = batches.new_run_id()
    batches.write_run(batch_word_counts(pending, batch_col), f"{root}/counts", run)
    batches.commit_batches(pending, log, batch_col, run)


def read_batch_word_counts(spark: SparkSession, root: str) -> DataFrame | None:
    return batches.read_committed(spark, f"{root}/counts", f"{root}/batches")


# ---- upserted report table ---------------------------------------------------------


def _state_schema_cols() -> list[str]:
    return [*REPORT_KEYS, "top_name", "top_seq", "max_score", "total", "n", "n_rows"]


def increment_summaries(rows: DataFrame) -> DataFrame:
    """Mergeable summary per (country, month) of increment rows, with ``n_rows``."""
    return label_months(partial_summary(charted_rows(rows), ["country", _month()], "danceability",
                                        "name", "ingest_seq", count_rows=True))


def _latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """``(version, state path)`` of the latest committed version, or ``(0, None)``."""
    log = batches.read_log(spark, f"{root}/applied")
    if log is None:
        return 0, None
    row = log.agg(F.max(F.struct("version", "state")).alias("v")).first()[0]
    return (int(row["version"]), row["state"]) if row else (0, None)


def latest_version(spark: SparkSession, root: str) -> int:
    return _latest(spark, root)[0]


def read_report_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The upserted report table at its latest committed version."""
    _, path = _latest(spark, root)
    if path is None:
        return None
    state = spark.read.parquet(path)
    return state.select(*REPORT_KEYS, "top_name", "max_score",
                        F.try_divide(F.col("total"), F.col("n")).alias("avg_score"), "n_rows")


def upsert_increments(rows: DataFrame, root: str,
                      day: F.Column | None = None, through: str | None = None) -> int:
    """Merge every not-yet-applied daily increment of ``rows`` into the table at ``root``.

    An increment is the set of rows of one calendar day of ``received_at``
    (or of ``day``).  Days after ``through`` (``yyyy-MM-dd``) wait for a later call: a day
    that is still filling must not be applied, as its later rows would then be left out.  Merging is associative and order-free, so all pending days
    are merged in one pass; the result equals applying them one after another.
    The new state is written to a fresh folder, and the applied days are then
    recorded with the version and that folder; the log is the commit point, so
    a run that dies before it leaves nothing visible.  A day already recorded
    is never applied again.  Returns the version written (or the current one
    when nothing was pending).
    """
    spark = rows.sparkSession
    day_col = day if day is not None else F.to_date("received_at")
    tagged = rows.withColumn("_day", day_col)
    if through is not None:
        tagged = tagged.where(F.col("_day") <= F.lit(through).cast("date"))
    applied = f"{root}/applied"
    pending = batches.pending_batches(tagged, applied, "_day")
    current, current_path = _latest(spark, root)
    if pending.select("_day").limit(1).count() == 0:
        return current
    inc = increment_summaries(pending.drop("_day"))
    if current_path:
        prev = spark.read.parquet(current_path)
        parts = prev.unionByName(inc)
    else:
        parts = inc
    merged = merge_summaries(parts, REPORT_KEYS, add=["n_rows"])
    state = merged.select(*_state_schema_cols())
    version = current + 1
    path = f"{root}/state/version={version:08d}-{batches.new_run_id()}"
    state.write.mode("errorifexists").parquet(path)
    (pending.select(F.col("_day").alias("batch")).distinct()
        .withColumn("version", F.lit(version)).withColumn("state", F.lit(path))
        .write.mode("append").parquet(applied))
    return version


# ---- jobs over the tables folder -------------------------------------------------


def monthly_chart_report_incremental_job(spark: SparkSession, base: str) -> DataFrame:
    """Store per-file summaries of the chart table, then merge them into the report."""
    root = scratch_path(spark, "chart_summaries")
    store_batch_summaries(read_table(spark, base, "chart_entries"), root)
    return report_from_summaries(read_batch_summaries(spark, root))


def merge_summaries_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge per-file partial summaries into one summary per (country, month)."""
    parts = batch_summaries(read_table(spark, base, "chart_entries"))
    return merge_summaries(parts.drop("source_file"), REPORT_KEYS)


def word_count_incremental_job(spark: SparkSession, base: str) -> DataFrame:
    """Store per-file partial word counts of the corpus, then merge them."""
    root = scratch_path(spark, "word_counts")
    store_batch_word_counts(read_table(spark, base, "corpus_lines"), root)
    return merge_counts(read_batch_word_counts(spark, root).drop("file_path"), ["word"])


def monthly_chart_report_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the stored report table from daily increments, in three runs, and return it.

    An empty chart table gives an empty report.
    """
    root = scratch_path(spark, "chart_report_table")
    entries = read_table(spark, base, "chart_entries")
    day = F.to_date("received_at")
    first, last = entries.agg(F.min(day), F.max(day)).first()
    for part in (1, 2, 3) if first else ():
        upsert_increments(entries, root, through=str(first + (last - first) * part / 3))
    report = read_report_table(spark, root)
    return report if report is not None else spark.createDataFrame([], REPORT_TABLE)


# ---- the same results stated in SQL (DuckDB), used to test the jobs ----------------

MERGE_SUMMARIES_SQL = MERGED_SUMMARY_SQL
MONTHLY_CHART_REPORT_INCREMENTAL_SQL = MONTHLY_CHART_REPORT_SQL
WORD_COUNT_INCREMENTAL_SQL = WORD_COUNT_SQL
MONTHLY_CHART_REPORT_UPSERT_SQL = _report_sql(
    "country, strftime(snapshot_date, '%Y-%m') AS month",
    "country IS NOT NULL AND snapshot_date IS NOT NULL",
    extra=",\n       count(*)::BIGINT AS n_rows")
