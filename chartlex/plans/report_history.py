"""The chart report as it stood after each day's delivery.

The stored table keeps one row per market-month and day that changed it, so its size follows
the deliveries and not days times market-months.  The state after any day is put together
when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.operators.aggregates import partial_summary, report_from_best
from chartlex.plans.chart_reports import _report_sql, charted_rows, label_months, month_start
from chartlex.sources import batches
from chartlex.sources.tables import read_table, scratch_path

KEYS = ["country", "month"]


def _running(over) -> list[Column]:
    """Summary columns of all parts up to the current one."""
    best = F.min(F.when(F.col("top_seq").isNotNull(), F.struct(
        (-F.col("max_score")).alias("neg"), F.col("top_seq").alias("seq"),
        F.col("top_name").alias("label")))).over(over)
    return [best.alias("_best"), *[F.sum(c).over(over).alias(c) for c in ("total", "n", "n_rows")]]


def apply_days(entries: DataFrame, root: str) -> None:
    """Merge every arrival day of ``entries`` that is not applied yet into the table at ``root``.

    All pending days are merged in one pass: each market-month's daily summaries are added up
    in day order, a window that holds one row per day.  Applied days are recorded last, so a
    rerun adds nothing and a run that dies leaves nothing visible.  Days must come in order;
    one that is older than the last applied day is refused.
    """
    spark, log = entries.sparkSession, f"{root}/days"
    pending = batches.pending_batches(
        entries.withColumn("applied_day", F.to_date("received_at")).where("applied_day IS NOT NULL"),
        log, "applied_day")
    done = batches.read_log(spark, log)
    last = done.agg(F.max("batch")).first()[0] if done is not None else None
    first = pending.agg(F.min("applied_day")).first()[0]
    if first is None and done is not None:
        return
    if last is not None and first < last:
        raise ValueError(f"day {first} comes after {last} was applied")
    parts = partial_summary(charted_rows(pending), ["applied_day", "country", month_start().alias("month")],
                            "danceability", "name", "ingest_seq", count_rows=True)
    if done is not None:
        known = batches.read_committed(spark, f"{root}/changes", log)
        latest = known.groupBy(*KEYS).agg(F.max_by(F.struct("*"), "applied_day").alias("_row"))
        parts = parts.unionByName(latest.select("_row.*"))
    so_far = Window.partitionBy(*KEYS).orderBy("applied_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = parts.select("applied_day", *KEYS, *_running(so_far))
    if last is not None:
        merged = merged.where(F.col("applied_day") > F.lit(last))
    top, seq, score = report_from_best("_best")
    run = batches.new_run_id()
    batches.write_run(merged.select("applied_day", *KEYS, top.alias("top_name"), seq.alias("top_seq"),
                                    score.alias("max_score"), "total", "n", "n_rows"),
                      f"{root}/changes", run)
    batches.commit_batches(pending, log, "applied_day", run)


def report_states(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the report table held after each applied day.

    A market-month's row holds from the day that changed it until the next such day.  The
    applied days are a calendar, small enough to stand in the plan.
    """
    log = f"{root}/days"
    days = sorted(r[0] for r in batches.read_log(spark, log).select("batch").distinct().collect())
    changes = batches.read_committed(spark, f"{root}/changes", log)
    following = F.lead("applied_day").over(Window.partitionBy(*KEYS).orderBy("applied_day"))
    calendar = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    held = changes.withColumn("_until", following).withColumn("applied_day", F.explode(F.filter(
        calendar, lambda day: (day >= F.col("applied_day"))
        & (F.col("_until").isNull() | (day < F.col("_until"))))))
    return label_months(held.select(
        "applied_day", *KEYS, "top_name", "max_score",
        F.try_divide("total", "n").alias("avg_score"), "n_rows"))


def monthly_chart_report_upsert_steps_job(spark: SparkSession, base: str) -> DataFrame:
    """Apply the chart table day by day, in two runs, and return the report after each day."""
    root = scratch_path(spark, "chart_report_history")
    entries = read_table(spark, base, "chart_entries")
    day = F.to_date("received_at")
    first, last = entries.agg(F.min(day), F.max(day)).first()
    if first:
        apply_days(entries.where(day <= F.lit(first + (last - first) / 2)), root)
    apply_days(entries, root)
    return report_states(spark, root)


#: The same result stated in SQL (DuckDB), used to test the job.
MONTHLY_CHART_REPORT_UPSERT_STEPS_SQL = _report_sql(
    "applied_day, country, strftime(snapshot_date, '%Y-%m') AS month",
    "country IS NOT NULL AND snapshot_date IS NOT NULL",
    extra=",\n       count(*)::BIGINT AS n_rows",
    source="""(SELECT DISTINCT received_at::DATE AS applied_day FROM chart_entries) AS days
     JOIN chart_entries ON received_at::DATE <= applied_day""")
