"""Streaming chart report whose months close by arrival time, with late rows set aside.

Whether a row is late depends on the row alone: it arrived at or after the moment its month
closed.  So each micro-batch is folded into stored summaries without streaming state, and the
result is the same for any batch size and after any stop.  Tables under ``root``:

* ``summaries``: one mergeable summary per micro-batch and market-month;
* ``dropped``: the rows that came too late, as they arrived;
* ``clock``: the latest arrival of each micro-batch;
* ``closed``: the report rows of closed market-months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chartlex.operators.aggregates import merge_summaries, partial_summary
from chartlex.plans.chart_reports import charted_rows, label_months, month_start
from chartlex.sources import batches
from chartlex.streaming.jobs import _finish, _parquet_stream, _size_shuffles, _trigger

#: Days after a month's end for which its rows still count.
CLOSING_DAYS = 45
KEYS = ["country", "month"]


def closing_moment(month: Column, days: int) -> Column:
    """Midnight, ``days`` days after the first day of the next month."""
    return F.date_add(F.add_months(month, 1), days).cast("timestamp_ntz")


def fold_arrivals(batch: DataFrame, root: str, name: str, days: int = CLOSING_DAYS) -> None:
    """Store one micro-batch under ``name``; a name that is stored already changes nothing."""
    spark, log = batch.sparkSession, f"{root}/batches"
    if batches.is_committed(spark, log, name):
        return
    late = F.coalesce(F.col("received_at") >= closing_moment(month_start(), days), F.lit(False))
    run = batches.new_run_id()
    # The latest arrival, of ignored rows too, is found while the late rows are written.
    clock = Observation()
    seen = batch.observe(clock, F.max("received_at").cast("string").alias("latest"))
    batches.write_run(charted_rows(seen).where(late), f"{root}/dropped", run)
    latest = F.lit(clock.get["latest"]).cast(batch.schema["received_at"].dataType)
    batches.write_run(spark.range(0, 1, 1, 1).select(latest.alias("received_at")), f"{root}/clock", run)
    batches.write_run(partial_summary(charted_rows(batch).where(~late),
                                      ["country", month_start().alias("month")],
                                      "danceability", "name", "ingest_seq", count_rows=True),
                      f"{root}/summaries", run)
    batches.commit_batch(spark, log, name, run)


def publish_closed(spark: SparkSession, root: str, days: int = CLOSING_DAYS) -> None:
    """Append the market-months that have closed since the last call to the ``closed`` table.

    If rows that count still turn up for a published market-month, as they can when files do
    not land in order of arrival, it is published again with more rows.
    """
    log = f"{root}/batches"
    now: dt.datetime | None = batches.read_committed(spark, f"{root}/clock", log).agg(
        F.max("received_at")).first()[0]
    if now is None:
        return
    due = batches.read_committed(spark, f"{root}/summaries", log).where(
        closing_moment(F.col("month"), days) <= F.lit(now).cast("timestamp_ntz"))
    report = merge_summaries(due, KEYS, add=["n_rows"]).select(
        *KEYS, "top_name", "max_score", "avg_score", "n_rows")
    published = batches.read_log(spark, f"{root}/closed")
    if published is not None:
        report = report.join(published.select(*KEYS, "n_rows"), [*KEYS, "n_rows"], "left_anti")
    report.write.mode("append").parquet(f"{root}/closed")


def read_closed_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of all closed market-months, with ``n_rows`` counted and ``n_dropped`` late rows."""
    closed = spark.read.parquet(f"{root}/closed").groupBy(*KEYS).agg(
        F.max_by(F.struct("top_name", "max_score", "avg_score", "n_rows"), "n_rows").alias("_row"))
    dropped = batches.read_committed(spark, f"{root}/dropped", f"{root}/batches").groupBy(
        "country", month_start().alias("month")).agg(F.count("*").alias("n_dropped"))
    return label_months(closed.join(dropped, KEYS, "full").select(
        *KEYS, F.coalesce("_row.top_name", F.lit("")).alias("top_name"),
        F.coalesce("_row.max_score", F.lit(0.0).cast("float")).alias("max_score"), "_row.avg_score",
        F.coalesce("_row.n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")))


def closing_chart_report_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                                days: int = CLOSING_DAYS, files_per_batch: int | None = 1,
                                schema: T.StructType | None = None, available_now: bool = True,
                                interval: str = "1 minute") -> StreamingQuery:
    """Keep the tables under ``root`` current over a stream of chart-row files.

    Read the result with :func:`read_closed_report`.  A stream that stops resumes from
    ``checkpoint``; a micro-batch that was stored before the stop is not stored twice.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        _size_shuffles(batch, spark)
        fold_arrivals(batch, root, f"{checkpoint}#{epoch_id}", days)
        # The batch's session watches its queries for observed values, and would log an error for
        # the report table that is missing at first.
        publish_closed(spark, root, days)

    entries = _parquet_stream(spark, source, files_per_batch, schema)
    writer = entries.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)
