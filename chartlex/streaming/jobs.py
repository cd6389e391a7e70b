"""Streaming jobs over landing folders.

Sources are file folders (Parquet tables or landed text files); each job reads
at most ``files_per_batch`` new files per micro-batch and keeps its offsets and
state in ``checkpoint``.  A micro-batch costs some seconds however little it reads, so
where many files land, ``files_per_batch=None`` fills micro-batches by size instead, up to
``BATCH_BYTES``.  The word-count and report streams rewrite their
published table from the stream's full result after each micro-batch, so a
batch replayed after a restart writes the same table again.  The re-delivery
filter and the watermarked report append through Spark's file sink, and the CSV
ingest records each file in a commit log, so neither writes a row twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from chartlex.functions.chart import month_bucket, strip_quotes
from chartlex.operators.aggregates import partial_summary
from chartlex.plans.chart_csv import ingest_chart_csv
from chartlex.plans.chart_reports import charted_rows, label_months, month_start
from chartlex.plans.word_counts import word_count
from chartlex.sources.lines import list_splits, number_lines, with_line_source

# Most input of a micro-batch whose files are not counted, so that it fits any cluster.
BATCH_BYTES = 1 << 30

# Lateness bound after a month's end before the watermarked report closes it.
MONTH_LATENESS = "7 days"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a stream that starts within; a stream keeps those it starts with."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _small_state(spark: SparkSession) -> dict[str, str]:
    """Settings for a state of one summary per market-month, which stays small.

    Each part of a state costs time in every micro-batch, however little it holds, so there are
    no more parts than two per core.  A checkpoint keeps the number that it began with.
    """
    partitions = "spark.sql.shuffle.partitions"
    most = 2 * spark.sparkContext.defaultParallelism
    return {partitions: str(min(int(spark.conf.get(partitions)), most))}


#: Settings for a state that grows with the input: it lies on the executors' disks, not in
#: their memory, and a micro-batch stores only what it changed.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
    return query


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """A stream reader whose micro-batches are bounded by files or, with None, by size."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def _parquet_stream(spark: SparkSession, source: str, files_per_batch: int | None,
                    schema: T.StructType | None) -> DataFrame:
    schema = schema or spark.read.parquet(source).schema
    return _reader(spark, files_per_batch).schema(schema).parquet(source)


def _size_shuffles(batch: DataFrame, spark: SparkSession) -> None:
    """Plan the jobs of a micro-batch without state as ``spark`` plans its own.

    Streams switch adaptive execution off for the sake of their state; without it, even the
    smallest job runs and writes as many parts as the session has shuffle partitions.
    """
    adaptive = "spark.sql.adaptive.enabled"
    batch.sparkSession.conf.set(adaptive, spark.conf.get(adaptive))


def _publisher(path: str):
    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return publish


def word_count_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int | None = 1, schema: T.StructType | None = None,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Running word counts over a stream of line-table files, published after each batch.

    The count per word lives in the streaming state store under ``checkpoint``.
    """
    lines = _parquet_stream(spark, source, files_per_batch, schema)
    counts = word_count(lines)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_publisher(out))
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def monthly_chart_report_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                files_per_batch: int | None = 1, schema: T.StructType | None = None,
                                available_now: bool = True,
                                interval: str = "1 minute") -> StreamingQuery:
    """Chart report kept current over a stream of chart-row files.

    State per (country, month) is the mergeable summary (best row, score total,
    count); late rows still update their month.  After each batch the full
    report, with the mean formed from total and count, replaces ``out``.
    """
    entries = _parquet_stream(spark, source, files_per_batch, schema)
    summary = partial_summary(charted_rows(entries), ["country", month_start().alias("month")],
                              "danceability", "name", "ingest_seq")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        (label_months(batch).select("country", "month", "top_name", "max_score",
                      F.try_divide(F.col("total"), F.col("n")).alias("avg_score"))
              .write.mode("overwrite").parquet(out))

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    with _settings(spark, _small_state(spark)):
        query = _trigger(writer, available_now, interval).start()
    return _finish(query, available_now)


def chart_entries_stream_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                               files_per_batch: int | None = 1, schema: T.StructType | None = None,
                               delay: str | None = None, available_now: bool = True,
                               interval: str = "1 minute") -> StreamingQuery:
    """Pass each chart row on once, dropping re-delivered copies, into a Parquet table.

    Copies share ``ingest_seq``, and every number seen stays in the state, so no row is lost
    however late it comes.  With ``delay``, numbers are forgotten once ``received_at`` lies
    that far back: the state stays bounded, but rows that arrive later still are dropped.
    """
    entries = _parquet_stream(spark, source, files_per_batch, schema)
    if delay is None:
        once = entries.dropDuplicates(["ingest_seq"])
    else:
        once = (entries.withColumn("_event_time", F.col("received_at").cast("timestamp"))
                .withWatermark("_event_time", delay)
                .dropDuplicates(["ingest_seq", "_event_time"]).select(*entries.columns))
    writer = (once.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    with _settings(spark, LARGE_STATE):
        query = _trigger(writer, available_now, interval).start()
    return _finish(query, available_now)


def chart_csv_ingest_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            files_per_batch: int | None = 1, available_now: bool = True,
                            interval: str = "1 minute") -> StreamingQuery:
    """Load chart CSV files as they land into the typed chart table under ``root``.

    The watched folder is read with the fixed text schema (one ``value`` per line).  Each
    micro-batch is loaded as :func:`chartlex.plans.chart_csv.ingest_chart_csv` loads a
    table, into the same log, where each file stands with its whole path.  A file is therefore loaded once, whatever
    checkpoint, stream or batch run meets it.  Read the table with
    :func:`chartlex.plans.chart_csv.read_ingested`.
    """
    raw = _reader(spark, files_per_batch).option("recursiveFileLookup", "true").text(landing)
    src = with_line_source(raw)

    def process(batch: DataFrame, epoch_id: int) -> None:
        _size_shuffles(batch, spark)
        splits = list_splits(batch, landing)
        lines = number_lines(batch, landing, splits).withColumnRenamed("value", "line")
        ingest_chart_csv(lines, root, files=splits)

    writer = src.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


# ---- watermarked monthly report ------------------------------------------------------

WATERMARK_OUTPUT = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("top_name", T.StringType()),
    T.StructField("max_score", T.FloatType()),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_nan", T.LongType()),
])

WATERMARK_STATE = T.StructType([
    T.StructField("neg", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_nan", T.LongType()),
])


def month_folder():
    """State function of the watermarked report, built as a closure.

    The closure carries everything it needs, so Python workers can run it
    without importing this package.
    """
    import calendar
    import datetime as dt

    import pandas as pd

    def close_at_ms(month: str) -> int:
        """The watermark that closes the month: it trails by 31 days more than the lateness."""
        year, mon = int(month[:4]), int(month[5:7])
        last = calendar.monthrange(year, mon)[1]
        end = dt.datetime(year, mon, last, tzinfo=dt.timezone.utc) - dt.timedelta(days=30)
        return int(end.timestamp() * 1000)

    def fold(key, batches, state):
        """Fold one market-month's new rows into its summary; emit it once the month closes."""
        country, month = key
        if state.hasTimedOut:
            neg, seq, label, total, n, n_rows, n_nan = state.get
            yield pd.DataFrame([{
                "country": country, "month": month,
                "top_name": label if seq is not None else "",
                "max_score": -neg if seq is not None else 0.0,
                "avg_score": (total / n) if n else None, "n_rows": n_rows, "n_nan": n_nan,
            }])
            state.remove()
            return
        end_ms = close_at_ms(month)
        if state.getCurrentWatermarkMs() >= end_ms:
            # The month is closed: these rows are too late.  An open summary of
            # the month is emitted by its pending timeout.
            return
        if state.exists:
            neg, seq, label, total, n, n_rows, n_nan = state.get
        else:
            neg, seq, label, total, n, n_rows, n_nan = None, None, None, 0.0, 0, 0, 0
        for pdf in batches:
            score = pdf["score"].astype("float64")
            n_rows += len(pdf)
            valid = score.notna()
            n_nan += int(pdf["is_nan"].sum())
            n += int(valid.sum())
            total = total + float(score[valid].sum())
            ok = pdf[(score > 0) & score.notna()]
            if len(ok):
                cand = ok.assign(neg=-ok["score"].astype("float64")).sort_values(
                    ["neg", "seq", "label"], kind="mergesort").iloc[0]
                c = (float(cand["neg"]), int(cand["seq"]), str(cand["label"]))
                if seq is None or c < (neg, seq, label):
                    neg, seq, label = c
        state.update((neg, seq, label, total, n, n_rows, n_nan))
        state.setTimeoutTimestamp(end_ms)

    return fold


def monthly_chart_report_watermark(spark: SparkSession, source: str, out: str, checkpoint: str,
                                   lateness: str = MONTH_LATENESS, files_per_batch: int | None = 1,
                                   schema: T.StructType | None = None,
                                   available_now: bool = True,
                                   interval: str = "1 minute") -> StreamingQuery:
    """Streaming chart report that closes each market-month after a lateness bound.

    Event time is the chart day.  Once the latest chart day seen lies ``lateness`` past a
    month's end, the month's row is emitted (appended to ``out``) and its state dropped, and
    rows for that month arriving later are discarded.  Spark's own watermark trails by 31 more
    days, the length of a month, so that it never removes rows of an open month.  Months still open when the stream stops are not
    emitted yet.
    """
    entries = _parquet_stream(spark, source, files_per_batch, schema)
    rows = charted_rows(entries).select(
        "country", month_bucket("snapshot_date").alias("month"),
        F.col("snapshot_date").cast("timestamp").alias("event_time"),
        # pandas cannot tell NaN from null, so NaN travels as a flag.
        F.when(~F.isnan("danceability"), F.col("danceability")).alias("score"),
        F.coalesce(F.isnan("danceability"), F.lit(False)).alias("is_nan"),
        F.col("ingest_seq").alias("seq"),
        strip_quotes("name").alias("label"))
    closed = (rows.withWatermark("event_time", f"{lateness} 31 days").groupBy("country", "month")
              .applyInPandasWithState(month_folder(), WATERMARK_OUTPUT, WATERMARK_STATE,
                                      "append", GroupStateTimeout.EventTimeTimeout)
              .withColumn("avg_score", F.when(F.col("n_nan") > 0, F.lit(float("nan")))
                          .otherwise(F.col("avg_score"))).drop("n_nan"))
    writer = (closed.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    with _settings(spark, _small_state(spark)):
        query = _trigger(writer, available_now, interval).start()
    return _finish(query, available_now)
