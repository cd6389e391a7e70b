"""Append-once batch tables: each input batch is written at most once.

A batch table keeps its rows under ``<path>/run_id=<run>`` and a commit log of
``(batch, run_id)`` rows at ``<log>``.  A run first writes its rows and then
appends its batches to the log; readers only see runs named in the log.  If a
run dies before its commit, its rows stay invisible and the same batches are
still pending, so running a load again never adds a batch twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A run identifier that sorts by start time and never parses as a number."""
    return f"r{time.strftime('%Y%m%d%H%M%S', time.gmtime())}{uuid.uuid4().hex[:12]}"


#: Up to this many pending batches are named in the scan's filter.
NAMED_BATCHES = 1_000


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_log(spark: SparkSession, log: str) -> DataFrame | None:
    """The commit log at ``log``, or None before the first commit."""
    return _read_if_there(spark, log)


def _name_batches(listing: DataFrame, batch_col: str) -> Column | None:
    """A filter on the batches of ``listing``, or None if there are too many to name."""
    found = [r[0] for r in listing.limit(NAMED_BATCHES + 1).collect()]
    if len(found) > NAMED_BATCHES:
        return None
    named = F.col(batch_col).isin([b for b in found if b is not None])
    return named | F.col(batch_col).isNull() if None in found else named


def pending_batches(df: DataFrame, log: str, batch_col: str) -> DataFrame:
    """Rows of ``df`` whose batch is not committed yet.

    The batch column is read alone first.  Few pending batches become a filter on it, which
    Parquet scans use to skip the rows of old batches.
    """
    done = read_log(df.sparkSession, log)
    if done is None:
        return df
    fresh = df.select(batch_col).distinct().join(
        done.select(F.col("batch").alias(batch_col)), batch_col, "left_anti")
    named = _name_batches(fresh, batch_col)
    if named is None:
        return df.join(done.select(F.col("batch").alias(batch_col)), batch_col, "left_anti")
    return df.where(named)


def rows_of_batches(df: DataFrame, listing: DataFrame, batch_col: str) -> DataFrame:
    """Rows of ``df`` whose batch stands in ``listing``, a small table."""
    listed = listing.select(batch_col).distinct()
    named = _name_batches(listed, batch_col)
    return df.join(listed, batch_col, "left_semi") if named is None else df.where(named)


def write_run(df: DataFrame, path: str, run_id: str) -> None:
    """Write the rows of one run under ``<path>/run_id=<run_id>``, a fresh folder."""
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/run_id={run_id}")


def commit_batches(df: DataFrame, log: str, batch_col: str, run_id: str) -> None:
    """Append the distinct batches of ``df`` to the commit log under ``run_id``."""
    (df.select(F.col(batch_col).alias("batch")).distinct()
       .withColumn("run_id", F.lit(run_id))
       .write.mode("append").parquet(log))


def is_committed(spark: SparkSession, log: str, batch: str) -> bool:
    """Whether ``batch`` is already in the commit log."""
    done = read_log(spark, log)
    return done is not None and done.where(F.col("batch") == batch).limit(1).count() > 0


def commit_batch(spark: SparkSession, log: str, batch: str, run_id: str) -> None:
    """Append one named batch to the commit log under ``run_id``."""
    spark.createDataFrame([(batch, run_id)], "batch string, run_id string") \
        .write.mode("append").parquet(log)


def read_committed(spark: SparkSession, path: str, log: str) -> DataFrame | None:
    """Rows of committed runs under ``path`` (without the ``run_id`` column)."""
    done = read_log(spark, log)
    if done is None:
        return None
    rows = _read_if_there(spark, path)
    if rows is None:
        return None
    runs = done.select("run_id").distinct()
    return rows.join(runs, "run_id", "left_semi").drop("run_id")
