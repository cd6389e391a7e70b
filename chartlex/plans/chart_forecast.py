"""How likely a track is to stay in a market's charts, learned from earlier months."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.plans.chart_reports import charted_rows
from chartlex.sources.tables import read_table, scratch_path

#: Months before the one in question that count as a track's or market's past.
PAST_MONTHS = 5
#: Months that the forecast learns from.
TRAINING_MONTHS = 12


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def monthly_standing(entries: DataFrame) -> DataFrame:
    """One row per market, track and month on the chart, with what was known by that month's end.

    Chart days of the track in this market, of the track in all markets and of the market's
    tracks together, in the month and in those before it, on a logarithmic scale.
    ``charted`` says whether the track is on the market's chart in the next month too.
    """
    days = charted_rows(entries).groupBy(
        "country", "track_id", _month_number("snapshot_date").alias("month")).agg(
        F.count_distinct("snapshot_date").alias("days"))

    def known(keys: list[str], name: str) -> DataFrame:
        past = Window.partitionBy(*keys).orderBy("month").rangeBetween(-PAST_MONTHS, -1)
        return days.groupBy(*keys, "month").agg(F.sum("days").alias("days")).select(
            *keys, "month", F.log1p("days").alias(f"{name}_days"),
            F.log1p(F.coalesce(F.sum("days").over(past), F.lit(0))).alias(f"{name}_past"))

    next_month = Window.partitionBy("country", "track_id").orderBy("month").rangeBetween(1, 1)
    return (known(["country", "track_id"], "own")
            .withColumn("charted", F.count("*").over(next_month) > 0)
            .join(known(["track_id"], "track"), ["track_id", "month"])
            .join(known(["country"], "market"), ["country", "month"]))


def next_month_hits(entries: DataFrame) -> DataFrame:
    """Forecast for the tracks of the last month but one, and whether each ``charted`` in the last.

    A logistic regression learns from the months before; the latest month serves only to
    judge it.  Without earlier months, every ``probability`` is one half.
    """
    path = scratch_path(entries.sparkSession, "monthly-standing")
    monthly_standing(entries).write.parquet(path)
    standing = entries.sparkSession.read.parquet(path)
    latest = charted_rows(entries).agg(F.max(_month_number("snapshot_date"))).first()[0] or 0

    measures = [f"{name}_{span}" for name in ("own", "track", "market") for span in ("days", "past")]
    rows = VectorAssembler(inputCols=measures, outputCol="features").transform(standing)
    asked = rows.where(F.col("month") == latest - 1)
    known = rows.where(F.col("month").between(latest - 1 - TRAINING_MONTHS, latest - 2))
    if known.isEmpty():
        return asked.select("country", "track_id", F.lit(0.5).alias("probability"), "charted")
    model = LogisticRegression(labelCol="label", maxIter=50, regParam=1e-4).fit(
        known.select("features", F.col("charted").cast("double").alias("label")))
    return model.transform(asked).select(
        "country", "track_id", vector_to_array("probability")[1].alias("probability"), "charted")


def next_month_hits_job(spark: SparkSession, base: str) -> DataFrame:
    """Which tracks will still chart next month, for every market."""
    return next_month_hits(read_table(spark, base, "chart_entries"))
