"""Artists at the centre of the music scene, by their collaborations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.sources.tables import read_table, scratch_path

#: Steps between two stored states; each state is also tested for convergence.
STEPS_PER_STATE = 5


def collaborations(entries: DataFrame) -> DataFrame:
    """Each artist's partners: ``artist``, ``partner`` and ``weight``, their number of common tracks.

    Both directions are listed.  Rows without a track give nothing; how often a track charts has
    no influence.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.split("artists", ", "), lambda name: name != "")))
    credits = entries.where("track_id is not null").select(
        "track_id", names.alias("names")).distinct().where(F.size("names") > 1)
    credited = credits.select("track_id", "names", F.explode("names").alias("artist"))
    return (credited.select("track_id", "artist", F.explode("names").alias("partner"))
            .where("artist <> partner").distinct()
            .groupBy("artist", "partner").agg(F.count("*").alias("weight")))


def artist_influence(partners: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Weighted PageRank of artists: ``artist``, ``n_partners`` and ``influence``.

    Each step passes influence along all links at once, one join and one sum.  Links run both
    ways with equal weight, so Chebyshev's iteration applies, which needs about a quarter of the
    steps of plain repetition.  It ends when no artist's influence moves by more than
    ``tolerance`` of itself.  States are stored, so a lost executor repeats a few steps at most.
    """
    spark = partners.sparkSession
    path = scratch_path(spark, "artist-links")
    partners.write.parquet(f"{path}/partners")
    partners = spark.read.parquet(f"{path}/partners")
    totals = partners.groupBy("artist").agg(F.count("*").alias("n_partners"),
                                            F.sum("weight").alias("total"))
    totals.write.parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals")
    count, everything = totals.agg(F.count("*"), F.sum("total")).first()
    if not count:
        return totals.select("artist", "n_partners", F.lit(0.0).alias("influence"))

    # A link of each artist to itself carries its own last two values through the same join.
    passed = partners.join(totals, "artist").select(
        "artist", "partner", (F.col("weight") / F.col("total")).alias("share"), F.lit(0).alias("own"))
    own = totals.select("artist", F.col("artist").alias("partner"), F.lit(0.0).alias("share"),
                        F.lit(1).alias("own"))
    passed.unionAll(own).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    start = F.col("total") / F.lit(float(everything))
    state = totals.select("artist", start.alias("now"), start.alias("before"))
    factor, step, moved = 1.0, 0, math.inf
    while moved > tolerance:
        for _ in range(STEPS_PER_STATE):
            received = F.lit((1 - damping) / count) + F.lit(damping) * F.sum(F.col("share") * F.col("now"))
            last = F.sum(F.col("own") * F.col("before"))
            state = links.join(state, "artist").groupBy(F.col("partner").alias("artist")).agg(
                (last + F.lit(factor) * (received - last)).alias("next"),
                F.sum(F.col("own") * F.col("now")).alias("before")).withColumnRenamed("next", "now")
            step += 1
            factor = 1 / (1 - damping ** 2 * factor / (2 if step == 1 else 4))
        state.write.parquet(f"{path}/state-{step}")
        state = spark.read.parquet(f"{path}/state-{step}")
        moved = state.agg(F.max(F.abs(F.col("now") - F.col("before")) / F.col("now"))).first()[0]
    return state.join(totals, "artist").select("artist", "n_partners", F.col("now").alias("influence"))


def artist_influence_job(spark: SparkSession, base: str) -> DataFrame:
    """Influence of all artists who chart together with others."""
    return artist_influence(collaborations(read_table(spark, base, "chart_entries")))
