"""Groups of tracks that sound alike, by k-means over their audio scores."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.sources.tables import read_table

SOUND_MEASURES = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness",
                  "liveness", "valence", "loudness", "tempo"]


def track_sounds(entries: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per track with its last loaded audio scores, each with mean 0 and deviation 1.

    Tracks with a null, NaN or infinite score are left out; a score that is the same for all
    tracks becomes 0.  Only the mean, deviation and range of each score reach the driver.
    """
    measures = measures or SOUND_MEASURES
    latest = entries.groupBy("track_id").agg(
        *[F.max_by(m, "ingest_seq").cast("double").alias(m) for m in measures])
    for m in measures:
        latest = latest.where(F.col(m).isNotNull() & ~F.isnan(m) & (F.abs(m) != float("inf")))
    found = latest.agg(*[F.struct(F.avg(m), F.stddev_pop(m), F.min(m) < F.max(m)).alias(m)
                         for m in measures]).first()
    return latest.select("track_id", *[
        ((F.col(m) - F.lit(found[m][0])) / F.lit(found[m][1]) if found[m][2] else F.lit(0.0)).alias(m)
        for m in measures])


def sound_groups(tracks: DataFrame, k: int = 8, starts: int = 6) -> DataFrame:
    """``track_id`` and its ``sound_group``, 0 to ``k`` - 1.

    k-means can settle on a poor division, so it runs from ``starts`` different starts, and the
    division with the most groups in use and the least squared distance to the centres is kept.
    """
    measures = [c for c in tracks.columns if c != "track_id"]
    points = VectorAssembler(inputCols=measures, outputCol="features").transform(tracks).select(
        "track_id", "features").checkpoint()
    if points.isEmpty():
        return points.select("track_id", F.lit(None).cast("int").alias("sound_group"))

    def quality(model: KMeansModel) -> tuple[int, float]:
        return sum(n > 0 for n in model.summary.clusterSizes), -model.summary.trainingCost

    fits = (KMeans(k=k, seed=seed, maxIter=200, tol=1e-5, initSteps=4,
                   predictionCol="sound_group").fit(points) for seed in range(1, starts + 1))
    return max(fits, key=quality).transform(points).select("track_id", "sound_group")


def track_sound_groups_job(spark: SparkSession, base: str) -> DataFrame:
    """All charting tracks in eight groups of similar sound."""
    return sound_groups(track_sounds(read_table(spark, base, "chart_entries")))
