"""Tracks that sound most like each other: exact nearest neighbours without comparing all pairs.

The space of audio scores is cut into boxes that hold about equally many tracks.  The neighbours
inside a track's own box limit how far the others can be, so only boxes within that distance are
searched.  Inside a box the same holds for smaller ones, its leaves.  The cuts between boxes come
from a bounded sample; they decide the work, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.plans.sound_groups import track_sounds
from chartlex.sources.tables import read_table, scratch_path

#: Most points that the cuts are chosen from.
SAMPLE = 100_000
#: Points that a box should hold.
BOX_POINTS = 8_000
#: Most points of a leaf.
LEAF_POINTS = 250
#: Searches of one box that a task does at a time.
SEARCHES_PER_TASK = 50_000
#: Searches whose finds are held in memory at once.
SEARCHES_AT_ONCE = 1_000


@dataclass(frozen=True)
class Boxes:
    """Boxes that fill the space: ``low`` (inclusive) and ``high`` corners, one row per box.

    ``cuts`` is the way to them: per cut the measure, its value, and what lies below and above:
    the number of another cut, or ``-1 - box``.
    """

    low: np.ndarray
    high: np.ndarray
    cuts: list[tuple[int, float, int, int]]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The box of each point."""
        found = np.zeros(len(points), np.int64)
        waiting = [(0 if self.cuts else -1, np.arange(len(points)))]
        while waiting:
            at, rows = waiting.pop()
            if at < 0:
                found[rows] = -1 - at
            elif len(rows):
                measure, value, below, above = self.cuts[at]
                is_below = points[rows, measure] < value
                waiting += [(below, rows[is_below]), (above, rows[~is_below])]
        return found

    def within(self, point: np.ndarray, distance: float) -> np.ndarray:
        """Boxes that may hold points at most ``distance`` away."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        # A little more than the distance, for rounding.
        return np.flatnonzero(np.sqrt((gap ** 2).sum(axis=1)) <= distance * (1 + 1e-9))


def cut_space(sample: np.ndarray, points_per_box: float) -> Boxes:
    """Halve the sample along its widest measure until boxes hold ``points_per_box`` or less."""
    width = sample.shape[1]
    low, high, cuts = [], [], []
    waiting = [(sample, np.full(width, -np.inf), np.full(width, np.inf), None)]
    while waiting:
        points, least, most, parent = waiting.pop()
        spread = np.ptp(points, axis=0) if len(points) else np.zeros(width)
        measure = int(spread.argmax())
        if len(points) <= points_per_box or spread[measure] == 0:
            here = -1 - len(low)
            low.append(least)
            high.append(most)
        else:
            here = len(cuts)
            values = points[:, measure]
            value = np.median(values)
            if value == values.min():
                value = values[values > value].min()
            cuts.append([measure, float(value), 0, 0])
            below, above = most.copy(), least.copy()
            below[measure] = above[measure] = value
            waiting += [(points[values < value], least, below, (here, 2)),
                        (points[values >= value], above, most, (here, 3))]
        if parent:
            cuts[parent[0]][parent[1]] = here
    return Boxes(np.array(low), np.array(high), [tuple(c) for c in cuts])


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """The rows of ``points``, divided into leaves."""
    leaf = cut_space(points, LEAF_POINTS).of(points)
    order = np.argsort(leaf, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1)


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between points, whose measures are in the last dimension."""
    return np.sqrt(sum((some[..., m] - others[..., m]) ** 2 for m in range(some.shape[-1])))


def _nearest(asked: np.ndarray, reach: np.ndarray, held: np.ndarray, leaves: list[np.ndarray],
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` + 1 of ``held`` within ``reach`` of each asked point.

    Returns rows of ``asked``, rows of ``held`` and distances, by asked row, distance and held row.
    """
    parts = []
    for rows in leaves:
        points = held[rows]
        squares = (points ** 2).sum(axis=1)
        parts.append((rows, points.min(axis=0), points.max(axis=0), squares.max(),
                      np.vstack([-2 * points.T, squares])))
    kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for first in range(0, len(asked), SEARCHES_AT_ONCE):
        some, limit = asked[first:first + SEARCHES_AT_ONCE], reach[first:first + SEARCHES_AT_ONCE]
        length = (some ** 2).sum(axis=1)
        wide = np.column_stack([some, np.ones(len(some))])
        found = [kept[0]]
        for rows, low, high, longest, factors in parts:
            gap = np.maximum(np.maximum(low - some, some - high), 0)
            at = np.flatnonzero((gap ** 2).sum(axis=1) <= limit ** 2 * (1 + 1e-9))
            # Squared distances less the asked point's own square; rounding may add a few finds.
            most = limit[at] ** 2 - length[at] + 1e-12 * (length[at] + longest)
            i, j = np.nonzero(wide[at] @ factors <= most[:, None])
            i, j = at[i], rows[j]
            far = _distances(some[i], held[j])
            near = far <= limit[i]
            found.append((i[near], j[near], far[near]))
        i, j, far = map(np.concatenate, zip(*found))
        order = np.lexsort((j, far, i))
        i, j, far = i[order], j[order], far[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        kept.append((i[place <= k] + first, j[place <= k], far[place <= k]))
    return tuple(map(np.concatenate, zip(*kept)))


def similar_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other tracks of each: ``track_id``, ``rank``, ``similar_id``, ``distance``.

    ``tracks`` holds unique ``track_id`` values and numeric columns without nulls.  Tracks with
    equal scores are searched as one point with their first ``k`` + 1 ids, which is all that any
    track can need of them.  Equal distances are ordered by id.
    """
    spark = tracks.sparkSession
    path = scratch_path(spark, "similar-tracks")
    measures = [F.col(c).cast("double") for c in tracks.columns if c != "track_id"]
    tracks.select("track_id", F.array(*measures).alias("point")).write.parquet(f"{path}/tracks")
    tracks = spark.read.parquet(f"{path}/tracks")
    by_id = Window.partitionBy("point").orderBy("track_id")
    (tracks.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
     .groupBy("point").agg(F.sort_array(F.collect_list("track_id")).alias("ids"))
     .write.parquet(f"{path}/points"))
    points = spark.read.parquet(f"{path}/points")

    share = min(1.0, SAMPLE / max(1, points.count()))
    sample = points.select("point").sample(share, seed=1) if share < 1 else points.select("point")
    cut_from = np.array([r["point"] for r in sample.collect()]).reshape(-1, len(measures))
    shared = spark.sparkContext.broadcast(cut_space(cut_from, max(4 * (k + 1), BOX_POINTS * share)))

    def place(batches):
        for batch in batches:
            yield batch.assign(box=shared.value.of(np.stack(batch["point"])))

    points.mapInPandas(place, "point array<double>, ids array<string>, box long").write.parquet(
        f"{path}/boxes")
    boxed = spark.read.parquet(f"{path}/boxes")

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        """The boxes to search for each point, by the distance of its k-th neighbour in its own."""
        own = np.stack(group["point"])
        reach = np.full(len(own), np.inf)
        if group["ids"].map(len).sum() > k:
            leaves = _leaves(own)
            for rows in leaves:
                if len(rows) > k:
                    far = _distances(own[rows, None], own[None, rows])
                    reach[rows] = np.partition(far, k, axis=1)[:, k]
            # k + 1 points hold at least k + 1 ids, the track's own among them.
            asked, _, far = _nearest(own, reach, own, leaves, k)
            last = np.flatnonzero(np.diff(asked, append=-1))
            reach[asked[last]] = far[last]
        boxes = [shared.value.within(p, d) for p, d in zip(own, reach)]
        return pd.DataFrame({"sound": group["ids"].str[0], "point": group["point"], "reach": reach,
                             "box": boxes})

    (boxed.groupBy("box").applyInPandas(
        plan, "sound string, point array<double>, reach double, box array<long>")
     .withColumn("box", F.explode("box")).write.parquet(f"{path}/searches"))
    searches = spark.read.parquet(f"{path}/searches")
    # One row per box; their number is bounded by the sample.
    searches.groupBy("box").agg(F.ceil(F.count("*") / SEARCHES_PER_TASK).alias("slices")).write.parquet(
        f"{path}/slices")

    def with_slices(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(spark.read.parquet(f"{path}/slices")), "box")

    asked = with_slices(searches).withColumn("slice", F.pmod(F.xxhash64("sound"), "slices"))
    held = with_slices(boxed).withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"sound": [], "distance": [], "ids": []})
        # Of points equally far away, those with the first ids are kept.
        held = held.iloc[np.argsort(held["ids"].str[0].to_numpy(object))]
        points = np.stack(held["point"])
        rows, places, far = _nearest(np.stack(asked["point"]), asked["reach"].to_numpy() * (1 + 1e-9),
                                     points, _leaves(points), k)
        return pd.DataFrame({"sound": asked["sound"].to_numpy()[rows], "distance": far,
                             "ids": held["ids"].to_numpy()[places]})

    near = (asked.groupBy("box", "slice").cogroup(held.groupBy("box", "slice"))
            .applyInPandas(search, "sound string, distance double, ids array<string>")
            .select("sound", "distance", F.explode("ids").alias("id"))
            .groupBy("sound").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "id"))),
                                          1, k + 1).alias("near")))
    named = points.select("point", F.col("ids")[0].alias("sound")).join(near, "sound")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("track_id")), 1, k)
    return tracks.join(named, "point").select("track_id", F.posexplode(others).alias("place", "other")).select(
        "track_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("similar_id"), "other.distance")


def similar_tracks_job(spark: SparkSession, base: str) -> DataFrame:
    """For every charting track, the ten others that sound most like it."""
    return similar_tracks(track_sounds(read_table(spark, base, "chart_entries")))
