"""Connected components of a link table, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys with more than this part of all rows are joined by broadcast, so there are fewer of them.
FREQUENT = 1 / 10_000


def join_uneven(rows: DataFrame, per_key: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with one row per key, whose column ``n`` has the key's number of rows.

    ``total`` is the number of ``rows``.  The few keys that hold much of them are broadcast, so
    that their rows stay where they are; no other key can overload a task.
    """
    frequent = F.col("n") > total * FREQUENT
    few = F.broadcast(per_key.where(frequent).drop("n"))
    rest = rows.join(F.broadcast(per_key.where(frequent).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(per_key.where(~frequent).drop("n"), key))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)``.

    Each round hangs the neighbours of every node under the smallest of them; a few rounds
    flatten any component to a star.  Links stay in tables that are checkpointed per round,
    so nothing of their size reaches the driver or one task.  Repeated links and links from
    a node to itself are allowed.
    """
    def ends(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20)")),
                                                    F.lit(0))).first()

    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = ends(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"),
                                       F.count(F.lit(1)).alias("n"))
        larger = (join_uneven(both.where("b > a"), lowest, "a", seen[0])
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
        edges = (join_uneven(larger, lowest, "a", larger.count())
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("e")).select("e.a", "e.b").where("a <> b").distinct().checkpoint())
        now = ends(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
