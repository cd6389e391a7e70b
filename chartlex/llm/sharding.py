"""Shards by rendezvous hashing: every key picks the shard that scores highest for it.

The score of a shard depends only on the key, the shard's number and its weight, so a
new shard can only win keys for itself and a removed one only gives up its own: no row
moves between two other shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) that ``key`` belongs to; shares follow ``weights``.

    A null key counts as one key of its own.  Shards of weight 0 take no rows.
    """
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 12)
        # Below 1 for all bits, so its logarithm is never 0.
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**52))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"),
                        F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    if not scores:
        raise ValueError("at least one shard needs a positive weight")
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float],
                  tie_columns: Sequence[str] = (), slices: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot``, the gapless position of the row in its shard.

    Slots are dealt by hash slice, and inside a slice by ``key`` and ``tie_columns``, so
    a shard is numbered by ``slices`` tasks and never as a whole.  ``tie_columns`` also
    spread rows that share a key (or have none).  Only the columns of ``df`` move in the
    one shuffle: pass the narrow columns and join wide ones later.  Columns of ``df`` that
    are named ``shard`` or ``slot`` are replaced.  An empty table gives an empty table.
    """
    ties = [F.col(c) for c in tie_columns]
    parts = df.select(
        F.struct(*[F.col(c) for c in df.columns if c.lower() not in ("shard", "slot")]).alias("row"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        F.pmod(F.xxhash64(F.lit("slice"), F.col(key), *ties), F.lit(slices)).alias("slice"))
    sizes = parts.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "slice",
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "slice").orderBy(
        F.col(f"row.{key}"), *[F.col(f"row.{c}") for c in tie_columns])
    # At most len(weights) x slices offsets exist, whatever the size of the data.
    return (parts.withColumn("place", F.row_number().over(inside))
            .join(F.broadcast(offsets), ["shard", "slice"])
            .select("row.*", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))
