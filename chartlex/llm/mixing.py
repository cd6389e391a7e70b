"""Mix sources to target weights with pivotal dependent rounding.

Every row of a source should appear ``target / source size`` times.  The whole part is
certain; the fraction is settled by rounding rows in pairs: two open rows trade words at
random, each in fair proportion, until one of them is either taken or left.  A trade
never changes the words that the pair holds together, so a source misses its target by
no more than its one last open row, most of which a final correction makes up for.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a word that trades are counted in; whole numbers keep the sums exact.
UNIT = 1 << 20
#: Source tables of up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources take ``weights`` in turn in code-point order, null last, and share the total
    size by weight.  No target exceeds ``cap`` times its source; what is cut off goes to
    the others by weight.  The window sorts one row per source, not the data.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    ordered = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.lit(float(cap)) * F.col("source_size")
    levels = (
        sizes.withColumn("weight", F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))).cast("int") + 1))
        # A source is full once the words per unit of weight reach full_at.
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything)
                              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                    / F.sum("weight").over(after)))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (levels.withColumn("target", F.least(limit, level * F.col("weight")))
            .drop("weight", "full_at", "level"))


def _settle(rows: Column, seed: int) -> Column:
    """Fold an array of (held, room, id) structs into its settled rows and one open row.

    ``held`` of ``room`` word parts are promised to each row.
    """
    item = "struct<held:bigint,room:bigint,id:bigint>"
    start = F.struct(F.lit(None).cast(item).alias("open"),
                     F.array().cast(f"array<{item}>").alias("settled"))

    def is_open(x: Column) -> Column:
        return (x["held"] > 0) & (x["held"] < x["room"])

    def trade(state: Column, x: Column) -> Column:
        a = state["open"]
        both = is_open(a) & is_open(x)
        up = F.when(both, F.least(a["room"] - a["held"], x["held"])).otherwise(F.lit(0))
        down = F.when(both, F.least(a["held"], x["room"] - x["held"])).otherwise(F.lit(0))
        luck = F.pmod(F.xxhash64(a["id"], x["id"], F.lit(seed)), F.lit(UNIT)) / F.lit(float(UNIT))
        moved = F.when(luck * (up + down) < down, up).otherwise(-down)
        left = F.struct((a["held"] + moved).alias("held"), a["room"].alias("room"),
                        a["id"].alias("id"))
        right = F.struct((x["held"] - moved).alias("held"), x["room"].alias("room"),
                         x["id"].alias("id"))
        traded = F.struct(left.alias("left"), right.alias("right"))
        # The one-element array names the traded pair, so that it is computed once.
        return F.when(a.isNull(), F.struct(x.alias("open"), state["settled"].alias("settled"))) \
            .otherwise(F.transform(F.array(traded), lambda t: F.when(
                is_open(t["left"]),
                F.struct(t["left"].alias("open"),
                         F.concat(state["settled"], F.array(t["right"])).alias("settled")))
                .otherwise(F.struct(
                    t["right"].alias("open"),
                    F.concat(state["settled"], F.array(t["left"])).alias("settled"))))[0])

    return F.aggregate(rows, start, trade)


def _correct(decided: DataFrame, few_sources: bool) -> DataFrame:
    """Turn over the one rounded row per source that brings it nearest to its target.

    After the last rounding a source may be off by half a long document; a row of about
    that many words makes up for it.
    """
    words = F.col("words")
    missing = decided.groupBy("s").agg(
        (F.first("target") - F.sum(words * (F.col("whole") + F.coalesce(F.col("up"), F.lit(False))
                                            .cast("int")))).alias("missing"))
    rest = F.abs(F.col("missing") + F.when(F.col("up"), words).otherwise(-words))
    best = (decided.where("up is not null").alias("d")
            .join(missing.alias("m"), F.col("d.s").eqNullSafe(F.col("m.s")))
            .where(rest < F.abs("missing")).groupBy("d.s")
            .agg(F.min(F.struct(rest.alias("rest"), "z", "i")).alias("turn"))
            .select(F.col("s").alias("turn_s"), "turn"))
    if few_sources:
        best = F.broadcast(best)
    turned = F.coalesce((F.col("turn.z") == F.col("z")) & (F.col("turn.i") == F.col("i")),
                        F.lit(False))
    taken = F.coalesce(F.col("up") != turned, F.lit(False))
    return decided.join(best, F.col("s").eqNullSafe(F.col("turn_s")), "left").select(
        "s", "z", "i", "source_size", "target",
        (F.col("whole") + taken.cast("int")).cast("int").alias("copies"))


def mix_sources(df: DataFrame, source: str, size: Column | str, key: Sequence[str],
                weights: Sequence[float] = (5, 2, 1), cap: float = 3.0, seed: int = 17,
                group_rows: int = 256) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``size`` counts words (null: 0).  Rows that are equal in ``key``, source and size are
    settled together and get the same ``copies``; key columns may be null.  Random choices
    depend only on the keys and ``seed``, so that reruns agree.  The rounding is a tree:
    groups of about ``group_rows`` rows each leave one open row for the next level.  An
    empty table gives an empty table; input columns named like the new ones, in any case, are
    replaced.
    """
    new = ("source_size", "target", "copies")
    rows = df.select(F.struct(*[F.col(c) for c in df.columns if c.lower() not in new]).alias("row"),
                     F.col(source).alias("source"),
                     F.coalesce((F.col(size) if isinstance(size, str) else size).cast("long"),
                                F.lit(0)).alias("size"),
                     F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0null"))
                                  for c in key]).alias("id"))
    units = (rows.groupBy("source", "size", "id").agg(F.count(F.lit(1)).alias("n"))
             .checkpoint())
    sources = source_targets(
        units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                    F.count(F.lit(1)).alias("units")), weights, cap).checkpoint()
    found = sources.agg(F.count(F.lit(1)), F.max("units")).first()
    if found[0] <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    same_source = units["source"].eqNullSafe(sources["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    room = F.col("size") * F.col("n") * F.lit(UNIT)
    shares = (units.join(sources, same_source)
              .select(units["source"], "size", "id", "source_size", "target",
                      F.floor(rate).alias("whole"), room.alias("room"),
                      F.floor((rate - F.floor(rate)) * room).alias("held"),
                      F.pmod(F.xxhash64("id", F.lit("group")),
                             F.ceil(F.col("units") / group_rows)).alias("group")))
    open_rows = shares.where("held > 0").select(
        "source", "group", F.struct("held", "room", "id").alias("item"))
    levels = 1 + math.ceil(math.log(max(1, (found[1] or 1) / group_rows), group_rows))
    settled = []
    for level in range(levels):
        folded = (open_rows.groupBy("source", "group")
                  .agg(_settle(F.sort_array(F.collect_list("item")), seed + level).alias("f"))
                  .checkpoint())
        settled.append(folded.select("source", F.explode("f.settled").alias("item")))
        open_rows = folded.select("source", F.floor(F.col("group") / group_rows).alias("group"),
                                  F.col("f.open").alias("item"))
    # One open row per source is left: it goes to the nearer side.
    settled.append(open_rows.select("source", "item"))
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.unionByName(more)
    taken = taken.where(F.col("item.held") * 2 >= F.col("item.room")).select(
        F.col("source").alias("taken_source"), F.col("item.id").alias("taken_id"),
        F.col("item.room").alias("taken_room"))
    decided = shares.join(taken, shares["source"].eqNullSafe(taken["taken_source"])
                          & (shares["id"] == taken["taken_id"])
                          & (shares["room"] == taken["taken_room"]), "left").select(
        shares["source"].alias("s"), F.col("size").alias("z"), F.col("id").alias("i"),
        "source_size", "target", "whole", (F.col("room") / UNIT).alias("words"),
        F.when(F.col("held") > 0, F.col("taken_id").isNotNull()).alias("up")).checkpoint()
    decided = _correct(decided, found[0] <= BROADCAST_SOURCES)
    return (rows.join(decided, rows["source"].eqNullSafe(decided["s"])
                      & (rows["size"] == decided["z"]) & (rows["id"] == decided["i"]))
            .select("row.*", *new))
