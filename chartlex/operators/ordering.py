"""Global ordering with dense positions, without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_row_position(df: DataFrame, *order: Column | str, name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the global order ``order``.

    The data is range-partitioned and sorted, then checkpointed so that the
    partition boundaries are fixed; each partition's offset is the sum of the
    sizes of the partitions before it.  Only one row per partition is combined
    globally, so the extra work does not grow with the data.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_rid"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_rid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per partition of ``ordered``: its size is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_before") + F.col("_rid") - F.col("_first") + 1).alias(name)
    return out.select(pos, *[F.col(c) for c in df.columns])


def sort_by_key(df: DataFrame, key: Column | str, name: str = "pos") -> DataFrame:
    """Rows with a dense position ``pos`` in ascending UTF-8 byte order of ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    return with_row_position(df, k, name=name).orderBy(name)
