"""Mergeable distinct-count sketches (HLL) per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 slots give a relative standard error near 0.8 %.
HLL_LG_K = 14


def distinct_sketch(df: DataFrame, keys: list[Column | str], value: Column | str,
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch (binary ``sketch``) of the text ``value`` per group.

    Sketches skip empty strings, so every value gets a constant character in front.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return df.groupBy(*keys).agg(
        F.hll_sketch_agg(F.concat(F.lit("="), text), lg_k).alias("sketch"))


def merge_distinct_sketches(sketches: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Union stored HLL sketches per group into one sketch per group."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate(sketch: Column | str) -> Column:
    """Estimated number of distinct values of an HLL sketch, as a double."""
    return F.hll_sketch_estimate(sketch).cast("double")
