"""Grouped aggregates of the chart report and of word counts.

The chart report per group is: the best row (highest positive, non-NaN score;
ties to the lowest sequence number, then the smallest label by bytes), the top
score with a floor of 0.0, and the row-weighted mean of all non-null scores.

The best row is found with ``min`` over a struct ``(-score, seq, label)``, which
Spark compares field by field; that makes the arg-max deterministic and lets
Spark merge partial results before the shuffle.  Partial summaries keep the
best row, the score total and the count, so they can be stored, merged in any
order and at any depth, and finalized into the exact mean at the end.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlex.functions.chart import strip_quotes

SUMMARY_COLUMNS = ["top_name", "top_seq", "max_score", "total", "n"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(keys: Iterable[Column | str]) -> list[Column]:
    return [_col(k) for k in keys]


def positive_score(score: Column | str) -> Column:
    """A score competes for the top when it is above zero and not NaN."""
    s = _col(score)
    return (s > 0) & ~F.isnan(s)


def best_row(score: Column | str, seq: Column | str, label: Column | str,
             floor: float | None = 0.0) -> Column:
    """Aggregate expression: struct ``(neg, seq, label)`` of the best row.

    With ``floor`` 0.0 only positive, non-NaN scores compete; with ``floor`` None
    every non-null, non-NaN score does.
    """
    s = _col(score)
    ok = positive_score(s) if floor is not None else (s.isNotNull() & ~F.isnan(s))
    return F.min(F.when(ok, F.struct((-s).alias("neg"), _col(seq).alias("seq"),
                                     _col(label).alias("label"))))


def report_from_best(best: Column | str, floor: float | None = 0.0) -> tuple[Column, Column, Column]:
    """``(top_name, top_seq, max_score)`` columns from a best-row struct."""
    b = _col(best)
    top = F.coalesce(b["label"], F.lit("")) if floor is not None else b["label"]
    score = -b["neg"]
    if floor is not None:
        score = F.coalesce(score, F.lit(floor))
    return top, b["seq"], score.cast("float")


def group_max(df: DataFrame, keys: list[Column | str], score: Column | str,
              floor: float | None = 0.0) -> DataFrame:
    """Largest positive, non-NaN score per group, else ``floor`` (``max_score``),
    and the plain maximum over non-null, non-NaN scores (``true_max``)."""
    s = _col(score)
    top = F.max(F.when(positive_score(s), s))
    if floor is not None:
        top = F.coalesce(top, F.lit(floor))
    return df.groupBy(*_names(keys)).agg(
        top.cast("float").alias("max_score"),
        F.max(F.when(~F.isnan(s), s)).cast("float").alias("true_max"),
    )


def group_argmax(df: DataFrame, keys: list[Column | str], score: Column | str,
                 label: Column | str, seq: Column | str,
                 floor: float | None = 0.0) -> DataFrame:
    """Label (double quotes removed) and sequence number of each group's best row.

    With ``floor`` None scores of any sign compete, and the result has ``max_score`` too.
    """
    agg = df.groupBy(*_names(keys)).agg(
        best_row(score, seq, strip_quotes(label), floor).alias("_best"))
    top, top_seq, top_score = report_from_best("_best", floor)
    columns = [F.coalesce(top, F.lit("")).alias("top_name"), top_seq.alias("top_seq")]
    if floor is None:
        columns.append(top_score.alias("max_score"))
    return agg.select(*[c for c in agg.columns if c != "_best"], *columns)


def group_mean(df: DataFrame, keys: list[Column | str], score: Column | str) -> DataFrame:
    """Row-weighted double mean of non-null scores (NaN spoils it) and their count."""
    s = _col(score)
    return df.groupBy(*_names(keys)).agg(
        F.avg(s.cast("double")).alias("avg_score"),
        F.count(s).alias("n_scores"),
    )


def count_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows per key; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def merge_counts(parts: DataFrame | Iterable[DataFrame], keys: list[str]) -> DataFrame:
    """Sum partial counts ``n`` per key.  Merged output can be merged again."""
    if not isinstance(parts, DataFrame):
        parts = reduce(lambda a, b: a.unionByName(b), list(parts))
    return (parts.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))
            .where(F.col("n") != 0))


def partial_summary(df: DataFrame, keys: list[Column | str], score: Column | str,
                    label: Column | str, seq: Column | str, count_rows: bool = False) -> DataFrame:
    """Fold rows into a mergeable summary per group.

    Columns: the keys, ``top_name``, ``top_seq``, ``max_score`` (best positive
    score or 0.0), ``total`` (double sum of non-null scores) and ``n`` (their
    count, repeats included); with ``count_rows`` also ``n_rows``, the number of
    rows whatever their score.
    """
    s = _col(score)
    extra = [F.count(F.lit(1)).alias("n_rows")] if count_rows else []
    agg = df.groupBy(*_names(keys)).agg(
        best_row(s, seq, strip_quotes(label)).alias("_best"),
        F.sum(s.cast("double")).alias("total"),
        F.count(s).alias("n"),
        *extra,
    )
    top, top_seq, top_score = report_from_best("_best")
    keep = agg.columns[: len(keys)]
    return agg.select(*keep, top.alias("top_name"), top_seq.alias("top_seq"),
                      top_score.alias("max_score"), "total", "n",
                      *(["n_rows"] if count_rows else []))


def merge_summaries(parts: DataFrame | Iterable[DataFrame], keys: list[str],
                    add: list[str] | None = None) -> DataFrame:
    """Merge partial summaries per key into one summary of the same columns.

    The best of bests is chosen by the same order (score, then lowest
    ``top_seq``, then smallest ``top_name``); totals and counts are added, as are
    the extra count columns in ``add``.  ``avg_score`` is ``total / n`` (null
    when ``n`` is 0).
    """
    add = add or []
    if not isinstance(parts, DataFrame):
        parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), list(parts))
    has_best = F.col("top_seq").isNotNull()
    agg = parts.groupBy(*keys).agg(
        F.min(F.when(has_best, F.struct((-F.col("max_score")).alias("neg"),
                                        F.col("top_seq").alias("seq"),
                                        F.col("top_name").alias("label")))).alias("_best"),
        F.sum("total").alias("total"),
        F.sum("n").cast("bigint").alias("n"),
        *[F.sum(c).cast("bigint").alias(c) for c in add],
    )
    top, top_seq, top_score = report_from_best("_best")
    return agg.select(*keys, top.alias("top_name"), top_seq.alias("top_seq"),
                      top_score.alias("max_score"), "total", "n", *add,
                      F.try_divide(F.col("total"), F.col("n")).alias("avg_score"))


def finalize_summaries(merged: DataFrame, keys: list[str]) -> DataFrame:
    """Report columns ``top_name, max_score, avg_score`` from merged summaries."""
    return merged.select(*keys, "top_name", "max_score",
                         F.try_divide(F.col("total"), F.col("n")).alias("avg_score"))
