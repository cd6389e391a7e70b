"""DataFrame -> DataFrame operators that the jobs are composed of."""
from chartlex.operators.tokens import explode_tokens, word_tokens
from chartlex.operators.aggregates import (
    SUMMARY_COLUMNS,
    best_row,
    count_by_key,
    finalize_summaries,
    group_argmax,
    group_max,
    group_mean,
    merge_counts,
    merge_summaries,
    partial_summary,
    positive_score,
    report_from_best,
)
from chartlex.operators.ordering import sort_by_key, with_row_position
from chartlex.operators.sketches import distinct_sketch, estimate, merge_distinct_sketches

__all__ = [
    "SUMMARY_COLUMNS",
    "best_row",
    "count_by_key",
    "distinct_sketch",
    "estimate",
    "explode_tokens",
    "finalize_summaries",
    "group_argmax",
    "group_max",
    "group_mean",
    "merge_counts",
    "merge_distinct_sketches",
    "merge_summaries",
    "partial_summary",
    "positive_score",
    "report_from_best",
    "sort_by_key",
    "with_row_position",
    "word_tokens",
]
