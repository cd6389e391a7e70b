"""Column-level expressions; every function takes and returns ``Column`` objects."""

from chartlex.functions.text import (
    WHITESPACE_SPLIT,
    drop_final_empty,
    split_text_lines,
    tokenize,
    trim_controls,
)
from chartlex.functions.chart import (
    composite_key,
    float_text,
    month_bucket,
    month_prefix,
    parse_float32,
    report_sentence,
    strip_quotes,
)

__all__ = [
    "WHITESPACE_SPLIT",
    "composite_key",
    "float_text",
    "month_bucket",
    "month_prefix",
    "parse_float32",
    "report_sentence",
    "drop_final_empty",
    "split_text_lines",
    "strip_quotes",
    "tokenize",
    "trim_controls",
]
