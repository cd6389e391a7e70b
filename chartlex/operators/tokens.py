"""Token generators over line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlex.functions.text import tokenize


def explode_tokens(lines: DataFrame, text: str = "value", keep: list[str] | None = None,
                   keep_empty: bool = True) -> DataFrame:
    """One row per token occurrence with its 0-based position ``pos`` and ``word``.

    With ``keep_empty`` off, empty tokens give no row, so blank lines vanish.
    """
    keep = keep or []
    out = lines.select(*keep, F.posexplode(tokenize(text)).alias("pos", "word"))
    if not keep_empty:
        out = out.where(F.col("word") != "")
    return out


def word_tokens(lines: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence, column ``word`` (no position)."""
    keep = keep or []
    return lines.select(*keep, F.explode(tokenize(text)).alias("word"))
