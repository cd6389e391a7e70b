"""Count tokens without merging most words: many are one token as they stand.

The vocabulary is checked once, before the job: a string that the tokenizer turns into one
token counts as 1 wherever it appears as a word.  Only other words go through the merges, and
each distinct one does so once per task.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlex.llm.pieces import PieceEncoder, PieceValues, can_cut


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Strings that the tokenizer, given nothing else, encodes as a single token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = {tokenizer.decode([i], skip_special_tokens=False)
             for i in range(tokenizer.get_vocab_size())}
    texts = sorted(t for t in texts if t)
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, found) if len(e.ids) == 1)


@functools.lru_cache(maxsize=1)
def _counter(tokenizer_json: str, whole: frozenset[str]):
    """A function from texts to token counts, kept for all tasks that a Python worker runs."""
    if not can_cut(tokenizer_json):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    merge = PieceEncoder(tokenizer_json)
    pieces = PieceValues(lambda p: 1 if p in whole else len(merge(p)), operator.add)
    return lambda text: sum(pieces.of(text))


def with_token_counts(df: DataFrame, tokenizer_path: str, text: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text, by a ``tokenizers`` JSON file.

    No tokens are added, cut or padded; special strings inside a text count as the library
    counts them.  Null and empty texts have 0 tokens.  Only the driver needs the file.  A
    column called ``name`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    # Both are bounded by the tokenizer's vocabulary, a few megabytes.
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _counter(*shared.value)
        for texts in batches:
            yield pd.Series([tokens(t) if t else 0 for t in texts], dtype="int64")

    return df.withColumn(name, count(F.col(text)))
