"""Quality classifier on averaged subword vectors.

Every word and every character n-gram of it has a vector in a hashed table.  Marks stand for
what single words cannot show: a word or line that repeats the one before it, and the start
of the text, which keeps very short texts near the average.  A document is the average of its
vectors, and a softmax layer turns that into the two classes.  Both are
trained by stochastic gradient descent on a bounded sample of labelled documents.

The output depends on each vector only through a sum, so scoring needs one number per
word: what the word adds to the evidence for the better class.
"""

from __future__ import annotations

import functools
import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlex.llm.training import decision_point, log_odds, probability

BUCKETS = 1 << 17
#: Words whose evidence a task remembers.
REMEMBERED = 1_000_000


def word_features(word: str) -> list[int]:
    """Table rows of a word: the word itself and its character 3- and 4-grams."""
    marked = f"<{word}>"
    grams = [marked[i:i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode("utf-8", "surrogatepass")) % BUCKETS for g in (marked + "=", *grams)]


def text_marks(text: str, words: list[str]) -> dict[str, int]:
    """Extra words that count repeated neighbours and mark the start."""
    lines = text.split("\n")
    return {"\0start": 6,
            "\0word again": sum(map(operator.eq, words, islice(words, 1, None))),
            "\0line again": 4 * sum(map(operator.eq, lines, islice(lines, 1, None)))}


@dataclass
class QualityModel:
    """Evidence for label 1 per table row, and the offset of the whole."""

    evidence: np.ndarray
    offset: float

    @functools.cached_property
    def score(self):
        """A function from texts to scores.

        It remembers the words that it has met, for all tasks that a Python worker runs.
        """
        table = self.evidence.tolist()

        class Evidence(dict):
            def __missing__(self, word: str) -> complex:
                rows = word_features(word)
                # Evidence in the real part, number of vectors in the imaginary one: one sum adds both.
                found = complex(sum([table[r] for r in rows]), len(rows))
                if len(self) < REMEMBERED:
                    self[word] = found
                return found

        known = Evidence()

        def score(text: str | None) -> float:
            words = (text or "").split()
            total = sum(map(known.__getitem__, words))
            for mark, n in text_marks(text or "", words).items():
                total += n * known[mark]
            return probability(self.offset + total.real / total.imag)

        return score


def train_quality(texts: list[str], labels: np.ndarray, decide_at: float = 0.5, size: int = 8,
                  epochs: int = 8, rate: float = 0.5, batch: int = 32, seed: int = 5) -> QualityModel:
    """Fit the vectors and the output layer; one text in five only sets the decision point.

    Scores are shifted so that ``decide_at`` separates the labels best.  Without texts of both
    labels every score is ``decide_at``.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), log_odds(decide_at))
    rng = np.random.default_rng(seed)
    docs = []
    for text in texts:
        rows = Counter()
        words = text.split()
        for word, n in [*Counter(words).items(), *text_marks(text, words).items()]:
            for row in word_features(word):
                rows[row] += n
        ids = np.fromiter(rows.keys(), np.int32, len(rows))
        share = np.fromiter(rows.values(), np.float32, len(rows))
        docs.append((ids, share / max(1.0, share.sum())))
    vectors = rng.normal(0, 0.1, (BUCKETS, size))
    output, bias = rng.normal(0, 0.5, (size, 2)), np.zeros(2)
    seen = np.full(BUCKETS, 1e-8)
    order = rng.permutation(len(docs))
    held, used = order[:len(docs) // 5], order[len(docs) // 5:]
    weight = len(used) / (2 * np.maximum(1, np.bincount(labels[used], minlength=2)))
    for _ in range(epochs):
        for start in range(0, len(used), batch):
            chosen = rng.choice(used, batch)
            ids = np.concatenate([docs[i][0] for i in chosen])
            share = np.concatenate([docs[i][1] for i in chosen])
            owner = np.repeat(np.arange(batch), [len(docs[i][0]) for i in chosen])
            mean = np.stack([np.bincount(owner, share * vectors[ids, d], batch)
                             for d in range(size)], axis=1)
            logits = mean @ output + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(batch), labels[chosen]] -= 1
            error = chance * weight[labels[chosen]][:, None] / batch
            back = error @ output.T
            output -= rate * mean.T @ error * 10
            bias -= rate * error.sum(axis=0)
            # Steps are scaled per row by what the row has moved, as rare features need.
            rows, place = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(place, share * back[owner, d], len(rows))
                             for d in range(size)], axis=1)
            seen[rows] += (step**2).mean(axis=1)
            vectors[rows] -= rate * 0.2 * step / np.sqrt(seen[rows])[:, None]
    evidence = vectors @ (output[:, 1] - output[:, 0])
    evidence[seen <= 1e-8] = 0.0
    logits = np.array([evidence[docs[i][0]] @ docs[i][1] for i in (held if len(held) else used)])
    cut = decision_point(logits, labels[held if len(held) else used])
    return QualityModel(evidence, log_odds(decide_at) - cut)


def with_quality(df: DataFrame, model: QualityModel, text: str = "text",
                 name: str = "score") -> DataFrame:
    """Add the probability that a text belongs to the better class.

    Null and empty texts get the score of a text that only starts.  A column called ``name`` is
    replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared.value.score
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return df.withColumn(name, run(F.col(text)))
