"""Toxicity classifier: a small convolutional network over hashed word embeddings.

A word's embedding is the sum of the vectors of the word and of its beginnings, so inflected
forms resemble each other.  Filters of several widths slide over the words, the strongest
response of each filter in the whole text is kept, and one layer turns those into a score.
Every language gets its own decision point, and scores are shifted to put it at one fixed
value.  The language is judged from the text itself.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlex.llm.training import decision_point, log_odds, probability
from chartlex.llm.words import plain_words

#: Features are told apart by a hash of this many values; only those met in training have a vector.
HASHES = 1 << 28
WIDTHS = (1, 2, 3)
#: Words whose embedding a task remembers, and words that filters slide over at once.
REMEMBERED = 500_000
SPAN = 1 << 15

#: Frequent function words that tell languages apart.
LANGUAGE_WORDS = {
    "en": "the of and to that is was for with",
    "de": "der die und den von das mit ist nicht",
    "fr": "le les des et du une est dans pour",
    "es": "el los del las y por una con para",
}
LANGUAGES = tuple(LANGUAGE_WORDS)
_LANGUAGE_OF = {w.encode(): i for i, words in enumerate(LANGUAGE_WORDS.values())
                for w in words.split()}


def word_features(word: bytes) -> list[int]:
    """Hashes of the word and of its beginnings of 3 to 7 bytes."""
    return [zlib.crc32(word + b"=") % HASHES] + [
        zlib.crc32(word[:n]) % HASHES for n in range(3, 8) if len(word) >= n]


@dataclass
class ToxicityModel:
    """``rows`` maps feature hashes to ``vectors``; row 0 is that of unknown features."""

    rows: dict[int, int]
    vectors: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    output: np.ndarray
    bias: float
    cuts: np.ndarray
    decide_at: float

    def embed(self, word: bytes) -> np.ndarray:
        """The word's embedding, followed by one mark per language."""
        found = np.zeros(self.vectors.shape[1] + len(LANGUAGES), np.float32)
        known = [r for f in word_features(word) if (r := self.rows.get(f))]
        if known:
            found[:-len(LANGUAGES)] = self.vectors[known].sum(axis=0)
        if word in _LANGUAGE_OF:
            found[_LANGUAGE_OF[word] - len(LANGUAGES)] = 1
        return found

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter over embedded words, and where it starts."""
        padded = np.concatenate([words, np.zeros((max(WIDTHS) - 1, words.shape[1]), words.dtype)])
        best, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            response = sum(padded[k:k + len(words)] @ weights[k] for k in range(width))
            at = response.argmax(axis=0)
            best.append(response[at, np.arange(response.shape[1])])
            places.append(at)
        return np.concatenate(best), np.concatenate(places)

    @functools.cached_property
    def score(self):
        """A function from texts to scores.

        It remembers the words that it has met, for all tasks that a Python worker runs.
        """
        size = self.vectors.shape[1]
        table = np.zeros((REMEMBERED + 1, size + len(LANGUAGES)), np.float32)
        blank = self.output @ np.maximum(self.offsets, 0) + self.bias
        model = self

        class Places(dict):
            def __missing__(self, word: bytes) -> int:
                vector = model.embed(word)
                # Words without any vector or mark share row 0.
                place = 0
                if vector.any():
                    self.used += 1
                    place = self.used
                    if place >= len(table):
                        raise OverflowError
                    table[place] = vector
                self[word] = place
                return place

        known = Places()
        known.used = 0

        def rows_of(words: list[bytes]) -> np.ndarray:
            return table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

        def score(text: str | None) -> float:
            words = plain_words(text)
            best, votes = np.full(len(self.offsets), -np.inf), np.zeros(len(LANGUAGES))
            for start in range(0, len(words), SPAN):
                part = words[start:start + SPAN + max(WIDTHS) - 1]
                try:
                    rows = rows_of(part)
                except OverflowError:
                    known.clear()
                    known.used = 0
                    rows = rows_of(part)
                votes += rows[:SPAN, size:].sum(axis=0)
                best = np.maximum(best, self.pooled(rows[:, :size])[0])
            logit = blank if not words else (
                self.output @ np.maximum(best + self.offsets, 0) + self.bias)
            return probability(float(logit) - self.cuts[language(votes)] + log_odds(self.decide_at))

        return score


def language(votes: np.ndarray) -> int:
    """The language with most function words; one past the last if there are none."""
    return int(votes.argmax()) if votes.max() > 0 else len(LANGUAGES)


def train_toxicity(texts: list[str], labels: np.ndarray, decide_at: float = 0.5, size: int = 8,
                   per_width: int = 6, steps: int = 8_000, rate: float = 0.05,
                   min_texts: int = 3, least_for_language: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit the network by stochastic gradient descent, then one decision point per language.

    The first number of a vector starts from how unevenly the two labels use the feature, and
    each step sees the text without a third of its words; both keep the network from learning
    single texts by heart.  Features of fewer than ``min_texts`` texts get no vector.  One text
    in four only helps to set the decision points; languages with fewer than
    ``least_for_language`` texts of either label use the point of all texts together.
    """
    rng = np.random.default_rng(seed)
    docs = [plain_words(t) for t in texts]
    order = rng.permutation(len(docs))
    # A quarter of the texts is kept from the network, to show it as it meets new texts.
    used = order[len(docs) // 4:]
    spread = Counter(f for i in used for f in {f for w in set(docs[i]) for f in word_features(w)})
    rows = {f: n for n, f in enumerate((f for f, c in spread.items() if c >= min_texts), start=1)}
    model = ToxicityModel(
        rows, rng.normal(0, 0.05, (len(rows) + 1, size)),
        [rng.normal(0, 0.5, (w, size, per_width)) for w in WIDTHS],
        np.zeros(per_width * len(WIDTHS)), rng.normal(0.3, 0.1, per_width * len(WIDTHS)), -1.0,
        np.zeros(len(LANGUAGES) + 1), decide_at)
    model.vectors[0] = 0
    by_label = [used[labels[used] == v] for v in (0, 1)]
    if not len(by_label[0]) or not len(by_label[1]):
        return model
    in_toxic = Counter(f for i in by_label[1] for f in {f for w in set(docs[i]) for f in word_features(w)})
    total, toxic = (np.array([0] + [c[f] for f in rows], np.float64) for c in (spread, in_toxic))
    share = total / len(used)
    spread_by_chance = np.sqrt(share * (1 - share) * (1 / len(by_label[0]) + 1 / len(by_label[1])))
    uneven = toxic / len(by_label[1]) - (total - toxic) / len(by_label[0])
    sigmas = uneven / np.maximum(spread_by_chance, 1e-9)
    # Up to three standard deviations count as chance.
    model.vectors[:, 0] = np.clip(np.sign(sigmas) * np.maximum(np.abs(sigmas) - 3, 0) / 20, -0.2, 1)
    for weights in model.filters:
        weights[:, 0] = np.abs(weights[:, 0])
    width = 6
    features = {}
    for i in order:
        for w in docs[i]:
            if w not in features:
                known = [rows.get(f, 0) for f in word_features(w)]
                features[w] = known + [0] * (width - len(known))
    coded = [np.array([features[w] for w in doc], np.int32).reshape(-1, width) for doc in docs]
    for step in range(steps):
        label = step % 2
        doc = coded[rng.choice(by_label[label])]
        doc = doc[rng.random(len(doc)) < 2 / 3]
        if not len(doc):
            continue
        words = model.vectors[doc].sum(axis=1)
        best, places = model.pooled(words)
        hidden = np.maximum(best + model.offsets, 0)
        error = probability(float(model.output @ hidden + model.bias)) - label
        pace = rate * (1 - 0.9 * step / steps)
        back = error * model.output * (hidden > 0)
        model.output -= pace * (error * hidden + 1e-4 * model.output)
        model.bias -= pace * error
        model.offsets -= pace * back
        for n, (w, weights) in enumerate(zip(WIDTHS, model.filters)):
            part = slice(n * per_width, (n + 1) * per_width)
            if not back[part].any():
                continue
            for k in range(w):
                at = places[part] + k
                inside = at < len(doc)
                push = back[part] * inside
                at = np.minimum(at, len(doc) - 1)
                change = (push[:, None] * weights[k].T)
                weights[k] -= pace * words[at].T * push
                np.subtract.at(model.vectors, doc[at].reshape(-1),
                               0.2 * pace * np.repeat(change, width, axis=0))
        model.vectors[0] = 0
    _set_cuts(model, docs, labels, least_for_language)
    return model


def _set_cuts(model: ToxicityModel, docs: list[list[bytes]], labels: np.ndarray, least: int) -> None:
    logits, spoken = np.zeros(len(docs)), np.zeros(len(docs), np.int64)
    for i, doc in enumerate(docs):
        rows = np.array([model.embed(w) for w in doc]).reshape(len(doc), -1)
        if len(doc):
            size = model.vectors.shape[1]
            best, _ = model.pooled(rows[:, :size])
            logits[i] = model.output @ np.maximum(best + model.offsets, 0) + model.bias
            spoken[i] = language(rows[:, size:].sum(axis=0))
    model.cuts[:] = decision_point(logits, labels)
    for n in range(len(model.cuts)):
        mine = spoken == n
        if min(np.bincount(labels[mine], minlength=2)) >= least:
            model.cuts[n] = decision_point(logits[mine], labels[mine])


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text",
                  name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; the whole text counts.

    Null and empty texts get the score of a text without any known word.  A column called
    ``name`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = shared.value.score
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return df.withColumn(name, run(F.col(text)))
