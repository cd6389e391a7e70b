"""What the text classifiers share: bounded training samples and decision points."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(df: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    usable: Column, per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` rows of each label.

    ``usable`` selects rows of ``labels``; null labels and null texts are left out.  The
    choice depends only on the keys, so that reruns train the same model.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).select(key, label)
    picked = [known.where(F.col(label) == v).orderBy(F.xxhash64(key), key).limit(per_class)
              for v in (0, 1)]
    # At most 2 x per_class keys.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = (df.select(key, F.col(text).alias("body")).where("body is not null")
            .join(chosen, key).select(key, "body", F.col(label).alias("label")).toPandas())
    rows = rows.sort_values([key, "body"])
    return rows["body"].tolist(), rows["label"].to_numpy(np.int64)


def decision_point(logits: np.ndarray, labels: np.ndarray) -> float:
    """The logit that best splits label 0 below from label 1 above.

    Both labels weigh the same; among equally good cuts it is the middle of the widest gap.
    0 if a label is missing.
    """
    ones, zeros = int(labels.sum()), int((1 - labels).sum())
    if not ones or not zeros:
        return 0.0
    order = np.argsort(logits, kind="stable")
    sorted_logits, sorted_labels = logits[order], labels[order]
    below = np.cumsum(1 - sorted_labels) / zeros - np.cumsum(sorted_labels) / ones
    gaps = np.diff(sorted_logits)
    quality = np.where(gaps > 0, below[:-1], -np.inf)
    if not len(quality) or quality.max() == -np.inf:
        return 0.0
    best = np.flatnonzero(quality >= quality.max() - 1e-12)
    cut = best[np.argmax(gaps[best])]
    return float((sorted_logits[cut] + sorted_logits[cut + 1]) / 2)


def probability(logit: float) -> float:
    """The logistic function, safe for large values."""
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def log_odds(share: float) -> float:
    return math.log(share / (1 - share))
