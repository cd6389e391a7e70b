"""Classifiers: accuracy on labels they have not seen, and odd inputs.  All texts here are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlex.llm import jobs
from chartlex.llm.quality import train_quality, with_quality
from chartlex.llm.toxicity import train_toxicity, with_toxicity
from chartlex.llm.training import decision_point


@pytest.mark.parametrize("job, label, least", [
    (jobs.quality_job, "quality", 0.93), (jobs.toxicity_job, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    scored = job(spark, sf001)
    assert scored.count() == jobs.table(spark, sf001, "documents").count()
    held = scored.where("held_out").join(jobs.table(spark, sf001, "labels"), "doc_id")
    right, count = held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")),
                            F.count("*")).first()
    assert count > 50 and right >= least


def test_odd_texts_get_scores(spark):
    texts = ["good plain words " + str(i) for i in range(20)] + ["$$ ## bad " + str(i) for i in range(20)]
    labels = np.array([1] * 20 + [0] * 20)
    rows = spark.createDataFrame(
        [(1, None, 5.0), (2, "", 5.0), (3, "x" * 200_000, 5.0), (3, "word " * 50_000, 5.0)],
        "id int, text string, score double")
    for train, add in ((train_quality, with_quality), (train_toxicity, with_toxicity)):
        for marks in (labels, np.ones(40, np.int64)):
            scored = add(rows, train(texts, marks))
            assert scored.columns == rows.columns
            scores = [r["score"] for r in scored.collect()]
            assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
            assert scores[0] == scores[1]
        assert add(rows.limit(0), train(texts, labels)).count() == 0


def test_decision_point_is_in_the_widest_gap():
    assert decision_point(np.array([0.0, 1.0, 5.0, 6.0]), np.array([0, 0, 1, 1])) == 3.0
    assert decision_point(np.array([1.0, 1.0]), np.array([0, 1])) == 0.0
    assert decision_point(np.array([1.0, 2.0]), np.array([1, 1])) == 0.0
