"""Laws that hold for any input: repartitioning changes nothing, counts add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from chartlex.operators.tokens import explode_tokens
from chartlex.plans.chart_reports import monthly_chart_report, top_titles_per_market_month
from chartlex.plans.word_counts import corpus_stats, word_count, word_count_per_file
from chartlex.sources.tables import read_table
from tests.helpers import normalize


def test_results_survive_repartitioning(spark, odd):
    entries = read_table(spark, odd, "chart_entries")
    corpus = read_table(spark, odd, "corpus_lines")
    for job, df in ((monthly_chart_report, entries), (top_titles_per_market_month, entries),
                    (word_count, corpus), (corpus_stats, corpus)):
        base = normalize(job(df).collect(), 9)
        assert normalize(job(df.repartition(11)).collect(), 9) == base
        assert normalize(job(df.repartition(3, "file_path" if "file_path" in df.columns
                                           else "country")).collect(), 9) == base


def test_word_counts_add_up(spark, odd):
    corpus = read_table(spark, odd, "corpus_lines")
    tokens = explode_tokens(corpus, keep=["file_path"]).count()
    counts = word_count(corpus)
    assert counts.agg(F.sum("n")).first()[0] == tokens
    per_file = word_count_per_file(corpus)
    summed = per_file.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    assert normalize(summed.collect()) == normalize(counts.collect())
    stats = {r.file_path: r for r in corpus_stats(corpus).collect()}
    for r in per_file.groupBy("file_path").agg(F.sum("n").alias("t")).collect():
        assert stats[r.file_path].n_tokens == r.t >= stats[r.file_path].n_lines
