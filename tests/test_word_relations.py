"""Word pairs and the book index against SQL and made-up books."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartlex.plans import book_index as bi
from chartlex.plans import word_pairs as wp
from tests.conftest import duck
from tests.helpers import assert_same_rows

LINES = "file_path string, line_no long, value string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(wp.word_pairs_job, wp.WORD_PAIRS_SQL),
                                     (bi.book_index_job, bi.BOOK_INDEX_SQL)], ids=["pairs", "index"])
def test_job_matches_sql_statement(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base).sql(sql))


def test_pairs_cross_lines_and_blocks_but_not_books(spark, monkeypatch):
    monkeypatch.setattr(wp, "LINES_PER_BLOCK", 3)
    rows = [("a", 1, "ha ha ha"), ("a", 2, " "), ("a", 3, "one"), ("a", 4, ""), ("a", 11, "two  three"),
            ("a", 12, "four"), ("b", 1, "five"), ("c", 1, None), ("c", 2, "")]
    lines = spark.createDataFrame(rows, LINES)
    assert sorted(map(tuple, wp.neighbour_pairs(lines).collect())) == [
        ("ha", "ha"), ("ha", "ha"), ("ha", "one"), ("one", "two"), ("three", "four"), ("two", "three")]
    found = {r[:2]: r[2:] for r in map(tuple, wp.word_pairs(lines, min_count=2).collect())}
    assert found == {("ha", "ha"): (2, 2 * 6 / (3 * 2))}
    assert wp.word_pairs(lines.limit(0)).count() == 0


def test_lookup_reads_the_files_that_can_hold_the_word(spark, tmp_path):
    lines = spark.range(2000).select(
        F.lit("a").alias("file_path"), F.col("id").alias("line_no"),
        F.format_string("w%04d common common", "id").alias("value"))
    path = str(tmp_path / "index")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        bi.write_book_index(bi.book_index(lines), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = bi.look_up(spark, path, "w0700")
    assert [tuple(r) for r in found.collect()] == [("w0700", "a", 1, [700])]
    common = bi.look_up(spark, path, "common").first()
    assert common["n"] == 4000 and common["line_nos"] == list(range(2000))
    assert "EqualTo(word,w0700)" in found._jdf.queryExecution().toString()
    ranges = sorted(tuple(r) for r in spark.read.parquet(path).groupBy(
        F.input_file_name()).agg(F.min("word"), F.max("word")).select("min(word)", "max(word)").collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert bi.book_index(lines.limit(0)).count() == 0
