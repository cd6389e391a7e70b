"""Words that follow each other in the books more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.functions.text import tokenize
from chartlex.plans.word_counts import TOKENIZE_LINE_SQL
from chartlex.sources.tables import read_table, scratch_path

#: Lines of a book whose neighbours one task looks up.
LINES_PER_BLOCK = 10_000


def neighbour_pairs(lines: DataFrame, text: str = "value", file: str = "file_path",
                    line_no: str = "line_no") -> DataFrame:
    """One row ``(first, second)`` per word and the next one in the same book.

    Pairs inside a line are formed where the line is read.  For pairs across lines only the
    outer words of each line are sorted, in blocks of a book, and then the outer words of
    each block: no task receives a whole book.  Lines that share a number keep a fixed order.
    """
    worded = lines.select(
        F.col(file).alias("book"), F.col(line_no).alias("line"), F.col(text).alias("body"),
        tokenize(text).alias("words")).where("words[0] <> ''")
    inner = worded.where(F.size("words") > 1).select(F.inline(F.zip_with(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")))))

    place = F.struct("line", "body")
    outer = worded.select("book", F.floor(F.col("line") / LINES_PER_BLOCK).alias("block"), "line",
                          F.xxhash64("body").alias("body"), F.col("words")[0].alias("opens"),
                          F.element_at("words", -1).alias("ends"))
    in_block = Window.partitionBy("book", "block").orderBy("line", "body")
    across_lines = outer.select(F.lag("ends").over(in_block).alias("first"),
                                F.col("opens").alias("second"))
    blocks = outer.groupBy("book", "block").agg(F.min_by("opens", place).alias("opens"),
                                                F.max_by("ends", place).alias("ends"))
    across_blocks = blocks.select(
        F.lag("ends").over(Window.partitionBy("book").orderBy("block")).alias("first"),
        F.col("opens").alias("second"))
    return inner.unionAll(across_lines.unionAll(across_blocks).where("first is not null"))


def word_pairs(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Pairs that occur at least ``min_count`` times, with their ``lift``.

    ``lift`` is ``n`` divided by the count to expect if the second word did not depend on the
    first.  Rare pairs count towards that too.  All pairs are counted once and stored; the
    totals per word come from the stored counts.
    """
    path = scratch_path(lines.sparkSession, "word-pairs")
    neighbour_pairs(lines).groupBy("first", "second").agg(
        F.count("*").alias("n")).write.parquet(path)
    counts = lines.sparkSession.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0]
    frequent = counts.where(F.col("n") >= min_count)
    firsts = counts.groupBy("first").agg(F.sum("n").alias("_n_first"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("_n_second"))
    # As doubles: the products outgrow 64-bit integers in large corpora.
    expected = F.col("_n_first").cast("double") * F.col("_n_second")
    return frequent.join(firsts, "first").join(seconds, "second").select(
        "first", "second", "n", (F.col("n").cast("double") * F.lit(total) / expected).alias("lift"))


def word_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    """Word pairs of the corpus that belong together."""
    return word_pairs(read_table(spark, base, "corpus_lines"))


#: The same result stated in SQL (DuckDB), used to test the job.
WORD_PAIRS_SQL = f"""
WITH words AS (
    SELECT file_path, line_no, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM ({TOKENIZE_LINE_SQL})),
pairs AS (
    SELECT word AS first, lead(word) OVER (PARTITION BY file_path ORDER BY line_no, place) AS second
    FROM words WHERE word <> ''),
counts AS (SELECT first, second, count(*) AS n FROM pairs WHERE second IS NOT NULL GROUP BY ALL)
SELECT first, second, n,
       n::DOUBLE * (SELECT sum(n) FROM counts)
       / (sum(n) OVER (PARTITION BY first) * sum(n) OVER (PARTITION BY second)) AS lift
FROM counts QUALIFY n >= 5
"""
