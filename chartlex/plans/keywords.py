"""Words that set a book apart: frequent in it and rare in the other books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.plans.word_counts import WORD_COUNT_PER_FILE_SQL, word_count_per_file
from chartlex.sources.tables import read_table


def book_keywords(lines: DataFrame, k: int = 10, text: str = "value",
                  file: str = "file_path") -> DataFrame:
    """The ``k`` words of each book with the highest TF-IDF weight.

    ``weight`` is ``n * ln(books / n_books)``, rounded to 6 decimals; equal weights are ordered
    by the word's bytes.  Words that stand in every book are left out.  The text is tokenized
    once: the number of books per word comes from the counts per book.
    """
    books = lines.agg(F.count_distinct(file)).first()[0]
    counts = word_count_per_file(lines, text, file).where("word <> ''")
    holders = counts.groupBy("word").agg(F.count("*").alias("n_books")).where(F.col("n_books") < books)
    weight = F.round(F.col("n") * F.ln(F.lit(books) / F.col("n_books")), 6)
    weighed = counts.join(holders, "word").withColumn("weight", weight)
    best_first = Window.partitionBy(file).orderBy(F.col("weight").desc(), "word")
    return weighed.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        file, "rank", "word", "n", "n_books", "weight")


def book_keywords_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten most characteristic words of each book of the corpus."""
    return book_keywords(read_table(spark, base, "corpus_lines"))


#: The same result stated in SQL (DuckDB), used to test the job.
BOOK_KEYWORDS_SQL = f"""
WITH counts AS (SELECT * FROM ({WORD_COUNT_PER_FILE_SQL}) WHERE word <> ''),
weighed AS (
    SELECT file_path, word, n, count(*) OVER (PARTITION BY word) AS n_books,
           round(n * ln((SELECT count(DISTINCT file_path) FROM corpus_lines)
                        / count(*) OVER (PARTITION BY word)), 6) AS weight
    FROM counts)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS rank,
       word, n, n_books, weight
FROM weighed WHERE weight > 0
QUALIFY rank <= 10
"""
