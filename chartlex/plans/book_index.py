"""An index of the corpus: the books and lines where each word stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.operators.tokens import explode_tokens
from chartlex.plans.word_counts import TOKENIZE_LINE_SQL
from chartlex.sources.tables import read_table, scratch_path


def book_index(lines: DataFrame, text: str = "value", file: str = "file_path",
               line_no: str = "line_no") -> DataFrame:
    """One row per word and book: ``n`` occurrences, and ``line_nos``, each line once, ascending.

    Each task gathers the lines of a word in a book before they move, so a frequent word
    costs one row per task and book.
    """
    words = explode_tokens(lines, text, [file, line_no], keep_empty=False)
    return words.groupBy("word", file).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_set(line_no)).alias("line_nos"))


def write_book_index(index: DataFrame, path: str) -> None:
    """Store the index as a Parquet table in the new folder ``path``, in order of its words.

    Each file holds a range of words, and Parquet keeps the least and greatest word of every
    part of a file, so that a lookup skips all parts that cannot hold its word.
    """
    index.repartitionByRange("word").sortWithinPartitions("word").write.parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word; only the parts of files whose range holds it are read."""
    return spark.read.parquet(path).where(F.col("word") == word)


def book_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the index of the whole corpus and return the stored table."""
    path = scratch_path(spark, "book-index")
    write_book_index(book_index(read_table(spark, base, "corpus_lines")), path)
    return spark.read.parquet(path)


#: The same result stated in SQL (DuckDB), used to test the job.
BOOK_INDEX_SQL = f"""
SELECT word, file_path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_path, line_no, unnest(tokens) AS word FROM ({TOKENIZE_LINE_SQL}))
WHERE word <> '' GROUP BY word, file_path
"""
