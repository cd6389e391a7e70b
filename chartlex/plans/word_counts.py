"""Token frequencies of a text corpus.

Tokens come from :func:`chartlex.functions.text.tokenize`.  Counting is a grouped
aggregation with map-side combining, so frequent short words cost one partial
row per task before the shuffle, whatever their share of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlex.functions.text import (
    drop_final_empty,
    split_at_line_breaks,
    tokenize,
    trim_controls,
)
from chartlex.operators.aggregates import count_by_key, merge_counts
from chartlex.operators.tokens import explode_tokens, word_tokens
from chartlex.sources.tables import read_table


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(word, n)``: occurrences of every token over all lines, blank lines adding ``""``."""
    return count_by_key(word_tokens(lines, text), ["word"])


def word_count_per_file(lines: DataFrame, text: str = "value", file: str = "file_path") -> DataFrame:
    """``(file_path, word, n)``: token frequencies of each file separately."""
    return count_by_key(word_tokens(lines, text, keep=[file]), [file, "word"])


def document_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per line of each non-null document (LF, CR and CRLF end a line).

    The split is materialized first, so that the final-terminator rule reuses it.
    """
    parts = documents.select(split_at_line_breaks(text).alias("_parts"))
    return parts.select(F.explode(drop_final_empty("_parts")).alias("value"))


def word_count_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Word count over whole documents, each split into lines first."""
    return word_count(document_lines(documents, text))


def word_count_documents_per_lang(documents: DataFrame, text: str = "text",
                                  lang: str = "lang") -> DataFrame:
    """``(lang, word, n)``: token frequencies of the documents of each language.

    Documents are split into lines and tokenized as in :func:`word_count_documents`;
    a null language forms its own group.
    """
    parts = documents.select(lang, split_at_line_breaks(text).alias("_parts"))
    lines = parts.select(lang, F.explode(drop_final_empty("_parts")).alias("value"))
    return count_by_key(word_tokens(lines, keep=[lang]), [lang, "word"])


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties by ascending byte order; ``rank`` 1..k.

    Spark keeps the best ``k`` rows per task and merges those, so only ``k`` rows
    per task ever reach the final step.
    """
    best = counts.where(F.col("word") != "").orderBy(F.desc("n"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
    return best.select(rank.cast("int").alias("rank"), "word", "n")


def corpus_stats(lines: DataFrame, text: str = "value", file: str = "file_path") -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens and longest line in code points.

    One pass: each line is tokenized once, and the line's own figures travel on
    its first token (every line has at least one).  A first aggregation by
    (file, word) spreads frequent words over many tasks; a second one by file
    adds them up.
    """
    tokens = lines.select(file, F.col(text).alias("_v"),
                          F.posexplode(tokenize(text)).alias("_pos", "word"))
    first = F.col("_pos") == 0
    # Line figures are evaluated on the line's first token only, not once per token.
    per_word = tokens.groupBy(file, "word").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(first, 1)).alias("_lines"),
        F.count(F.when(first & (trim_controls("_v") == ""), 1)).alias("_blank_lines"),
        F.max(F.when(first, F.char_length("_v"))).alias("_max_chars"),
    )
    return per_word.groupBy(file).agg(
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.sum("_blank_lines").cast("bigint").alias("n_blank"),
        F.sum("_n").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.max("_max_chars").cast("int").alias("max_line_chars"),
    )


def trimmed_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_path", "line_no", trim_controls("value").alias("trimmed"))


def tokenized_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_path", "line_no", tokenize("value").alias("tokens"))


# ---- jobs over the tables folder -------------------------------------------------


def _corpus(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_lines")


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count(_corpus(spark, base))


def word_count_per_file_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count_per_file(_corpus(spark, base))


def word_count_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count_documents(read_table(spark, base, "documents"))


def word_count_documents_per_lang_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count_documents_per_lang(read_table(spark, base, "documents"))


def top_words_job(spark: SparkSession, base: str) -> DataFrame:
    return top_words(word_count(_corpus(spark, base)))


def corpus_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return corpus_stats(_corpus(spark, base))


def trim_line_job(spark: SparkSession, base: str) -> DataFrame:
    return trimmed_lines(_corpus(spark, base))


def tokenize_line_job(spark: SparkSession, base: str) -> DataFrame:
    return tokenized_lines(_corpus(spark, base))


def explode_tokens_job(spark: SparkSession, base: str, keep_empty: bool = True) -> DataFrame:
    return explode_tokens(_corpus(spark, base), keep=["file_path", "line_no"],
                          keep_empty=keep_empty)


def merge_word_counts(parts: DataFrame) -> DataFrame:
    """Sum partial ``(word, n)`` counts; the result can be merged again."""
    return merge_counts(parts, ["word"])


# ---- the same results stated in SQL (DuckDB), used to test the jobs ----------------

# Trim U+0000..U+0020 at both ends, then split at runs of space, TAB, LF, VT, FF and CR.
_TOKENS = r"""string_split_regex(regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
                                  '[ \t\n\x0B\f\r]+')"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_TOKENS.format(x='value')}) AS word FROM corpus_lines)
GROUP BY word"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_path, word, count(*)::BIGINT AS n
FROM (SELECT file_path, unnest({_TOKENS.format(x='value')}) AS word FROM corpus_lines)
GROUP BY file_path, word"""

WORD_COUNT_DOCUMENTS_SQL = f"""
WITH lines AS (
  SELECT unnest(string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)\\z', ''),
                                   '\\r\\n|\\r|\\n')) AS line
  FROM documents WHERE text IS NOT NULL)
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_TOKENS.format(x='line')}) AS word FROM lines)
GROUP BY word"""

WORD_COUNT_DOCUMENTS_PER_LANG_SQL = f"""
WITH lines AS (
  SELECT lang, unnest(string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)\\z', ''),
                                         '\\r\\n|\\r|\\n')) AS line
  FROM documents WHERE text IS NOT NULL)
SELECT lang, word, count(*)::BIGINT AS n
FROM (SELECT lang, unnest({_TOKENS.format(x='line')}) AS word FROM lines)
GROUP BY lang, word"""

TOP_WORDS_SQL = f"""
SELECT rank::INTEGER AS rank, word, n
FROM (SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
      FROM ({WORD_COUNT_SQL}) WHERE word <> '')
WHERE rank <= 100"""

CORPUS_STATS_SQL = f"""
WITH lines AS (SELECT file_path, value, {_TOKENS.format(x='value')} AS tokens FROM corpus_lines),
words AS (SELECT file_path, count(DISTINCT word)::BIGINT AS n_words
          FROM (SELECT file_path, unnest(tokens) AS word FROM lines) GROUP BY file_path)
SELECT l.file_path, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE regexp_matches(value, '^[\\x00-\\x20]*$'))::BIGINT AS n_blank,
       sum(len(tokens))::BIGINT AS n_tokens, any_value(w.n_words) AS n_words,
       max(length(value))::INTEGER AS max_line_chars
FROM lines l JOIN words w USING (file_path) GROUP BY l.file_path"""

TRIM_LINE_SQL = r"""
SELECT file_path, line_no,
       regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS trimmed
FROM corpus_lines"""

TOKENIZE_LINE_SQL = f"""
SELECT file_path, line_no, {_TOKENS.format(x='value')} AS tokens FROM corpus_lines"""

EXPLODE_TOKENS_SQL = f"""
SELECT file_path, line_no, (i - 1)::INTEGER AS pos, tokens[i] AS word
FROM (SELECT file_path, line_no, {_TOKENS.format(x='value')} AS tokens FROM corpus_lines),
     LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS i)"""
