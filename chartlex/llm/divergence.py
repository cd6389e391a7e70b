"""Quality rules that compare each document with what its language usually looks like.

Every language has two reference histograms, counted over all its documents: character
classes, and its most common words beside all others.  A document whose own histograms lie too far
away, by Jensen-Shannon distance, is rejected.  Short documents are not judged by a
histogram that they cannot fill.  Plain counts of repeated words, repeated lines and
symbols come along.

Words are the runs between ASCII white space.  Arrays are kept primitive (word hashes
instead of words) wherever a lambda walks them, which is where the time goes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlex.sources.tables import scratch_path

#: Everything but lower-case ASCII letters, white space and non-ASCII characters.
_PLAIN = "[a-z \\t-\\r\\x{80}-\\x{10FFFF}]+"
#: Classes counted among the remaining marks; other marks form one more class.
_MARK_CLASSES = ("[A-Z]", "[0-9]", "[.,;:!?'\"()-]", "[#*$%&|<>]")


@dataclass(frozen=True)
class DivergenceRules:
    """Limits of the two comparisons; distances run from 0 (alike) to 1 (disjoint).

    Chance moves the words of short texts further from their language.  So the square of the
    word distance may exceed that of its limit by ``short_text_allowance`` over the words.
    """

    max_class_distance: float = 0.30
    max_word_distance: float = 0.22
    short_text_allowance: float = 2.5
    min_chars: int = 400
    min_words: int = 50
    min_language_words: int = 5_000
    common_words: int = 16


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once, however often later expressions name it.

    The one-element generator keeps Spark from copying ``value`` into each use.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _words(text: Column) -> Column:
    lines_joined = F.replace(text, F.lit("\n"), F.lit(" "))
    spaced = F.when(lines_joined.rlike("[\\t-\\r]"),
                    F.translate(lines_joined, "\t\x0b\f\r", "    ")).otherwise(lines_joined)
    return F.array_remove(F.split(spaced, " "), "")


def common_words(df: DataFrame, text: str, language: str, rules: DivergenceRules) -> DataFrame:
    """One row per language: hashes and counts of its most common words.

    The last count is that of all other words, so that a text without any common word lies
    far from its language.  Every document counts; rows without
    a language form a language of their own.
    """
    counts = (df.select(F.col(language).alias("lang"), F.explode(_words(F.col(text))).alias("word"))
              .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all_words"))
    top = (counts.withColumn("place", F.row_number().over(order))
           .where(F.col("place") <= rules.common_words).groupBy("lang")
           .agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top")))
    found = top.alias("t").join(totals.alias("a"), F.col("t.lang").eqNullSafe(F.col("a.lang")))
    listed = F.transform("top", lambda t: t["n"].cast("double"))
    return found.select(
        F.col("t.lang").alias("ref_lang"),
        F.transform("top", lambda t: F.xxhash64(t["word"])).alias("common"),
        F.concat(listed, F.array(F.col("all_words") - F.aggregate(
            listed, F.lit(0.0), lambda a, v: a + v))).alias("word_counts"),
        F.col("all_words").alias("language_words"))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: word places inside three-word windows that occur again.

    The 64-bit hashes of the windows are sorted together with their places, which brings equal
    windows side by side.  Texts without a repeated window are not sorted.
    """
    count = F.size("hashes")
    windows = F.array_compact(F.zip_with(
        F.zip_with("hashes", F.slice("hashes", F.lit(2), count),
                   lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1))),
        F.slice("hashes", F.lit(3), count), lambda ab, c: ab.bitwiseXOR(F.shiftleft(c, 2))))
    df = _with(df, "windows", windows)
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(
        h.alias("hash"), i.alias("place"))))
    df = _with(df, "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)
               .otherwise(F.array().cast("array<struct<hash:bigint,place:int>>")))
    twins = F.array_compact(F.zip_with(
        "ordered", F.slice("ordered", F.lit(2), F.size("ordered")),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))))
    places = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(F.flatten(twins)), lambda i: F.array(i, i + 1, i + 2))))
    return df.withColumn("n_repeat_words", F.size(places).cast("long")).drop(
        "windows", "ordered")


def _distance(mine: str, reference: str) -> Column:
    """Jensen-Shannon distance (base 2) of two columns of shares."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    terms = F.zip_with(mine, reference, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, v: a + v) / 2, F.lit(0.0)))


def _with_shares(df: DataFrame, name: str, counts: str) -> DataFrame:
    """Add the array ``counts`` divided by its sum; null if the sum is 0."""
    df = _with(df, f"{name}_total", F.aggregate(counts, F.lit(0.0), lambda a, v: a + v))
    total = F.nullif(F.col(f"{name}_total"), F.lit(0.0))
    return _with(df, name, F.when(total.isNotNull(), F.transform(counts, lambda v: v / total)))


def judge_divergence(df: DataFrame, keep: Sequence[str], text: str = "text",
                     language: str = "lang",
                     rules: DivergenceRules = DivergenceRules()) -> DataFrame:
    """The columns ``keep`` of every row, text counts, two distances and ``usual``.

    A document is unusual if ``class_distance`` or ``word_distance`` exceeds its limit.  A
    distance is null, and does not count, if the document or its language is too short for
    it.  Null texts count as empty; empty texts are usual.  Equal texts of one language get
    equal results, and an empty table gives an empty table.  Texts are read twice and never
    shuffled; the counts are stored once under the session's checkpoint folder.
    """
    spark = df.sparkSession
    docs = df.select(F.struct(*keep).alias("kept"), F.col(language).alias("lang"),
                     F.coalesce(F.col(text), F.lit("")).alias("body"))
    common_path = scratch_path(spark, "common-words")
    common_words(docs, "body", "lang", rules).write.parquet(common_path)
    # One short row per language; read back from files, so that Spark knows its size.
    common = spark.read.parquet(common_path)
    rows = docs.join(common, F.col("lang").eqNullSafe(F.col("ref_lang")), "left").drop("ref_lang")
    rows = _with(rows, "words", _words(F.col("body")))
    rows = _with(rows, "hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = _with_repeated_words(rows)
    rows = _with(rows, "marks", F.regexp_replace("body", _PLAIN, ""))
    rows = _with(rows, "places", F.array_remove(F.transform(
        "hashes", lambda h: F.coalesce(F.array_position("common", h), F.lit(0))), 0))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    word_chars = F.length(F.array_join("words", ""))
    classes = [F.regexp_count("marks", F.lit(c)) for c in _MARK_CLASSES]
    counted_path = scratch_path(spark, "text-counts")
    rows.select(
        "kept", "lang", "word_counts", "language_words",
        F.size("words").cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
        classes[3].cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.length("body").alias("n_chars"),
        F.concat(F.transform(
            F.sequence(F.lit(1), F.size("common")),
            lambda k: F.size(F.filter("places", lambda p: p == k)).cast("double")),
            F.array((F.size("words") - F.size("places")).cast("double"))).alias("my_words"),
        F.array(*[c.cast("double") for c in classes],
                F.length("marks").cast("double"),
                (F.length("body") - word_chars).cast("double"),
                (F.octet_length("body") - F.length("body")).cast("double"),
                F.length("body").cast("double")).alias("my_classes")).write.parquet(counted_path)
    counted = spark.read.parquet(counted_path)
    width = len(_MARK_CLASSES) + 4
    shapes = counted.groupBy("lang").agg(F.array(*[
        F.sum(F.col("my_classes")[i]) for i in range(width)]).alias("class_counts"))
    known = counted.join(shapes.withColumnRenamed("lang", "shape_lang"),
                         F.col("lang").eqNullSafe(F.col("shape_lang")))
    for name, counts in (("p_class", "my_classes"), ("q_class", "class_counts"),
                         ("p_word", "my_words"), ("q_word", "word_counts")):
        known = _with_shares(known, name, counts)
    enough = F.col("language_words") >= rules.min_language_words
    judged = known.select(
        "kept.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(enough & (F.col("n_chars") >= rules.min_chars),
               _distance("p_class", "q_class")).alias("class_distance"),
        F.when(enough & (F.col("n_words") >= rules.min_words),
               _distance("p_word", "q_word")).alias("word_distance"))
    excess = F.col("word_distance") * F.col("word_distance") - rules.max_word_distance ** 2
    return judged.withColumn("usual", ~(
        F.coalesce(F.col("class_distance") > rules.max_class_distance, F.lit(False))
        | F.coalesce(excess * F.col("n_words") > rules.short_text_allowance, F.lit(False))))
