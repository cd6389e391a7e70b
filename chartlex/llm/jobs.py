"""The operators applied to whole tables: ``*_job(spark, base)`` reads ``<base>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.llm.decontamination import hit_words, is_contaminated, mark_benchmark_text
from chartlex.llm.divergence import judge_divergence
from chartlex.llm.lexical_search import search_texts
from chartlex.llm.mixing import mix_sources
from chartlex.llm.packing import pack_documents
from chartlex.llm.periodic_runs import with_periodic_runs
from chartlex.llm.quality import train_quality, with_quality
from chartlex.llm.sanitise import KINDS, find_personal_data
from chartlex.llm.sharding import assign_shards, rendezvous_shard
from chartlex.llm.simhash import near_duplicate_groups
from chartlex.llm.token_counts import with_token_counts
from chartlex.llm.token_files import read_token_files, write_token_files
from chartlex.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from chartlex.llm.training import labelled_sample
from chartlex.sources.tables import scratch_path

SHARDS = 40
#: Labelled documents of each class that a classifier learns from, at most.
TRAINING_ROWS = 1_500
QUALITY_CUT, TOXIC_CUT = 0.3, 0.7
TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_total(text: Column) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def sharding_job(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 even shards by ``doc_id``, and where a 41st shard would put them."""
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, base, "documents").select(
        "doc_id", (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"))
    placed = assign_shards(rows, "doc_id", [1.0] * SHARDS, tie_columns=["text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def mixing_job(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    sizes = table(spark, base, "documents").select(
        "doc_id", "source", word_total(F.col("text")).alias("size")).checkpoint()
    return mix_sources(sizes, "source", "size", ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    judged = judge_divergence(table(spark, base, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"),
        "class_distance", "word_distance")


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(table(spark, base, "documents"), "doc_id")
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")


def decontamination_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    marked = mark_benchmark_text(table(spark, base, "documents").select("doc_id", "text"),
                                 table(spark, base, "benchmark"))
    return marked.select(
        "doc_id", "overlap.n_words", hit_words().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def token_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as packed token ids, and describe them from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, base, "documents"), path, tokenizer_file())
    return read_token_files(spark, path)


def token_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 1,024 tokens."""
    counted = with_token_counts(table(spark, base, "documents").select("doc_id", "text"),
                                tokenizer_file())
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a key, from the CRC-32 of its text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document, learned from four of five label folds."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    texts, labels = labelled_sample(
        documents, table(spark, base, "labels"), "doc_id", "text", "quality",
        fold(F.col("doc_id"), 5) != 0, TRAINING_ROWS)
    scored = with_quality(documents, train_quality(texts, labels, decide_at=QUALITY_CUT))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The toxicity classifier, learned from two of three label folds."""
    texts, marks = labelled_sample(documents, labels, "doc_id", "text", "toxic",
                                   fold(F.col("doc_id"), 3) != 1, TRAINING_ROWS)
    return train_toxicity(texts, marks, decide_at=TOXIC_CUT)


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of each document."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, toxicity_model(documents, table(spark, base, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_CUT).cast("int").alias("predicted"))


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by kind, and a digest of all places."""
    found = find_personal_data(table(spark, base, "documents").select("doc_id", "text"))
    spans = F.col("spans")

    def joined(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in KINDS[:4]]
    by_pattern = joined(F.filter(spans, lambda s: s["kind"] != "term"))
    return found.select("doc_id", *counts,
                        F.sha2(by_pattern.cast("binary"), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all."""
    found = with_periodic_runs(documents.select("doc_id", "text"))
    runs = F.col("repetition.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("often"))))
    lines = F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", *[r[f].cast("string") for f in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("repetition.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.often")).alias("period"),
        F.expr("1000 * longest.length div -longest.often").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def search_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_texts(table(spark, base, "documents"), table(spark, base, "benchmark"))


def packing_job(spark: SparkSession, base: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens; one row per piece of a document."""
    pieces = pack_documents(table(spark, base, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
