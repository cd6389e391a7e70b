"""From raw documents to token files: the stages of a training corpus, one after another.

Each stage works on all that the one before it kept.  Results between stages are written as
Parquet under ``spark.checkpoint.dir`` and read back, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlex.llm.decontamination import is_contaminated, mark_benchmark_text
from chartlex.llm.jobs import TOXIC_CUT, table, tokenizer_file, toxicity_model, word_total
from chartlex.llm.mixing import mix_sources
from chartlex.llm.simhash import drop_near_duplicates
from chartlex.llm.token_files import read_token_files, write_token_files
from chartlex.llm.toxicity import with_toxicity
from chartlex.sources.tables import scratch_path


def whole(docs: DataFrame) -> DataFrame:
    """Each document as the one column ``document``, so that results next to it clash with none."""
    return docs.select(F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject.

    Null and empty texts stay.  All columns are returned as they came, whatever their names,
    and an empty table gives an empty table; so it is with the stages up to the mix.
    """
    model = toxicity_model(docs.select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return with_toxicity(whole(docs), model, "document.text").where(
        F.col("score") < TOXIC_CUT).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group; texts without words are one group."""
    return drop_near_duplicates(docs, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items; null texts stay."""
    marked = mark_benchmark_text(whole(docs), table(spark, sf_dir, "benchmark"), "document.text")
    return marked.where(~is_contaminated()).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it.

    A null source is a source of its own.  Texts without words weigh nothing.
    """
    mixed = mix_sources(whole(docs), "document.source", word_total(F.col("document.text")),
                        ["document.doc_id"])
    return mixed.where("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files; one row per document tells where its ids lie.

    Null and empty texts are just the end id; an empty table gives no rows.
    """
    path = scratch_path(spark, "corpus-tokens")
    write_token_files(docs, path, tokenizer_file())
    return read_token_files(spark, path).withColumn("token_set", F.lit(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
