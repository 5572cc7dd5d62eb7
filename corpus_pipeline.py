"""From raw documents to packed training sequences, in four stages that each read what the last one kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm import languages, packing, quality
from ledgernest.llm.near_duplicates import near_duplicates
from ledgernest.llm.sampling import fold
from ledgernest.llm.tokenizer_files import tokenizer_file
from ledgernest.operators.joins import broadcast_if_small
from ledgernest.sources.workspace import run_folder

# A language is certain from this probability.
CERTAIN = 0.5


def _kept(documents: DataFrame, verdict: Column, condition: str) -> DataFrame:
    """The ``documents``, all columns as they were, whose ``verdict`` meets ``condition``."""
    judged = documents.select(F.struct("*").alias("document"), verdict.alias("verdict"))
    return judged.where(condition).select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that line-first cleaning keeps, without their failing and repeated lines.

    ``n_chars``, where there is one, becomes the length of what is left.
    """
    cleaned = docs.withColumn("text", quality.clean_if_kept(F.col("text"))).where("text IS NOT NULL")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that the labelled documents teach.

    It must fit that language about as well as the language's own documents do,
    a fifth of which are not trained on to show that. Without any labelled
    document all are kept.
    """
    taught = docs.where(~fold("doc_id", 5).eqNullSafe(0))
    model = languages.train(taught, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs
    model = languages.bounded(docs, model)
    return _kept(docs, languages.identify(F.col("text"), model), f"verdict.score >= {CERTAIN}")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    A doc_id may be null or stand in several rows, so rows are told apart by a stored number.
    """
    stored = run_folder(spark, "distinct_documents")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    numbered.write.option("compression", "zstd").parquet(stored)
    rows = spark.read.parquet(stored)
    groups = near_duplicates(spark, rows.select(F.col("row").alias("doc_id"), "document.text"))
    named = rows.select("row", "document.doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    named.groupBy("component_id").agg(first.alias("first")).select("first.row").write.parquet(f"{stored}-kept")
    kept = spark.read.parquet(f"{stored}-kept")
    return rows.join(broadcast_if_small(kept), "row", "left_semi").select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences, with their token ids."""
    return packing.pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again by the next."""
    root = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
