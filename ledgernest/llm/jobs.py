"""Entry points of the training-data operators: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm import byte_pairs, languages, lengths, packing, quality, token_files, toxicity
from ledgernest.llm.collocations import collocations
from ledgernest.llm.exact_duplicates import exact_duplicates
from ledgernest.llm.near_duplicates import Similarity, near_duplicates
from ledgernest.llm.sampling import fold
from ledgernest.llm.tokenizer_files import tokenizer_file
from ledgernest.llm.top_scores import top_scores
from ledgernest.llm.word_model import log_probabilities
from ledgernest.sources.workspace import run_folder

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Scores from here on count as toxic.
TOXIC_FROM = 0.3


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table of documents."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare tokenizers."""
    path = tokenizer_file(BYTE_VOCABULARY)
    encoded = read_documents(spark, folder).select("doc_id", byte_pairs.round_trip(F.col("text"), path).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What every possible context limit means for the documents: how many fit and how many tokens are lost."""
    counted = lengths.token_count(F.col("text"), tokenizer_file(BYTE_VOCABULARY)).alias("n_tokens")
    return lengths.length_histogram(read_documents(spark, folder).select(counted))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(spark, read_documents(spark, folder), tokenizer_file(BYTE_VOCABULARY))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as compressed token files, read them back and show where each document lies."""
    files = run_folder(spark, "stored_tokens")
    token_files.write_token_files(spark, read_documents(spark, folder), tokenizer_file(WORD_VOCABULARY), files, end=2)
    documents = token_files.read_token_files(spark, files)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, line and symbol counts and whether it is kept after line-first cleaning."""
    judged = read_documents(spark, folder).select("doc_id", quality.quality(F.col("text")).alias("quality"))
    return judged.select("doc_id", "quality.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, learnt from the labelled documents outside the held-out fold."""
    documents = read_documents(spark, folder).withColumn("held_out", fold("doc_id", 4) == 2)
    model = languages.train(documents.where("not held_out"), tokenizer_file(PIECE_VOCABULARY))
    found = documents.select("doc_id", "held_out", languages.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels outside the held-out fold."""
    documents = read_documents(spark, folder).select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 4) != 2)
    model = toxicity.train(documents.where("not held_out"), labels)
    scored = documents.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and which one of each is kept."""
    return near_duplicates(spark, read_documents(spark, folder), Similarity(words=3, percent=85))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best matches among all vectors for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_scores(spark, vectors, F.col("vec_id") % 20 == 0)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document's text is, learnt from the documents outside the held-out fold."""
    return log_probabilities(spark, read_documents(spark, folder).withColumn("held_out", fold("doc_id", 5) == 1))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are the same to the last byte; the latest doc_id of each stays."""
    rows = exact_duplicates(spark, read_documents(spark, folder), keep_largest=True)
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words belong together most."""
    return collocations(spark, read_documents(spark, folder))
