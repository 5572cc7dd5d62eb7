"""Exact token totals for every context limit, from a histogram of document lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgernest.llm.byte_pairs import LibraryCodec, codec
from ledgernest.sources.workspace import run_folder

# Lengths summed together first, so that no window holds more than this many rows.
LENGTHS_PER_BIN = 64


def token_count(text: Column, path: str) -> Column:
    """How many ids the vocabulary file ``path`` makes of ``text``; 0 for null and empty text."""

    @F.arrow_udf("long")
    def count_of(texts: pa.Array) -> pa.Array:
        own = codec(path, LibraryCodec)
        return pa.array([len(own.encode(x.as_py())) for x in texts], pa.int64())

    return count_of(F.coalesce(text, F.lit("")))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, each with what that context limit would mean.

    ``documents`` have exactly this length and ``longer_documents`` exceed it.
    ``fitting_share`` is the share of documents that fit, so the first row where
    it reaches q is the q-quantile. ``truncated_tokens`` is the total left when
    every document is cut at this length, ``lost_tokens`` what the cut removes.
    No documents give no rows.
    """
    # Stored, as it is read twice and the texts should be encoded once.
    folder = run_folder(lengths.sparkSession, "length_histogram")
    lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).write.parquet(folder)
    counted = lengths.sparkSession.read.parquet(folder)
    counted = counted.withColumn("bin", F.floor(F.col("n_tokens") / LENGTHS_PER_BIN))
    bins = counted.groupBy("bin").agg(
        F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t")
    )
    above = W.orderBy(F.desc("bin")).rowsBetween(W.unboundedPreceding, -1)
    every = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    bins = bins.select(
        "bin",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(every).alias("all_documents"),
        F.sum("t").over(every).alias("all_tokens"),
    )
    longer = W.partitionBy("bin").orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, -1)
    tokens = F.col("documents") * F.col("n_tokens")
    summed = counted.join(bins, "bin").select(
        "n_tokens",
        "documents",
        "all_documents",
        (F.col("d_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("longer_documents"),
        (F.col("t_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("longer_tokens"),
        "all_tokens",
    )
    lost = F.col("longer_tokens") - F.col("longer_documents") * F.col("n_tokens")
    return summed.select(
        "n_tokens",
        "documents",
        "longer_documents",
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("fitting_share"),
        (F.col("all_tokens") - lost).alias("truncated_tokens"),
        lost.alias("lost_tokens"),
    )
