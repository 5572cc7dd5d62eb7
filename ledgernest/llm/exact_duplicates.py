"""Exact copies of texts, found by sorting the texts themselves.

Sampled splitters deal the texts out by ranges of their bytes, each range is
sorted, and neighbours are compared in full. The sort goes by a text's first
bytes, its digest and then the document, so splitters stay short and a text
with very many copies spreads over several ranges. Only the texts at the edges
of ranges meet again, to join what a splitter has cut in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.operators.joins import broadcast_if_small
from ledgernest.sources.workspace import run_folder

# Leading bytes of a text that splitters hold.
HEAD = 32
COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "digest", "part", "run", "head", "tail"]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted texts as runs of equal ones: each row with its run, the run's size and its first document.

    Of a run that isn't over yet, only the documents are kept, not the texts.
    ``head`` and ``tail`` hold the first and the last text of the range, at its ends.
    """
    part, number = TaskContext.get().partitionId(), -1
    ids: list[pa.Array] = []
    digest = last = head = None

    def rows(doc_ids: pa.Array, digests: pa.Array, sizes: np.ndarray, first: int, tail=None) -> pa.RecordBatch:
        nonlocal head
        n, starts = len(doc_ids), np.cumsum(sizes) - sizes
        at = np.repeat(starts, sizes)
        ends = [pa.array([None] * k + [text] + [None] * (n - 1 - k), pa.binary()) for text, k in ((head, 0), (tail, n - 1))]
        head = None
        columns = [
            doc_ids,
            doc_ids.take(pa.array(at)),
            pa.array(np.repeat(sizes, sizes)),
            pa.array(at == np.arange(n)),
            digests,
            pa.array(np.full(n, part, np.int32)),
            pa.array(first + np.repeat(np.arange(len(sizes)), sizes)),
            *ends,
        ]
        return pa.RecordBatch.from_arrays(columns, COLUMNS)

    def open_run(tail=None) -> pa.RecordBatch:
        doc_ids = pa.concat_arrays(ids)
        return rows(doc_ids, pa.array([digest] * len(doc_ids), pa.binary()), np.array([len(doc_ids)]), number, tail)

    for batch in batches:
        if not batch.num_rows:
            continue
        texts, doc_ids = batch["text"], batch["doc_id"]
        new = np.ones(batch.num_rows, bool)
        new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        first = texts[0].as_py()
        if number < 0:
            head = first
        new[0] = number < 0 or first != last
        cuts = np.flatnonzero(new)
        ids.append(doc_ids[: cuts[0]] if len(cuts) else doc_ids)
        if len(cuts):
            if number >= 0:
                yield open_run()
            if len(cuts) > 1:
                whole = slice(cuts[0], cuts[-1])
                yield rows(doc_ids[whole], batch["digest"][whole], np.diff(cuts), number + 1)
            number += len(cuts)
            ids, digest = [doc_ids[cuts[-1] :]], batch["digest"][int(cuts[-1])].as_py()
        last = texts[batch.num_rows - 1].as_py()
    if number >= 0:
        yield open_run(last)


def _joined_runs(edges: list) -> list[tuple]:
    """Rows (part, run, keep_id, group_size, first) for runs that splitters cut, from one row per range, in order."""
    found, chain = [], []

    def close() -> None:
        if len(chain) > 1:
            total = sum(size for *_, size in chain)
            found.extend((part, run, chain[0][2], total, k == 0) for k, (part, run, _, _) in enumerate(chain))

    for edge in edges:
        if chain and edge["linked"]:
            chain.append((edge["part"], 0, edge["head_keep"], edge["head_size"]))
        if not edge["linked"] or edge["last_run"]:
            close()
            chain = [(edge["part"], edge["last_run"], edge["tail_keep"], edge["tail_size"])]
    close()
    return found


def exact_duplicates(
    spark: SparkSession, documents: DataFrame, text: Column | None = None, keep_largest: bool = False
) -> DataFrame:
    """Every row of ``documents`` with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (the document that stays: the smallest
    doc_id, or the largest), ``group_size``, ``kept`` and ``digest`` (SHA-256 of
    the text's UTF-8 bytes). ``text`` is the normalised text to compare, the
    column ``text`` as it is by default; null counts as empty. Of each group
    exactly one row is kept, also if several rows share its doc_id; a null
    doc_id stays only if the group has no other. No documents give no rows.
    """
    kind = documents.schema["doc_id"].dataType
    value = F.coalesce(F.col("text") if text is None else text, F.lit("")).cast("binary")
    order = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()
    texts = documents.select("doc_id", value.alias("text"), F.monotonically_increasing_id().alias("tie"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = [F.substring("text", 1, HEAD), F.col("digest"), order, F.col("tie")]
    ranges = texts.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")

    name = kind.simpleString()
    kinds = [name, name, "long", "boolean", "binary", "int", "long", "binary", "binary"]
    stored = run_folder(spark, "exact_duplicates")
    ranges.mapInArrow(_runs, ", ".join(map(" ".join, zip(COLUMNS, kinds)))).write.parquet(stored)
    rows = spark.read.parquet(stored)

    # One row per range from here on.
    heads = rows.where("head IS NOT NULL").select("part", "head", F.col("keep_id").alias("head_keep"), F.col("group_size").alias("head_size"))
    tails = rows.where("tail IS NOT NULL").select(
        "part", "tail", F.col("keep_id").alias("tail_keep"), F.col("group_size").alias("tail_size"), F.col("run").alias("last_run")
    )
    parts = sorted(r["part"] for r in tails.select("part").collect())
    follows = spark.createDataFrame([*zip(parts[1:], parts)], "part int, before int")
    before = follows.join(tails.select(F.col("part").alias("before"), F.col("tail").alias("text_before")), "before")
    edges = heads.join(tails.drop("tail"), "part").join(before, "part", "left")
    linked = F.coalesce(F.col("head") == F.col("text_before"), F.lit(False)).alias("linked")
    found = edges.select("part", "head_keep", "head_size", "tail_keep", "tail_size", "last_run", linked).collect()
    joined = spark.createDataFrame(
        _joined_runs(sorted(found, key=lambda r: r["part"])),
        f"part int, run long, whole_keep {name}, whole_size long, first boolean",
    )
    merged = rows.drop("head", "tail").join(broadcast_if_small(joined), ["part", "run"], "left")
    cut = F.col("first").isNotNull()
    return merged.select(
        "doc_id",
        F.when(cut, F.col("whole_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("first", F.lit(True))).alias("kept"),
        "digest",
    )
