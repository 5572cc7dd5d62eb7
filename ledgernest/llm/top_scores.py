"""Exact top-k inner products over an index ordered by impact.

The index stores vectors in blocks. Within a block every component is posted in
the segment of its size, quantised to STEP; segments are processed from the
largest impact down, for many queries at once. After each one, what the
unprocessed components can still add is bounded by the norms of both sides.
Processing stops once that bound proves which vectors can't be among the best;
the others are scored exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgernest.sources.workspace import run_folder

VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 2048
# Queries scored at once against a block.
QUERIES_AT_ONCE = 256
STEP = 8
BLOCK = "size int, block long, ids binary, parts binary"


def integer_blocks(vectors: DataFrame, scale: int, most: int) -> DataFrame:
    """Blocks of at most ``most`` vectors (vec_id, embedding) of equal size as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)

        def closed(size: int) -> pa.RecordBatch:
            nonlocal number
            number += 1
            rows = waiting.pop(size)
            ids, parts = np.array([i for i, _ in rows], np.int64), np.stack([x for _, x in rows])
            values = [pa.array([size], pa.int32()), pa.array([number], pa.int64()), pa.array([ids.tobytes()]), pa.array([parts.tobytes()])]
            return pa.RecordBatch.from_arrays(values, ["size", "block", "ids", "parts"])

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                if not vector.is_valid or vector.values.null_count:
                    continue
                parts = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(float))
                if np.isfinite(parts).all():
                    waiting[len(parts)].append((vec_id, parts))
                    if len(waiting[len(parts)]) == most:
                        yield closed(len(parts))
        for size in list(waiting):
            yield closed(size)

    return vectors.select("vec_id", "embedding").mapInArrow(blocks, BLOCK)


class ImpactIndex:
    """One block's components in segments of falling impact, with the norms of what follows each."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray):
        self.ids, self.parts = ids, parts
        impact = np.ceil(np.abs(parts) / STEP)
        self.segments = []
        for level in np.unique(impact[impact > 0])[::-1]:
            rest = np.where(impact < level, parts, 0)
            self.segments.append((np.where(impact == level, parts, 0).T.copy(), np.sqrt((rest**2).sum(axis=1))))

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query, vector, score) of the ``k`` best vectors but itself for each query, ties to smaller ids."""
        scores = np.zeros((len(queries), len(self.ids)))
        own = query_ids[:, None] == self.ids
        length = np.sqrt((queries**2).sum(axis=1))[:, None]
        wanted = min(k, len(self.ids))
        possible = np.ones(scores.shape, bool)
        for segment, rest in self.segments:
            scores += queries @ segment
            slack = length * rest * (1 + 1e-9)
            sure = np.where(own, -np.inf, scores - slack)
            least = np.partition(sure, len(self.ids) - wanted, axis=1)[:, len(self.ids) - wanted, None]
            possible = scores + slack >= least
            if possible.sum() <= 4 * wanted * len(queries):
                break
        possible &= ~own
        for query, vector, row in zip(query_ids.tolist(), queries, possible):
            members = np.flatnonzero(row)
            exact = self.parts[members] @ vector
            for i in np.lexsort((self.ids[members], -exact))[:k]:
                yield query, int(self.ids[members[i]]), int(exact[i])


def top_scores(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` largest integer inner products with other rows.

    Ties go to the smaller vec_id. Each block of vectors meets each block of
    queries of the same size once and hands on at most ``k`` rows per query.
    """
    root = run_folder(spark, "top_scores")
    integer_blocks(vectors, scale, VECTORS_PER_BLOCK).write.parquet(f"{root}/vectors")
    integer_blocks(vectors.where(is_query), scale, QUERIES_PER_BLOCK).write.parquet(f"{root}/queries")
    stored = spark.read.parquet(f"{root}/vectors")
    # Vector blocks are dealt over so many shares, and every share gets all the queries.
    shares = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), stored.count()))
    queries = spark.read.parquet(f"{root}/queries").select(
        "size", F.col("ids").alias("query_ids"), F.col("parts").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    )
    blocks = stored.withColumn("share", F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int"))
    # The planner sees neither the copies of the queries nor how well blocks were compressed: it must not broadcast them.
    pairs = blocks.join(queries.hint("merge"), ["size", "share"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    block = row["block"]
                    index = ImpactIndex(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["parts"]).reshape(-1, row["size"]))
                ids, all_queries = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"]).reshape(-1, row["size"])
                for at in range(0, len(ids), QUERIES_AT_ONCE):
                    found = list(index.best(ids[at : at + QUERIES_AT_ONCE], all_queries[at : at + QUERIES_AT_ONCE], k))
                    columns = list(zip(*found)) or [()] * 3
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(scored, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
