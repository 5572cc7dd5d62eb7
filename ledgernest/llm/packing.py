"""Packing documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at
most as many lengths as a sequence has tokens. So the plan is made from that
small table, and every piece finds its place by its rank among equal lengths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgernest.llm.byte_pairs import LibraryCodec, codec, packed_lists
from ledgernest.llm.memory import Memory
from ledgernest.operators.joins import broadcast_if_small
from ledgernest.sources.workspace import run_folder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def exact_fill(gap: int, left: np.ndarray) -> tuple[int, ...]:
    """One, two or three lengths that add up to ``gap``, larger ones first; () if there are none.

    Each is taken at most as often as it is ``left``.
    """
    if left[gap]:
        return (gap,)
    pair = _pair(gap, left)
    if pair:
        return pair
    for first in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        if 3 * first < gap:
            break
        rest = left.copy()
        rest[first] -= 1
        pair = _pair(gap - first, rest)
        if pair and pair[0] <= first:
            return (first, *pair)
    return ()


def _pair(total: int, left: np.ndarray) -> tuple[int, ...]:
    free = (left[1:total] > 0) & (left[total - 1 : 0 : -1] > 0)
    if total % 2 == 0:
        free[total // 2 - 1] = left[total // 2] > 1
    fits = np.flatnonzero(free)
    return (int(fits[-1]) + 1, total - int(fits[-1]) - 1) if len(fits) else ()


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths, each with how many sequences follow it.

    From the longest piece down, exact complements are consumed as often as the
    counts allow. What has none is packed best-fit: the longest piece that fits
    comes next. Every step uses up a length, so the plan stays small.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []

    def consume(pattern: tuple[int, ...]) -> None:
        times = min(int(left[x]) // n for x, n in Counter(pattern).items())
        for x in pattern:
            left[x] -= times
        plan.append((pattern, times))

    for longest in range(size, 0, -1):
        while left[longest]:
            rest = left.copy()
            rest[longest] -= 1
            fill = exact_fill(size - longest, rest) if longest < size else ()
            if longest < size and not fill:
                break
            consume((longest, *fill))
    while left.any():
        pattern, gap, rest = [], size, left.copy()
        while (fits := np.flatnonzero(rest[: gap + 1])).size:
            pattern.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            gap -= int(fits[-1])
        consume(tuple(pattern))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), by length and rank."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_documents(documents: DataFrame, path: str, size: int, end: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``size`` ids, one row each, from ``doc_id`` and ``text``.

    The id ``end`` follows each document; a null text is an empty one. Only
    longer documents are cut, and then the first piece takes the remainder.
    ``place`` numbers the pieces of equal length made by the same ``task``.
    ``ids``, if asked for, are the piece's own ids.
    """
    schema = PIECES + ", ids array<int>" if with_ids else PIECES

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, places = codec(path, LibraryCodec), TaskContext.get().partitionId(), Counter()
        last = np.uint32(end).tobytes()
        for batch in batches:
            rows, tokens = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = own.encode(text.as_py() or "").tobytes() + last
                count = len(ids) // 4
                start, stop = 0, count % size or min(size, count)
                for piece in range(-(-count // size)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, crc32(ids[4 * start : 4 * stop]), task, places[length]))
                    places[length] += 1
                    if with_ids:
                        tokens.append(np.frombuffer(ids, np.uint32)[start:stop])
                    start, stop = stop, stop + size
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = [x.split()[0] for x in schema.split(", ")]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*arrays, packed_lists(tokens)] if with_ids else arrays, names)

    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def pack_documents(
    spark: SparkSession, documents: DataFrame, path: str, size: int = 2048, end: int = 0, with_ids: bool = False
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there, and its ``ids`` if asked for.

    Pieces stand gapless from offset 0. No documents give no rows.
    """
    stored = run_folder(spark, "packing") + "/pieces"
    cut_documents(documents, path, size, end, with_ids).write.option("compression", "zstd").parquet(stored)
    pieces = spark.read.parquet(stored)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, size))
    before = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place_of(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        Memory.forget()  # all texts are encoded by now
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        found = np.empty(len(length), np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(places[:, 0], [value, value + 1])
            own = length == value
            found[own] = low + np.searchsorted(places[low:high, 1], rank[own], "right") - 1
        row = places[found]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"]
        )

    # Where the table of places is small, the pieces stay where they are.
    ranked = pieces.join(broadcast_if_small(first), ["length", "task"])
    placed = ranked.withColumn("at", place_of.asNondeterministic()("length", F.col("first") + F.col("place")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))
