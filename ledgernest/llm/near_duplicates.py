"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them.

Documents with the same set of shingles form one class, and only one document
of each class is compared. Many universal hash minima are cut into bands;
documents that agree on a band share a bucket. In each bucket all members are
compared with its most central one, the one that shares most buckets with others.
Members that are then still apart are compared in blocks, first by their minima,
then by their full sets, so no link is lost, no pair is written out, and a text
travels once for each block it meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm.components import connected_components
from ledgernest.llm.memory import Memory
from ledgernest.operators.joins import broadcast_if_small
from ledgernest.sources.workspace import run_folder

# At the threshold a pair shares no band with a chance of about one in a hundred thousand or less;
# documents that share only a passage seldom meet.
BANDS, ROWS = 48, 7
REMEMBERED_WORDS = 400_000
SHINGLES_AT_ONCE = 4096
# Documents compared at once with as many others.
BLOCK = 100
# Pairs whose minima agree less than this below the threshold are no candidates: over five standard errors.
MARGIN = 0.12

SIGNED = "struct<n_shingles: long, set_key: binary, bands: array<long>, minima: binary>"


@dataclass(frozen=True)
class Similarity:
    """Documents are linked from ``percent`` of shared among all their ``words``-word shingles."""

    words: int = 5
    percent: int = 80


@cache
def _word_hashes() -> Memory:
    return Memory(lambda word: xxhash.xxh3_64_digest(word), REMEMBERED_WORDS, "shingles")


@cache
def _universal() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(1)
    size = BANDS * ROWS
    return random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1), random.integers(0, 1 << 63, size, np.uint64)


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct hashes of the text's shingles in ascending order; a shorter text is one shingle.

    Words lie between ASCII white space, with A-Z lower-cased.
    """
    split = text.encode().lower().split()
    if not split:
        return np.empty(0, np.uint64)
    each = np.frombuffer(b"".join(map(_word_hashes().__getitem__, split)), np.uint64)
    width = min(words, len(each))
    total = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[i : len(each) - width + 1 + i]
        total ^= total >> np.uint64(29)
    return np.unique(total)


def minima(found: np.ndarray) -> np.ndarray:
    """The last byte of each universal hash's smallest value over a set."""
    factors, shifts = _universal()
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(found), SHINGLES_AT_ONCE):
        hashed = found[at : at + SHINGLES_AT_ONCE, None] * factors
        hashed += shifts
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint8)


def buckets(least: np.ndarray) -> np.ndarray:
    """One number for each band: its minima and, as its last byte, its position."""
    bands = np.column_stack([least.reshape(BANDS, ROWS), np.arange(BANDS, dtype=np.uint8)])
    return bands.view("<i8").ravel()


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Each document's shingle count, a key equal for equal sets, its bands' buckets and a byte of each minimum."""

    @F.arrow_udf(SIGNED)
    def signed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shingles(text.as_py(), words)
            if not len(found):
                rows.append({"n_shingles": 0, "set_key": None, "bands": None, "minima": None})
                continue
            least = minima(found)
            key = xxhash.xxh3_128_digest(found.tobytes())
            rows.append({"n_shingles": len(found), "set_key": key, "bands": buckets(least), "minima": least.tobytes()})
        kinds = {"n_shingles": pa.int64(), "set_key": pa.binary(), "bands": pa.list_(pa.int64()), "minima": pa.binary()}
        return pa.StructArray.from_arrays([pa.array([r[n] for r in rows], k) for n, k in kinds.items()], list(kinds))

    column = signed.asNondeterministic()(F.coalesce("text", F.lit("")))
    return documents.select("doc_id", column.alias("signed")).select("doc_id", "signed.*")


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of all their members."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    both = np.sort(np.concatenate([one, other]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def _links(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({name: pa.array([pair[i] for pair in found], pa.int64()) for i, name in enumerate("ab")})


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of ``pairs`` (a, b, block_a, block_b) whose full sets are similar enough; a task compares two blocks."""
    needed = pairs.select(F.col("block_a").alias("x"), F.col("block_b").alias("y"), F.explode(F.array("a", "b")).alias("doc_id"))

    def confirm(keys: tuple, group: pa.Table, documents: pa.Table) -> pa.Table:
        sets = {doc: shingles(text.as_py(), similarity.words) for doc, text in zip(documents["doc_id"].to_pylist(), documents["text"])}
        compared = zip(group["a"].to_pylist(), group["b"].to_pylist())
        return _links([(a, b) for a, b in compared if similar(sets[a], sets[b], similarity.percent)])

    located = needed.distinct().join(texts.select("doc_id", "text"), "doc_id").groupBy("x", "y")
    return pairs.groupBy("block_a", "block_b").cogroup(located).applyInArrow(confirm, "a long, b long")


def links_across(placed: DataFrame, documents: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (a, b) between different components that meet in a bucket.

    ``placed`` holds bucket and block, ``documents`` doc_id, block, component, n_shingles and minima. Blocks that
    meet in a bucket are compared whole in one task: first all minima. Only the ``texts`` of documents that are
    in a likely pair follow, and in a second comparison the full sets decide. Only links leave the task.
    """
    least_agreed = (similarity.percent / 100 - MARGIN) * BANDS * ROWS
    places = placed.select("bucket", F.col("block").alias("x")).distinct()
    meetings = places.join(places.withColumnRenamed("x", "y"), "bucket").where("x <= y").select("x", "y").distinct()
    sides = meetings.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))

    def likely_pairs(keys: tuple, group: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Each document of block x by its place in the group, with the places of its likely partners in block y."""
        x, y = (key.as_py() for key in keys)
        doc, block, component, size = (group[c].to_numpy() for c in ("doc_id", "block", "component", "n_shingles"))
        minima = np.frombuffer(b"".join(group["minima"].to_pylist()), np.uint8).reshape(len(doc), -1)
        right = np.flatnonzero(block == y)
        for i in np.flatnonzero(block == x).tolist():
            apart = component[right] != component[i]
            if x == y:
                apart &= doc[right] > doc[i]
            others = right[apart]
            likely = others[np.count_nonzero(minima[others] == minima[i], axis=1) >= least_agreed]
            close = 100 * np.minimum(size[likely], size[i]) >= similarity.percent * np.maximum(size[likely], size[i])
            if close.any():
                yield i, likely[close]

    def needed(keys: tuple, group: pa.Table) -> pa.Table:
        used = np.zeros(len(group), bool)
        for i, partners in likely_pairs(keys, group):
            used[i] = used[partners] = True
        return group.select(["x", "y", "doc_id", "block", "component", "n_shingles", "minima"]).filter(pa.array(used))

    def compare(keys: tuple, group: pa.Table) -> pa.Table:
        doc = group["doc_id"].to_numpy()
        full = cache(lambda i: shingles(group["text"][i].as_py(), similarity.words))
        pairs = ((i, j) for i, partners in likely_pairs(keys, group) for j in partners.tolist())
        return _links([(doc[i], doc[j]) for i, j in pairs if similar(full(i), full(j), similarity.percent)])

    kinds = "x long, y long, doc_id long, block long, component long, n_shingles long, minima binary"
    likely = sides.join(documents, "block").groupBy("x", "y").applyInArrow(needed, kinds)
    return likely.join(texts.select("doc_id", "text"), "doc_id").groupBy("x", "y").applyInArrow(compare, "a long, b long")


def _blocks(heads: DataFrame) -> DataFrame:
    """doc_id and block, from the heads of every document's buckets.

    A document follows the most central of its heads, and that one's own, so
    that documents of one kind meet in few blocks. A large following is cut.
    """
    first = heads.groupBy("doc_id").agg((-F.max("head")["low"]).alias("leader"))
    second = first.select(F.col("doc_id").alias("leader"), F.col("leader").alias("crowd"))
    crowds = first.join(second, "leader").select("doc_id", "crowd")
    parts = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    block = F.xxhash64("crowd", F.pmod(F.xxhash64("doc_id"), "parts"))
    return crowds.join(parts, "crowd").select("doc_id", block.alias("block"))


def near_duplicates(spark: SparkSession, documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Every document's ``n_shingles``, ``component_id`` (the smallest doc_id it is linked to, directly or not) and ``kept``.

    One document of each component is kept. Null and blank texts have no
    shingles and stay alone.
    """
    root = run_folder(spark, "near_duplicates")
    signatures(documents, similarity.words).write.parquet(f"{root}/signatures")
    signed = spark.read.parquet(f"{root}/signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    single = signed.join(classes.select("doc_id"), "doc_id")

    members = single.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members.join(crowded, "bucket").write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")

    shared = members.groupBy("doc_id").agg(F.sum("size").alias("shared"))
    ranked = members.select("doc_id", "bucket").join(shared, "doc_id")
    heads = ranked.groupBy("bucket").agg(F.max(F.struct("shared", (-F.col("doc_id")).alias("low"))).alias("head"))
    ranked.join(heads, "bucket").select("doc_id", "head").distinct().write.parquet(f"{root}/heads")
    heads = spark.read.parquet(f"{root}/heads")

    _blocks(heads).write.parquet(f"{root}/blocks")
    # Texts are only shuffled where the documents have grown too many for a broadcast of their numbers.
    texts = documents.select("doc_id", "text").join(broadcast_if_small(spark.read.parquet(f"{root}/blocks")), "doc_id")
    texts.write.option("compression", "zstd").parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    blocks = texts.select("doc_id", "block")
    members = members.join(blocks, "doc_id")
    pairs = heads.select(F.col("doc_id").alias("a"), (-F.col("head.low")).alias("b")).where("a != b")
    for side in "ab":
        pairs = pairs.join(blocks.toDF(side, f"block_{side}"), side)
    confirmed(pairs, texts, similarity).write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    found = connected_components(spark, links)

    # What shares a bucket but no component yet.
    placed = members.join(found, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("bucket", "doc_id", "block", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    placed.join(mixed.select("bucket"), "bucket").write.parquet(f"{root}/placed")
    placed = spark.read.parquet(f"{root}/placed")
    apart = placed.select("doc_id", "block", "component").distinct()
    apart = apart.join(signed.select("doc_id", "minima", "n_shingles"), "doc_id")
    links_across(placed, apart, texts, similarity).write.parquet(f"{root}/more_links")
    more = spark.read.parquet(f"{root}/more_links")
    if not more.isEmpty():
        found = connected_components(spark, found.union(more))

    grouped = classes.join(found, F.col("doc_id") == F.col("node"), "left")
    grouped = grouped.select("set_key", F.coalesce("component", "doc_id").alias("component"))
    joined = signed.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
