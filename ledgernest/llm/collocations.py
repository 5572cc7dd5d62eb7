"""Phrases whose words stand together more often than their frequencies explain.

Every position in the texts is a suffix, of which the first three words count.
Suffixes are routed by their leading word (and part of their second one, if the
leading word is very frequent), so that all equal beginnings meet. There a
three-way quicksort by one word after another splits them into ever smaller
partitions: a partition of suffixes that are equal so far is a phrase, its size
the phrase's count, and partitions below the least count are given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgernest.sources.workspace import run_folder

# Text is handled in chunks of so many bytes, and words in slices that leave a word's code 21 bits.
CHUNK = 16 << 20
CODE_BITS = 21
SLICE = (1 << CODE_BITS) - 4
# Suffixes of a word that occurs more often than this, or than a millionth of all words, go several ways.
ROUTE, MOST_SPLIT_WORDS = 50_000, 1_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Kinds of bytes: 0 in a word, 1 between words, 2 between pieces of text.
_KINDS = bytes(1 if c in b" \t" else 2 if c in b".,;:!?\n\x0b\x0c\r" else 0 for c in range(256))

WORDS = "lang string, word binary, n long"
ROUTED = "lang string, word binary, way int, rest binary"
PHRASES = "lang string, first binary, second binary, third binary, n long"


def _split(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` from ``starts`` to ``ends``, which together are what is ``inside``."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def words_of(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in order, in lower case, and the number of the piece that each stands in."""
    data = b"\n".join([b"", *texts, b""]).translate(_LOWER)
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    inside = kinds == 0
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    return _split(np.frombuffer(data, np.uint8), inside, starts, ends), np.cumsum(kinds == 2, dtype=np.int32)[starts]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """The words of each chunk, one language after another."""

    def chunk() -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        for lang, own in texts.items():
            yield (lang, *words_of(own))

    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts.setdefault(lang, []).append(text.as_py())
            size += len(texts[lang][-1])
            if size >= CHUNK:
                yield from chunk()
                texts, size = {}, 0
    yield from chunk()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, _ in _by_language(batches):
        found = words.dictionary_encode()
        counts = np.bincount(found.indices, minlength=len(found.dictionary))
        columns = [pa.array([lang] * len(counts), pa.string()), found.dictionary.cast(pa.binary()), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])


def _route(words: pa.Array, piece: np.ndarray, ways: dict[bytes, int]) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """The suffixes of a slice by leading word and way: the word, the way, and the rest of each with its count.

    The last two words only end suffixes, unless the text ends there.
    """
    found = words.dictionary_encode()
    codes = np.concatenate([found.indices.to_numpy() + 1, [0, 0]]).astype(np.int64)
    piece = np.concatenate([piece, [-1, -2]])
    second = np.where(piece[1:-1] == piece[:-2], codes[1:-1], 0)
    third = np.where(piece[2:] == piece[:-2], codes[2:], 0)
    starts = second > 0
    starts[SLICE:] = False
    packed = (codes[:-2] << 2 * CODE_BITS | second << CODE_BITS | third)[starts]
    packed, counts = np.unique(packed, return_counts=True)
    low = (1 << CODE_BITS) - 1
    first, second, third = packed >> 2 * CODE_BITS, packed >> CODE_BITS & low, packed & low

    names = found.dictionary.to_pylist()
    several = np.array([1, *(ways.get(name, 1) for name in names)])
    way = np.zeros(len(first), np.int64)
    often = np.flatnonzero(several[first] > 1)
    if len(often):
        digests = np.array([0, *map(crc32, names)])
        way[often] = digests[second[often]] % several[first[often]]
        order = np.lexsort((way, first))
        first, second, third, counts, way = (x[order] for x in (first, second, third, counts, way))
    new = np.flatnonzero(np.diff(first, prepend=-1) | np.diff(way, prepend=-1))
    texts = pa.concat_arrays([pa.array([b""], pa.large_binary()), found.dictionary])
    parts = [texts.take(pa.array(second)), texts.take(pa.array(third)), pa.array(counts).cast(pa.large_string()).cast(pa.large_binary())]
    rest = pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    ends = np.frombuffer(rest.buffers()[1], np.int64)[: len(rest) + 1] if len(rest) else np.zeros(1, np.int64)
    offsets = np.append(ends[new], ends[-1])
    blobs = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(offsets), rest.buffers()[2]])
    return texts.take(pa.array(first[new])), way[new], blobs


def _routed(batches: Iterator[pa.RecordBatch], ways: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
    for lang, words, piece in _by_language(batches):
        for start in range(0, len(words), SLICE):
            own = slice(start, start + SLICE + 2)
            word, way, rest = _route(words[own], piece[own], ways.get(lang, {}))
            columns = [pa.array([lang] * len(word), pa.string()), word.cast(pa.binary()), pa.array(way.astype(np.int32)), rest.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "way", "rest"])


def quicksort_counts(
    keys: np.ndarray, weights: np.ndarray, groups: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Common beginnings of suffixes within groups: a suffix that has each, its length in keys, and its count.

    ``keys`` has a row for each depth and a column for each suffix, -1 behind
    its end; ``weights`` says how often a suffix stands for itself. All
    partitions of a round are split at once, each by the key of a suffix from
    its middle.
    """
    pointers = np.argsort(groups, kind="stable")
    part = np.unique(groups[pointers], return_inverse=True)[1]
    depth = np.zeros(part[-1] + 1 if len(part) else 0, np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(pointers):
        sizes = np.bincount(part, minlength=len(depth))
        middle = np.cumsum(sizes) - sizes + sizes // 2
        pivots = keys[depth, pointers[middle]]
        value = keys[depth[part], pointers]
        child = 3 * part + np.sign(value - pivots[part]) + 1
        totals = np.bincount(child, weights[pointers], minlength=3 * len(depth)).astype(np.int64)
        frequent = totals >= least

        equal = np.flatnonzero(frequent[1::3] & (pivots >= 0))
        found.append((pointers[middle[equal]], depth[equal] + 1, totals[1::3][equal]))
        # Those that are equal go one word deeper; at the last one, or behind their end, they are done.
        frequent[1::3] &= (pivots >= 0) & (depth + 1 < len(keys))
        stays = np.flatnonzero(frequent[child])
        child = child[stays]
        order = np.argsort(child, kind="stable")
        pointers, child = pointers[stays][order], child[order]
        kept, part = np.unique(child, return_inverse=True)
        depth = depth[kept // 3] + (kept % 3 == 1)
    return tuple(np.concatenate([x[i] for x in found] or [np.empty(0, np.int64)]) for i in range(3))


def _sorted_phrases(rows: pa.Table, least: int) -> pa.RecordBatch:
    """The frequent phrases among the suffixes of some routes, whose rows are all here and in order."""
    rows = rows.combine_chunks()
    rest = rows["rest"].combine_chunks() if rows["rest"].num_chunks != 1 else rows["rest"].chunk(0)
    lengths = pc.binary_length(rest).to_numpy()
    data = np.frombuffer(b"".join(rest.to_pylist()), np.uint8)
    inside = data != 32
    ends = np.flatnonzero(~inside)
    fields = _split(data, inside, np.concatenate([[0], ends[:-1] + 1]), ends).dictionary_encode()
    codes, texts = fields.indices.to_numpy().astype(np.int64), fields.dictionary
    second, third, times = codes[0::3], codes[1::3], codes[2::3]
    numbers = np.zeros(len(texts), np.int64)
    for code in np.unique(times).tolist():
        numbers[code] = int(texts[code].as_py())
    none = pc.index(texts, pa.scalar(b"", texts.type)).as_py()
    keys = np.stack([second, np.where(third == none, -1, third)])

    new = np.zeros(len(rows), bool)
    for name in ("lang", "word", "way"):
        column = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(rows)), np.diff(np.searchsorted(ends, np.cumsum(lengths), "left"), prepend=0) // 3)
    suffix, words, counts = quicksort_counts(keys, numbers[times], np.cumsum(new)[row], least)
    at = pa.array(row[suffix])
    columns = [rows[name].combine_chunks().take(at) for name in ("lang", "word")]
    columns.append(texts.take(pa.array(second[suffix])).cast(pa.binary()))
    columns.append(texts.take(pa.array(third[suffix], mask=words < 2)).cast(pa.binary()))
    return pa.RecordBatch.from_arrays([*columns, pa.array(counts)], ["lang", "first", "second", "third", "n"])


def _phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of sorted routes, some routes at a time; a route is never cut."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.nbytes
        if size >= CHUNK:
            rows = pa.Table.from_batches(waiting)
            last = [rows[name][-1] for name in ("lang", "word", "way")]
            same = pc.and_(pc.and_(pc.equal(rows["lang"], last[0]), pc.equal(rows["word"], last[1])), pc.equal(rows["way"], last[2]))
            over = len(rows) - pc.sum(same).as_py()
            if over:
                yield _sorted_phrases(rows[:over], least)
                waiting = rows[over:].to_batches()
                size = sum(x.nbytes for x in waiting)
    if waiting:
        yield _sorted_phrases(pa.Table.from_batches(waiting), least)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)), exact for counts below 10^14."""
    a, left, right = (x.cast("decimal(14,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(
    spark: SparkSession, documents: DataFrame, least: int = 10, covered: int = 50, top: int = 2000
) -> DataFrame:
    """Each language's ``top`` phrases of two or three words, by how much their words attract each other.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line
    ends; phrases lie within a piece. ``a`` counts a phrase. Cut in two, its
    parts occur ``l`` and ``r`` times, which gives a score of a²/(l·r) in
    millionths; the cut with the lowest one counts. Phrases below ``least`` are
    left out, as are those of which a longer phrase covers ``covered`` percent.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``. Null and empty
    texts have no words; no documents give no rows.
    """
    folder = run_folder(spark, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    texts.mapInArrow(_count_words, WORDS).groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    most = max(ROUTE, (totals.agg(F.sum("total")).first()[0] or 0) // MOST_SPLIT_WORDS)
    ways: dict[str, dict[bytes, int]] = {}
    # At most MOST_SPLIT_WORDS words.
    for r in words.where(F.col("n") > most).collect():
        ways.setdefault(r["lang"], {})[bytes(r["word"])] = -(-r["n"] // most)
    shared = spark.sparkContext.broadcast(ways)

    routed = texts.mapInArrow(lambda batches: _routed(batches, shared.value), ROUTED).repartition("lang", "word", "way")
    phrases = routed.sortWithinPartitions("lang", "word", "way").mapInArrow(lambda batches: _phrases(batches, least), PHRASES)
    phrases.write.parquet(f"{folder}/phrases")
    shared.unpersist()
    phrases = spark.read.parquet(f"{folder}/phrases")

    def counts(of: DataFrame, *columns: str, name: str) -> DataFrame:
        return of.select("lang", *(F.col(old).alias(new) for old, new in zip(of.columns[1:], columns)), F.col("n").alias(name))

    single = words.where(F.col("n") >= least)
    pairs, triples = phrases.where("third IS NULL").drop("third"), phrases.where("third IS NOT NULL")
    inside = triples.select("lang", "first", "second", "n").unionByName(
        triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "n")
    )
    longest = inside.groupBy("lang", "first", "second").agg(F.max("n").alias("longer"))
    free = pairs.join(longest, ["lang", "first", "second"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n"))
    )
    scored = (
        free.join(counts(single, "first", name="l"), ["lang", "first"])
        .join(counts(single, "second", name="r"), ["lang", "second"])
        .select("lang", F.array("first", "second").alias("words"), F.col("n").alias("a"), "l", "r", _score(F.col("n"), F.col("l"), F.col("r")).alias("score"))
    )
    parts = (
        triples.join(counts(single, "first", name="l1"), ["lang", "first"])
        .join(counts(pairs, "second", "third", name="r1"), ["lang", "second", "third"])
        .join(counts(pairs, "first", "second", name="l2"), ["lang", "first", "second"])
        .join(counts(single, "third", name="r2"), ["lang", "third"])
    )
    cuts = [F.struct(_score(F.col("n"), F.col(x), F.col(y)).alias("score"), F.col(x).alias("l"), F.col(y).alias("r")) for x, y in (("l1", "r1"), ("l2", "r2"))]
    lowest = F.when(cuts[1]["score"] < cuts[0]["score"], cuts[1]).otherwise(cuts[0])
    longer = parts.select("lang", F.array("first", "second", "third").alias("words"), F.col("n").alias("a"), lowest.alias("cut"))
    longer = longer.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")
    phrase = F.array_join(F.transform("words", lambda word: word.cast("string")), " ").alias("phrase")
    every = scored.unionByName(longer).select("lang", phrase, "a", "l", "r", "score")
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
