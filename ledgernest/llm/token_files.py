"""Compressed token files: a static range asymmetric numeral system over shared frequencies.

A token store is a folder with two Parquet tables. ``frequencies`` holds every
id's share of 2**20 slots. ``blocks`` holds whole documents in ascending doc_id
order, about BLOCK_TOKENS ids a block. A block is decoded on its own: it carries
its checkpoint (its place in the order and its coders' final states), the ids of
its documents, and a checksum of its ids. Within a block LANES coders take turns,
so that each numpy step handles that many ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgernest.llm.byte_pairs import byte_characters
from ledgernest.llm.memory import Memory
from ledgernest.sources.workspace import run_folder

SLOT_BITS = 20
BLOCK_TOKENS, LANES = 1_000_000, 2048
REMEMBERED_PIECES, REMEMBERED_WORDS = 600_000, 1_000_000
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)

RAW = "part int, block int, start long, doc_ids binary, lengths binary, ids binary"
BLOCKS = "part int, block int, start long, n_tokens long, doc_ids binary, lengths binary, states binary, words binary, checksum long"


class DamagedBlock(ValueError):
    """A block whose decoded ids don't match its checksum."""


class WordEndEncoder:
    """The tokenizers library over pieces between white space, each encoded once and remembered.

    The vocabulary drops white space, so a text's ids are its pieces' ids in order.
    Plain Latin pieces are lower-cased and split here and only their words go to
    the library's model; all others take the library's whole way.
    """

    # Without "|", which special tokens hold.
    PLAIN = regex.compile(r"[!-{}~À-ÖØ-öø-ÿ]+")
    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        if any("|" not in t.content for t in self._tokenizer.get_added_tokens_decoder().values()):
            self.PLAIN = regex.compile(r"(?!)")
        self._characters = {byte: character for character, byte in byte_characters().items()}
        self._pieces = Memory(self._encode_piece, REMEMBERED_PIECES, "word-end tokens")
        self._words = Memory(self._encode_word, REMEMBERED_WORDS, "word-end tokens")

    def _encode_word(self, word: str) -> bytes:
        tokens = self._model.tokenize(word.encode().decode("latin-1").translate(self._characters))
        return array("I", [t.id for t in tokens]).tobytes()

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if self.PLAIN.fullmatch(text):
            return b"".join(map(self._words.__getitem__, self.WORDS.findall(text.lower())))
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text``."""
        return b"".join(map(self._pieces.__getitem__, text.encode().split()))


@cache
def word_end_encoder(path: str) -> WordEndEncoder:
    """This process's encoder for the vocabulary file ``path``."""
    return WordEndEncoder(path)


def shared_frequencies(counts: np.ndarray) -> np.ndarray:
    """Slots per id, 2**SLOT_BITS in all, at least one for every id that occurs.

    Every id gets one slot and a share of the others in proportion to its
    count; what rounding leaves goes to the most frequent id.
    """
    seen = (counts > 0).astype(np.int64)
    if not seen.any():
        return seen
    others = (1 << SLOT_BITS) - int(seen.sum())
    shares = seen + np.floor(counts / counts.sum() * others).astype(np.int64)
    shares[np.argmax(counts)] += (1 << SLOT_BITS) - int(shares.sum())
    return shares


def encode_block(ids: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lanes' final states and the 32-bit words that ``ids`` compress to."""
    share, first = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    limit = share << np.uint64(63 - SLOT_BITS)
    states = np.full(min(LANES, max(1, len(ids))), LOW)
    words = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if len(ids) else ():
        now = ids[at : at + LANES]
        x, f = states[: len(now)], share[now]
        full = x >= limit[now]
        words.append(x[full].astype(np.uint32))
        x[full] >>= HALF
        turns = x // f
        states[: len(now)] = (turns << np.uint64(SLOT_BITS)) + (x - turns * f) + first[now]
    return states, np.concatenate([np.empty(0, np.uint32), *words[::-1]])


def decode_block(count: int, states: np.ndarray, words: np.ndarray, shares: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The ``count`` ids behind ``states`` and ``words``; ``owner`` is each slot's id."""
    share, first = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    ids, states, used, mask = np.empty(count, np.uint32), states.copy(), 0, np.uint64((1 << SLOT_BITS) - 1)
    for at in range(0, count, LANES):
        x = states[: min(LANES, count - at)]
        slot = x & mask
        ids[at : at + LANES] = now = owner[slot]
        x = share[now] * (x >> np.uint64(SLOT_BITS)) + slot - first[now]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << HALF | words[used : used + len(low)]
        states[: len(x)] = x
        used += len(low)
    return ids


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A plain block's doc_ids, document lengths and ids."""
    lengths = np.frombuffer(row["lengths"], "<i8")
    return np.frombuffer(row["doc_ids"], "<i8"), lengths, np.frombuffer(row["ids"], f"<u{len(row['ids']) // lengths.sum()}")


def tokenised_blocks(documents: DataFrame, path: str, end: int) -> DataFrame:
    """Whole documents in doc_id order as blocks of plain ids, 16 bits each where the vocabulary allows."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, last = word_end_encoder(path), TaskContext.get().partitionId(), np.uint32(end).tobytes()
        width = "<u2" if max(end, own.vocabulary_size) <= 1 << 16 else "<u4"
        block = start = held = 0
        rows: list[tuple[int, bytes]] = []

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(ids for _, ids in rows), "<u4").astype(width).tobytes()
            doc_ids = np.array([doc_id for doc_id, _ in rows], "<i8").tobytes()
            lengths = np.array([len(ids) // 4 for _, ids in rows], "<i8").tobytes()
            return one_row(RAW, part, block, start, doc_ids, lengths, ids)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows.append((doc_id, own.encode(text.as_py() or "") + last))
                held += len(rows[-1][1]) // 4
                if held >= BLOCK_TOKENS:
                    yield closed()
                    block, start, held, rows = block + 1, start + held, 0, []
        if rows:
            yield closed()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(blocks, RAW)


def one_row(schema: str, *values: int | bytes) -> pa.RecordBatch:
    """A batch of one row with the columns of ``schema``."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    columns = [column.split() for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[k]) for v, (_, k) in zip(values, columns)], [n for n, _ in columns])


def count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks; as long as the largest id asks for."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                more = np.bincount(_unpacked(row)[2])
                total, more = (total, more) if len(total) >= len(more) else (more, total)
                total[: len(more)] += more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    summed = blocks.select("doc_ids", "lengths", "ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = summed.collect()  # at most one row per id of the vocabulary
    counts = np.zeros(1 + max((r["id"] for r in rows), default=0), np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_token_files(spark: SparkSession, documents: DataFrame, path: str, folder: str, end: int) -> None:
    """Write the ids of all ``documents``, each followed by ``end``, as a token store in ``folder``.

    ``folder`` must not exist. A null text has only its end id; no documents
    give an empty store.
    """
    plain = run_folder(spark, "token_files") + "/plain"
    tokenised_blocks(documents, path, end).write.option("compression", "zstd").parquet(plain)
    shares = shared_frequencies(count_ids(spark.read.parquet(plain)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, lengths, ids = _unpacked(row)
                states, words = encode_block(ids, shares)
                place = row["part"], row["block"], row["start"], int(lengths.sum())
                yield one_row(
                    BLOCKS, *place, row["doc_ids"], row["lengths"], states.tobytes(), words.tobytes(), crc32(ids.astype("<u4").tobytes())
                )

    spark.read.parquet(plain).mapInArrow(encoded, BLOCKS).write.parquet(f"{folder}/blocks")
    table = pa.table({"id": np.flatnonzero(shares), "slots": shares[shares > 0]})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/frequencies")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers. Blocks are decoded
    independently; a checksum that doesn't match raises ``DamagedBlock``.
    """
    stored = spark.read.parquet(f"{folder}/frequencies").collect()  # at most one row per id of the vocabulary
    shares = np.zeros(1 + max((r["id"] for r in stored), default=0), np.int64)
    for r in stored:
        shares[r["id"]] = r["slots"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    columns = "doc_id long, part int, start long, n_tokens long, ids binary"

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)
        for batch in batches:
            for row in batch.to_pylist():
                states, words = np.frombuffer(row["states"], np.uint64), np.frombuffer(row["words"], np.uint32)
                ids = decode_block(row["n_tokens"], states, words, shares, owner).tobytes()
                if crc32(ids) != row["checksum"]:
                    raise DamagedBlock(f"part {row['part']}, block {row['block']}")
                doc_ids, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                offsets = pa.array(np.append(0, 4 * ends), pa.int32())
                packed = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, offsets.buffers()[1], pa.py_buffer(ids)])
                part = pa.array(np.full(len(doc_ids), row["part"], np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), part, pa.array(row["start"] + ends - lengths), pa.array(lengths), packed],
                    [c.split()[0] for c in columns.split(", ")],
                )

    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    documents = blocks.mapInArrow(decoded, columns)
    # One row per task that wrote blocks, so small enough to send to every executor.
    placed = documents.join(F.broadcast(parts), "part")
    return placed.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
