"""Byte-level BPE: encode text to token ids and decode ids to text.

A word's bytes form a doubly linked list of symbols. A heap holds the possible
merges by (rank, position); popping it merges the best pair, links the new
symbol in and pushes the two pairs it forms. Entries whose pair has changed
meanwhile are stale and skipped. Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgernest.llm.memory import Memory

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0  -     　"
# How the vocabulary's authors split text before merging.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
PIECE = regex.compile(rf"\n?[^{SPACE}]+")
# Results a process remembers at most: of pieces between spaces, and of words.
REMEMBERED_PIECES, REMEMBERED_WORDS = 600_000, 100_000


def byte_characters() -> dict[str, int]:
    """The vocabulary file writes each byte as one visible character: itself, or the next free one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Unsplittable(Exception):
    """A text whose white space needs the full pattern."""


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._prepare({t["content"]: t["id"] for t in content["added_tokens"]})
        vocabulary = content["model"]["vocab"]
        to_byte = byte_characters()
        self.strings = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in content["added_tokens"])]))
        for token, number in vocabulary.items():
            self.strings[number] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, number in self.special.items():
            self.strings[number] = token.encode()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        self._ranks = {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._results = [vocabulary[a + b] for a, b in pairs]
        self._bytes = [0] * 256
        for character, byte in to_byte.items():
            self._bytes[byte] = vocabulary[character]

    def _prepare(self, special: dict[str, int]) -> None:
        self.special = special
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._remembered_pieces = Memory(self._encode_piece, REMEMBERED_PIECES, "byte-level tokens")
        self._remembered_words = Memory(self._encode_word, REMEMBERED_WORDS, "byte-level tokens")

    def merge_word(self, word: bytes) -> list[int]:
        """Token ids of one word, by repeatedly merging its best-ranked pair."""
        ids = [self._bytes[b] for b in word]
        end, rank_of, result = len(ids), self._ranks.get, self._results
        shift = end.bit_length()
        last = (1 << shift) - 1
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(ids, ids[1:])]
        heap = [rank << shift | i for i, rank in enumerate(ranks) if rank >= 0]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            entry = heappop(heap)
            rank, i = entry >> shift, entry & last
            if ranks[i] != rank:
                continue  # stale: a neighbour has changed since
            j = after[i]
            ids[i] = merged = result[rank]
            ids[j] = -1
            after[i] = k = after[j]
            ranks[i] = -1
            if k < end:
                before[k] = i
                ranks[j] = -1
                ranks[i] = new = rank_of(merged << 32 | ids[k], -1)
                if new >= 0:
                    heappush(heap, new << shift | i)
            h = before[i]
            if h >= 0:
                ranks[h] = new = rank_of(ids[h] << 32 | merged, -1)
                if new >= 0:
                    heappush(heap, new << shift | h)
        return [x for x in ids if x >= 0]

    def _encode_word(self, word: str) -> bytes:
        return array("I", self.merge_word(word.encode())).tobytes()

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self._remembered_words.__getitem__, WORDS.findall(text)))

    def _encode_piece(self, piece: str) -> bytes:
        """Packed ids of a piece that follows a space or brings its own line feed."""
        if not PIECE.fullmatch(piece):
            raise _Unsplittable
        return self._encode_words(piece if piece[0] == "\n" else " " + piece)

    def _plain(self, text: str) -> bytes:
        """Packed ids of text without special tokens.

        Where single spaces or line feeds part the pieces, each piece is encoded
        once and remembered; any other white space takes the full pattern.
        """
        if not text:
            return b""
        try:
            return b"".join(map(self._remembered_pieces.__getitem__, ("\n" + text.replace("\n", " \n")).split(" ")))[4:]
        except _Unsplittable:
            return self._encode_words(text)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; strings of special tokens become their ids."""
        if self._special is None or not any(token in text for token in self.special):
            return np.frombuffer(self._plain(text), np.uint32)
        parts, at = [], 0
        for found in self._special.finditer(text):
            parts += [self._plain(text[at : found.start()]), np.uint32(self.special[found[0]]).tobytes()]
            at = found.end()
        return np.frombuffer(b"".join([*parts, self._plain(text[at:])]), np.uint32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for; bytes that form no character become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class LibraryCodec(BytePairCodec):
    """Encodes only, with words merged by the tokenizers library: same ids, sooner, and without tables of its own."""

    def __init__(self, path: str):
        library = Tokenizer.from_file(path)
        self._prepare({token.content: number for number, token in library.get_added_tokens_decoder().items()})
        self._model = library.model
        self._characters = {byte: character for character, byte in byte_characters().items()}
        self._space = self._characters[32]

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():
            # One word of bytes that the vocabulary file writes as they are.
            return array("I", [token.id for token in self._model.tokenize(self._space + piece)]).tobytes()
        return super()._encode_piece(piece)

    def merge_word(self, word: bytes) -> list[int]:
        return [token.id for token in self._model.tokenize(word.decode("latin-1").translate(self._characters))]


@cache
def codec(path: str, kind: type[BytePairCodec] = BytePairCodec) -> BytePairCodec:
    """This process's codec for the vocabulary file ``path``."""
    return kind(path)


def packed_lists(parts: list[np.ndarray]) -> pa.ListArray:
    """One Arrow list of 32-bit ids per array."""
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint32), *parts]).view(np.int32)))


def encode(text: Column, path: str) -> Column:
    """Token ids of ``text`` as an array of int; a null text has none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        own = codec(path)
        return packed_lists([own.encode(x.as_py()) for x in texts])

    # Marked so that the planner keeps one evaluation where several columns use the ids.
    return ids_of.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The text that an array of token ids stands for."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        own = codec(path)
        return pa.array([own.decode(x.values.to_numpy(zero_copy_only=False).tolist()) for x in lists], pa.string())

    return text_of(ids)


def round_trip(text: Column, path: str) -> Column:
    """Struct of the token ids of ``text`` and the text decoded from them, both made by one Python worker."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both_of(texts: pa.Array) -> pa.Array:
        own = codec(path)
        ids = [own.encode(x.as_py()) for x in texts]
        decoded = pa.array((own.decode(x.tolist()) for x in ids), pa.string(), size=len(ids))
        return pa.StructArray.from_arrays([packed_lists(ids), decoded], ["ids", "decoded"])

    return both_of.asNondeterministic()(F.coalesce(text, F.lit("")))
