"""A three-word language model of the whole corpus, spread over the cluster as Elias-Fano tries.

The vocabulary, the word pairs and the triples grow with the corpus, so none is
ever held in one place. Documents are packed into blocks. Each block asks for the
counts of its distinct words, then pairs, then triples, and every answer comes
from the task that gathered that share of the counts from all blocks. Triples
that start with a pair of this block alone are counted where they are.

A word's probability after its context is smoothed towards that after the
context without its first word: (found + WEIGHT * p(shorter)) / (contexts + WEIGHT).
A trie stores the part that the longer context adds, found / (contexts + WEIGHT),
quantised to 16 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm.packed_numbers import EliasFano, mapped, pack, unpack
from ledgernest.sources.workspace import freed_shuffles, run_folder

WEIGHT = 1000
# Code 0 stands for what was not seen; the others lie evenly on a logarithmic scale down to e**-LOWEST.
CODES, LOWEST = 65535, 45.0
BLOCK_TOKENS, TOKENS_PER_SHARE = 1_000_000, 4_000_000
# How many successors are looked up in a trie at once.
LOOKUPS = 1 << 20

# Words are numbered in ascending order of their hashes, so those of one share stand together.
BLOCKS = "block long, n_tokens long, n_starts long, doc_ids binary, lengths binary, held_out binary, hashes binary, tokens binary"
QUESTIONS = "share int, block long, contexts binary, words binary, counts binary, context_counts binary"
# Kind 0 answers for words, 1 for pairs, 2 for triples: ids has steps between word numbers, or codes.
ANSWERS = "block long, kind int, share int, ids binary, counts binary, numbers binary"


class _LocalWords(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Trie:
    """Words by context, one level: contexts, pointers to their successors, and the successors' codes.

    Successors are stored relative to their context: each range starts above the
    last value of the range before it, which keeps the whole level ascending.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, codes: np.ndarray):
        """From contexts and words in ascending order, each pair of them once."""
        starts = np.flatnonzero(np.diff(contexts, prepend=-1))
        ends = np.append(starts[1:], len(words))
        tops = np.cumsum(words[ends - 1] + 1) if len(starts) else starts
        bases = np.append(0, tops[:-1]) if len(starts) else starts
        self.contexts = EliasFano(contexts[starts])
        self.pointers = EliasFano(np.append(starts, len(words)))
        self.successors = EliasFano(words + np.repeat(bases, ends - starts))
        self.codes = mapped(codes)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The place of each word after its context, -1 where there is none."""
        found = np.full(len(words), -1)
        nodes, known = self.contexts.successor(contexts)
        nodes, asked = nodes[known], np.flatnonzero(known)
        starts, ends = self.pointers.take(nodes), self.pointers.take(nodes + 1)
        bases = np.where(starts > 0, self.successors.take(np.maximum(starts - 1, 0)) + 1, 0)
        places, equal = self.successors.successor(words[asked] + bases)
        hit = equal & (places < ends)
        found[asked[hit]] = places[hit]
        return found


def quantised(shares: np.ndarray) -> np.ndarray:
    """Codes from 1 for positive numbers up to 1."""
    return np.clip(np.rint(-np.log(shares) / LOWEST * (CODES - 1)), 0, CODES - 1).astype(np.uint16) + np.uint16(1)


def restored(codes: np.ndarray) -> np.ndarray:
    """What :func:`quantised` codes stand for; 0 for code 0."""
    return np.where(codes > 0, np.exp(-(codes - 1.0) / (CODES - 1) * LOWEST), 0.0)


def _batch(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    columns = [x.split() for x in schema.split(", ")]
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.table([pa.array(v, kinds[k]) for v, (_, k) in zip(values, columns)], [n for n, _ in columns])


def _word_shares(hashes: np.ndarray, shares: int) -> np.ndarray:
    """The share that counts each word: an equal range of hashes for each."""
    return (hashes >> 31) * shares >> 32


def token_blocks(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text, held_out) as blocks of word numbers, with each distinct word's hash."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, rows = TaskContext.get().partitionId() << 32, 0, []
        words = _LocalWords()

        def closed() -> Iterator[pa.RecordBatch]:
            hashes = (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(1)).astype(np.int64)
            order, rank = _ranked(hashes)
            doc_ids, flags, tokens = zip(*rows)
            row = (
                block,
                held,
                len(flags) - sum(flags),
                np.array(doc_ids, np.int64).tobytes(),
                pack(np.array([len(t) for t in tokens])),
                np.array(flags, np.uint8).tobytes(),
                pack(np.diff(hashes[order], prepend=0)),
                pack(rank[np.concatenate(tokens)]),
            )
            return iter(_batch(BLOCKS, [row]).to_batches())

        for batch in batches:
            for doc_id, text, flag in zip(batch["doc_id"].to_pylist(), batch["text"], batch["held_out"].to_pylist()):
                split = [*(text.as_py() or "").encode().lower().split(), b""]
                rows.append((doc_id, flag, np.fromiter(map(words.__getitem__, split), np.int32, len(split))))
                held += len(split)
                if held >= BLOCK_TOKENS:
                    yield from closed()
                    block, held, rows, words = block + 1, 0, [], _LocalWords()
        if rows:
            yield from closed()

    return documents.select("doc_id", "text", "held_out").mapInArrow(blocks, BLOCKS)


class _Block:
    """One block's tokens and, once answered, its words' numbers and counts in the whole corpus."""

    def __init__(self, row: dict, answers: list[dict] = ()):
        self.number = row["block"]
        self.tokens, self.lengths = unpack(row["tokens"]), unpack(row["lengths"])
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.held_out = np.frombuffer(row["held_out"], np.uint8).astype(bool)
        self.training = np.repeat(~self.held_out, self.lengths)
        words = sorted((x for x in answers if x["kind"] == 0), key=lambda x: x["share"])
        if words:
            self.ids = np.concatenate([np.cumsum(unpack(x["ids"])) * x["shares"] + x["share"] for x in words])
            self.counts = np.concatenate([unpack(x["counts"]) for x in words])

    def word_counts(self, words: int) -> np.ndarray:
        """How often each of the block's ``words`` occurs in its training documents."""
        return np.bincount(self.tokens[self.training], minlength=words)

    def after(self, places: np.ndarray, numbers: np.ndarray, totals: np.ndarray, tokens: int, shares: int):
        """Distinct words after a context as (context, word, training count, context count, share), and each token's place there.

        ``places`` has what ends at each token, the context of the next one;
        ``numbers`` and ``totals`` are of a document's start and then of each
        such place. Rows ascend by context and word and are dealt by context.
        Those of a context with more than a small part of all tokens are dealt
        by word as well.
        """
        before = np.append(0, places[:-1] + 1)
        before[np.cumsum(self.lengths) - self.lengths] = 0
        (by_number, context_rank), (by_id, word_rank) = (_ranked(x) for x in (numbers, self.ids))
        width = len(by_id)
        keys, place = np.unique(context_rank[before] * width + word_rank[self.tokens], return_inverse=True)
        context, word = by_number[keys // width], self.ids[by_id][keys % width]
        contexts, context_counts = numbers[context], totals[context]
        counts = np.bincount(place[self.training], minlength=len(keys))
        dealt = np.where(context_counts * shares * 8 > tokens, contexts + 7919 * (word + 1), contexts)
        return contexts, word, counts, context_counts, (dealt * 2654435761 >> 16) % shares, place

    def pairs(self, starts: int, tokens: int, shares: int):
        """:meth:`after` for single words; a document's start has the number 0, words are numbered from 1."""
        return self.after(self.tokens, np.append(0, self.ids + 1), np.append(starts, self.counts), tokens, shares)

    def triples(self, pairs: tuple, answers: list[dict], tokens: int, shares: int):
        """:meth:`after` for word pairs; the number is 0 where all that follows the pair is in this block, or nothing is."""
        *_, counts, _, dealt, place = pairs
        numbers, totals, by_share = np.zeros(len(dealt), np.int64), counts.copy(), dict(_grouped(dealt, shares))
        for answer in (x for x in answers if x["kind"] == 1):
            own, steps = by_share[answer["share"]], unpack(answer["numbers"])
            numbers[own] = np.where(steps > 0, (np.cumsum(steps) - 1) * shares + answer["share"] + 1, 0)
            totals[own[numbers[own] > 0]] = unpack(answer["counts"])
        return self.after(place, np.append(0, numbers), np.append(0, totals), tokens, shares)


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ascending order of their values, and each place's rank."""
    order = np.argsort(values, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return order, rank


def _restored_answers(answers: list[dict], kind: int, dealt: np.ndarray, asked: np.ndarray, shares: int) -> np.ndarray:
    """What the answers of one kind add to each row that was ``asked`` for, 0 for others."""
    found, places = np.zeros(len(dealt)), np.flatnonzero(asked)
    by_share = dict(_grouped(dealt[places], shares))
    for answer in (x for x in answers if x["kind"] == kind):
        found[places[by_share[answer["share"]]]] = restored(unpack(answer["ids"]))
    return found


def _grouped(values: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of each share that occurs, in their order."""
    order = np.argsort(values, kind="stable")
    edges = np.searchsorted(values[order], np.arange(shares + 1))
    for share in range(shares):
        if edges[share] < edges[share + 1]:
            yield share, order[edges[share] : edges[share + 1]]


def questions(block: int, rows: tuple, places: np.ndarray, shares: int) -> pa.Table:
    """What a block asks each share: its rows of :meth:`_Block.after` at ``places``, as steps between contexts and so on."""
    contexts, word, counts, context_counts, dealt = (x[places] for x in rows[:5])
    asked_for = []
    for share, at in _grouped(dealt, shares):
        steps = np.diff(contexts[at], prepend=-1)
        asked_for.append((share, block, pack(steps), pack(word[at]), pack(counts[at]), pack(context_counts[at[steps > 0]])))
    return _batch(QUESTIONS, asked_for)


def count_after(group: pa.Table, kind: int) -> pa.Table:
    """Answers of one share to the :func:`questions` of all blocks."""
    rows, share = group.to_pylist(), group["share"][0].as_py()
    steps, words, counts, totals = ([unpack(r[c]) for r in rows] for c in ("contexts", "words", "counts", "context_counts"))
    context_counts = np.concatenate([t[np.cumsum(s > 0) - 1] for s, t in zip(steps, totals)])
    contexts, word, counts = np.concatenate([np.cumsum(s) - 1 for s in steps]), np.concatenate(words), np.concatenate(counts)
    order = np.lexsort((word, contexts))
    contexts, word = contexts[order], word[order]
    seen = np.flatnonzero(counts[order])
    first = seen[(np.diff(contexts[seen], prepend=-1) != 0) | (np.diff(word[seen], prepend=-1) != 0)]
    summed = np.add.reduceat(counts[order], first) if len(first) else first
    trie = Trie(contexts[first], word[first], quantised(summed / (context_counts[order[first]] + WEIGHT)))
    # All blocks' questions are looked up together and in order, so that each part of the trie is decoded about once.
    places = np.empty(len(order), np.int64)
    for at in range(0, len(order), LOOKUPS):
        places[order[at : at + LOOKUPS]] = trie.find(contexts[at : at + LOOKUPS], word[at : at + LOOKUPS])
    # The last one is for what was not seen.
    codes, summed = np.append(trie.codes, 0), np.append(summed, 0)
    blocks_with = np.bincount(places % len(summed), minlength=len(summed))
    blocks_with[-1] = 0
    answers = []
    for row, at in zip(rows, np.split(places, np.cumsum([len(s) for s in steps])[:-1])):
        more = (None, None)
        if kind == 1:
            shared = blocks_with[at] > 1
            numbers = np.zeros(len(at), np.int64)
            numbers[shared] = np.diff(at[shared], prepend=-1)
            more = pack(summed[at[shared]]), pack(numbers)
        answers.append((row["block"], kind, share, pack(codes[at]), *more))
    return _batch(ANSWERS, answers)


def log_probabilities(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Log10 probabilities of every document (doc_id, text, held_out), learnt from those not held out.

    ``base_score`` sums single words, ``score`` words after their two predecessors.
    Each text ends with an end token; a null text has only that. ``n_known``
    tokens occur in the ``train_tokens`` training tokens.
    """
    root = run_folder(spark, "word_model")
    token_blocks(documents).write.parquet(f"{root}/blocks")
    blocks = spark.read.parquet(f"{root}/blocks")
    all_tokens, starts = (x or 0 for x in blocks.agg(F.sum("n_tokens"), F.sum("n_starts")).first())
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-all_tokens // TOKENS_PER_SHARE))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.cumsum(unpack(row["hashes"]))
                counts = _Block(row).word_counts(len(hashes))
                rows = [
                    (share, row["block"], pack(np.diff(hashes[own], prepend=0)), pack(counts[own]))
                    for share, own in _grouped(_word_shares(hashes, shares), shares)
                ]
                yield from _batch(asked, rows).to_batches()

    asked = "share int, block long, hashes binary, counts binary"
    answered = ANSWERS + ", tokens long, words long"

    def count_words(group: pa.Table) -> pa.Table:
        rows, share = group.to_pylist(), group["share"][0].as_py()
        hashes = [np.cumsum(unpack(r["hashes"])) for r in rows]
        distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(place, np.concatenate([unpack(r["counts"]) for r in rows]), len(distinct)).astype(np.int64)
        totals = int(counts.sum()), int((counts > 0).sum())
        parts = np.split(place, np.cumsum([len(h) for h in hashes])[:-1])
        return _batch(
            answered,
            [(r["block"], 0, share, pack(np.diff(p, prepend=0)), pack(counts[p]), None, *totals) for r, p in zip(rows, parts)],
        )

    with freed_shuffles(spark):
        blocks.mapInArrow(ask_words, asked).groupBy("share").applyInArrow(count_words, answered).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    totals = words.groupBy("share").agg(*(F.max(c).alias(c) for c in ("tokens", "words")))
    tokens, vocabulary = (x or 0 for x in totals.agg(F.sum("tokens"), F.sum("words")).first())
    answers = words.select("block", "kind", "share", "ids", "counts", "numbers", F.lit(shares).alias("shares"))

    def ask_pairs(block: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Block(block.to_pylist()[0], replies.to_pylist())
        pairs = own.pairs(starts, tokens, shares)
        return questions(own.number, pairs, np.arange(len(pairs[0])), shares)

    def ask_triples(block: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.to_pylist()
        own = _Block(block.to_pylist()[0], replies)
        triples = own.triples(own.pairs(starts, tokens, shares), replies, tokens, shares)
        return questions(own.number, triples, np.flatnonzero(triples[0]), shares)

    def count_pairs(group: pa.Table) -> pa.Table:
        return count_after(group, 1)

    def count_triples(group: pa.Table) -> pa.Table:
        return count_after(group, 2)

    by_block = blocks.drop("hashes").groupBy("block")
    for name, ask, count in (("pairs", ask_pairs, count_pairs), ("triples", ask_triples, count_triples)):
        questioned = by_block.cogroup(answers.groupBy("block")).applyInArrow(ask, QUESTIONS)
        counted = questioned.groupBy("share").applyInArrow(count, ANSWERS)
        with freed_shuffles(spark):
            counted.write.parquet(f"{root}/{name}")
        answers = answers.union(spark.read.parquet(f"{root}/{name}").withColumn("shares", F.lit(shares)))

    scores = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.to_pylist()
        own = _Block(block.to_pylist()[0], replies)
        pairs = own.pairs(starts, tokens, shares)
        triples = own.triples(pairs, replies, tokens, shares)
        counts = own.counts[own.tokens]
        single = (counts + 0.5) / (tokens + 0.5 * (vocabulary + 1))
        likely = single
        for kind, (contexts, _, found, context_counts, dealt, place) in ((1, pairs), (2, triples)):
            asked_for = (contexts > 0) | (kind == 1)
            local = np.where(asked_for | (context_counts == 0), 0, found / (context_counts + WEIGHT))
            added = _restored_answers(replies, kind, dealt, asked_for, shares) + local
            likely = added[place] + WEIGHT / (context_counts[place] + WEIGHT) * likely
        at = np.cumsum(own.lengths) - own.lengths
        sums = [np.add.reduceat(x, at).tolist() for x in ((counts > 0).astype(np.int64), np.log10(single), np.log10(likely))]
        same = [tokens] * len(at)
        return _batch(scores, list(zip(own.doc_ids.tolist(), own.held_out.tolist(), own.lengths.tolist(), sums[0], same, *sums[1:])))

    return by_block.cogroup(answers.groupBy("block")).applyInArrow(score, scores)
