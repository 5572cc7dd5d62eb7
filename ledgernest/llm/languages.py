"""Language identification by unigram pieces, summed over every segmentation.

Each language has its own probabilities over the pieces of one fixed
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, which the forward algorithm gives in one pass over its letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.sources.workspace import run_folder

# Letters only: numerals such as "½" or "Ⅷ" tell no language.
WORDS = regex.compile(r"\p{L}+")
ROUNDS = 3
# A text may fit its language this many times as far below the median of the language's own texts as their lowest hundredth does.
RANGE = 2.0
# Different runs without white space that a task counts or numbers before it hands them on, and words that it cuts together.
COUNTED_AT_ONCE, WORDS_AT_ONCE = 300_000, 5_000
# What a piece counts beside its expected occurrences, and a letter outside the vocabulary.
PRIOR, UNKNOWN = 0.01, 1e-7
# Longer runs of letters are learnt from in stretches of this length, whose probabilities a number can hold.
STRETCH = 30
# About what a letter makes a word less likely; a power of two, so that nothing is rounded.
LETTER = 2.0**16
UNDETERMINED = "und"


def letter_pieces(path: str) -> list[str]:
    """The vocabulary's pieces made of letters, lower-cased; a leading "▁" marks a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if WORDS.fullmatch(p.removeprefix("▁")))


def arcs(word: str, index: dict[str, int], longest: int) -> list[tuple[int, int, int]]:
    """(start, end, piece) for every piece within ``word``; piece -1 is a letter outside the vocabulary."""
    found = []
    for start in range(len(word)):
        known = False
        for end in range(start + 1, min(len(word), start + longest) + 1):
            if (piece := index.get(word[start:end])) is not None:
                found.append((start, end, piece))
                known |= end == start + 1
        if not known:
            found.append((start, start + 1, -1))
    return found


class _Numbers(dict):
    """Consecutive numbers for what is looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceTrie:
    """The vocabulary as a trie in arrays, which finds the pieces of many words at once."""

    def __init__(self, pieces: list[str]):
        letters = sorted({letter for piece in pieces for letter in piece})
        codes = {letter: code for code, letter in enumerate(letters)}
        edges, ends = {-1: 0}, [-1]
        for number, piece in enumerate(pieces):
            node = 0
            for letter in piece:
                edge = node * len(letters) + codes[letter]
                if edge not in edges:
                    edges[edge] = len(ends)
                    ends.append(-1)
                node = edges[edge]
            ends[node] = number
        self.letters = np.array([0, *map(ord, letters)], np.uint32)
        self.edges = np.array(sorted(edges))
        self.targets = np.array([edges[edge] for edge in self.edges.tolist()])
        self.ends = np.array(ends)
        self.sizes = np.array([*map(len, pieces), 1])

    def scaled(self, chances: np.ndarray) -> np.ndarray:
        """``chances`` of pieces, a row each, times ``LETTER`` for every letter, so that products over a word stay in range."""
        return (np.asarray(chances).T * LETTER**self.sizes).T

    def _walk(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and number of every piece; a letter that is none has the number after the last."""
        unknown, here, node, found = np.ones(len(codes), bool), np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for length in range(1, int(self.sizes.max()) + 1):
            going = left[here] >= length
            here, node = here[going], node[going]
            code = codes[here + length - 1]
            edge = node * (len(self.letters) - 1) + code
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            met = (self.edges[place] == edge) & (code >= 0)
            here, node = here[met], self.targets[place[met]]
            whole = self.ends[node] >= 0
            found.append((here[whole], np.full(whole.sum(), length), self.ends[node[whole]]))
            if length == 1:
                unknown[here[whole]] = False
        alone = np.flatnonzero(unknown)
        found.append((alone, np.ones(len(alone), np.int64), np.full(len(alone), len(self.sizes) - 1)))
        return tuple(map(np.concatenate, zip(*found)))

    def segmentations(self, words: list[str]) -> Segmentations:
        """All ways to cut ``words`` of one letter or more into pieces."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.letters, letters), len(self.letters) - 1)
        codes = np.where(self.letters[place] == letters, place - 1, -1)
        owners, lasts = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths)
        at = np.arange(len(letters)) - (lasts - lengths)[owners]
        starts, sizes, pieces = self._walk(codes, lengths[owners] - at)
        step = at[starts] * (int(self.sizes.max()) + 1) + sizes
        order = np.argsort(step, kind="stable")
        bounds = [*np.flatnonzero(np.diff(step[order], prepend=-1)).tolist(), len(order)]
        starts, sizes, pieces = starts[order], sizes[order], pieces[order]
        # A word has one place more than letters.
        owner = owners[starts]
        return Segmentations(lengths, lasts + np.arange(len(words)), starts + owner, starts + owner + sizes, pieces, owner, bounds)


@dataclass(frozen=True)
class Segmentations:
    """The pieces within many words, as arcs between places.

    ``bounds`` part the arcs into steps, by their start in the word and their
    length. No two of a step meet, and what a step starts from is complete.
    """

    lengths: np.ndarray
    lasts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    owners: np.ndarray
    bounds: list[int]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """What all ways to each place add up to; ``chances`` are those of :meth:`PieceTrie.scaled`."""
        sums = np.zeros((self.lasts[-1] + 1, *chances.shape[1:]))
        sums[self.lasts - self.lengths] = 1
        for a, b in zip(self.bounds, self.bounds[1:]):
            ends = self.ends[a:b]
            sums[ends] = sums.take(ends, 0) + sums.take(self.starts[a:b], 0) * chances.take(self.pieces[a:b], 0)
        return sums

    def expected(self, counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, which occur ``counts`` times."""
        forward, backward, chance = self.forward(chances), np.zeros(self.lasts[-1] + 1), chances[self.pieces]
        backward[self.lasts] = 1
        for a, b in reversed(list(zip(self.bounds, self.bounds[1:]))):
            backward[self.starts[a:b]] += backward[self.ends[a:b]] * chance[a:b]
        share = counts / forward[self.lasts]
        return np.bincount(self.pieces, share[self.owners] * (forward[self.starts] * chance * backward[self.ends]), len(chances))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities per language: one row per piece, the last for unknown letters.

    A text whose fit is below its language's ``lowest_fits``, if given, is in none of the languages.
    """

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    lowest_fits: tuple[float, ...] = ()

    @cached_property
    def _index(self) -> dict[str, int]:
        return {piece: i for i, piece in enumerate(self.pieces)}

    @cached_property
    def _columns(self) -> list[list[float]]:
        return self.probabilities.T.tolist()

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.pieces), default=1)

    @cached_property
    def _trie(self) -> PieceTrie:
        return PieceTrie(self.pieces)

    @cached_property
    def _scaled(self) -> np.ndarray:
        return self._trie.scaled(self.probabilities)

    def word_scores(self, word: str) -> list[float]:
        """Log probability of ``word`` in each language, over all its segmentations."""
        word = "▁" + word
        # A start mark that no piece takes along stands alone.
        paths = arcs(word, self._index, self._longest)
        scores = []
        for column in self._columns:
            forward, scale, at = [1.0] + [0.0] * len(word), 0.0, 0
            for start, end, piece in paths:
                if start > at:
                    at = start
                    if 0 < forward[at] < 1e-200:  # long words: rescale what lies ahead
                        factor = forward[at]
                        scale += log(factor)
                        for ahead in range(at, min(at + self._longest, len(word)) + 1):
                            forward[ahead] /= factor
                forward[end] += forward[start] * column[piece]
            scores.append(log(forward[-1]) + scale)
        return scores

    def scores(self, words: list[str]) -> np.ndarray:
        """:meth:`word_scores` of all ``words``, a row each."""
        scores = np.zeros((len(words), len(self.languages)))
        short = [i for i, word in enumerate(words) if len(word) <= STRETCH]
        for some in (short[at : at + WORDS_AT_ONCE] for at in range(0, len(short), WORDS_AT_ONCE)):
            cut = self._trie.segmentations(["▁" + words[i] for i in some])
            scores[some] = np.log(cut.forward(self._scaled)[cut.lasts]) - (cut.lengths * log(LETTER))[:, None]
        for i, word in enumerate(words):
            if len(word) > STRETCH:
                scores[i] = self.word_scores(word)
        return scores

    def _summed(self, runs: Iterable[str], texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, int]]:
        words, found = _Numbers(), [WORDS.findall(run) for run in runs]
        owners = np.repeat(np.arange(len(found)), [len(x) for x in found])
        numbers = np.fromiter((words[word] for x in found for word in x), np.int64, len(owners))
        table = np.column_stack([self.scores(list(words)), np.fromiter(map(len, words), np.int64, len(words))])
        by_run = np.column_stack([np.bincount(owners, column[numbers], len(found)) for column in table.T])
        for text in texts:
            *total, letters = by_run[text].sum(axis=0)
            yield np.array(total), int(letters)

    def totals(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, int]]:
        """Each text's log probability in every language, and how many letters it has.

        Texts are cut at white space first. What lies between is looked at once for many texts.
        """
        runs, held = _Numbers(), []
        for text in texts:
            split = text.lower().split()
            held.append(np.fromiter(map(runs.__getitem__, split), np.int32, len(split)))
            if len(runs) > COUNTED_AT_ONCE:
                yield from self._summed(runs, held)
                runs, held = _Numbers(), []
        yield from self._summed(runs, held)

    def fits(self, texts: Iterable[str], langs: Iterable[str]) -> list[float | None]:
        """Mean log probability per letter of each text in its language; None for text without letters or an unknown language."""
        places = {lang: i for i, lang in enumerate(self.languages)}
        found = zip(self.totals(texts), langs)
        return [float(total[places[lang]]) / letters if letters and lang in places else None for (total, letters), lang in found]

    def identify_all(self, texts: Iterable[str]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its probability; ``und`` and 0 for text without letters or in no known language."""
        found = []
        for total, letters in self.totals(texts):
            best = int(np.argmax(total)) if letters and self.languages else None
            if best is None or (self.lowest_fits and total[best] < self.lowest_fits[best] * letters):
                found.append((UNDETERMINED, 0.0))
            else:
                found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found

    def identify(self, text: str) -> tuple[str, float]:
        """:meth:`identify_all` for one text."""
        return self.identify_all([text])[0]


def stretches(word: str) -> list[str]:
    """The marked ``word`` in parts that are short enough to learn from."""
    marked = "▁" + word
    return [marked[at : at + STRETCH + 1] for at in range(0, len(marked), STRETCH + 1)]


def expected_pieces(parts: Sequence[tuple[str, int]], trie: PieceTrie, chances: Sequence[float]) -> np.ndarray:
    """How often each piece is expected in ``parts`` with their counts, over all segmentations."""
    expected, scaled = np.zeros(len(chances)), trie.scaled(chances)
    parts = [(part, count) for part, count in parts if part]
    for at in range(0, len(parts), WORDS_AT_ONCE):
        words, counts = zip(*parts[at : at + WORDS_AT_ONCE])
        expected += trie.segmentations(list(words)).expected(np.array(counts), scaled)
    return expected


def _first_chances(pieces: list[str]) -> list[float]:
    return [1 / len(pieces)] * len(pieces) + [UNKNOWN]


def _next_chances(expected: np.ndarray) -> list[float]:
    known = expected[:-1] + PRIOR
    return [*(known / known.sum()).tolist(), UNKNOWN]


def piece_probabilities(words: Counter, pieces: list[str]) -> np.ndarray:
    """Expectation maximisation of one language's piece probabilities from its word counts.

    A word of more than ``STRETCH`` letters counts as several.
    """
    trie, chances = PieceTrie(pieces), _first_chances(pieces)
    parts = [(part, count) for word, count in words.items() for part in stretches(word)]
    for _ in range(ROUNDS):
        chances = _next_chances(expected_pieces(parts, trie, chances))
    return np.array(chances)


def _labelled(documents: DataFrame) -> DataFrame:
    return documents.select("text", "lang").where("text is not null and lang is not null")


def _counted_parts(documents: DataFrame) -> DataFrame:
    """``lang, part, n``: how often each part of a word stands in the labelled ``documents``; "" with 0 for every language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: defaultdict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in runs.items():
                parts = Counter({"": 0})
                for run, n in counts.items():
                    for word in WORDS.findall(run):
                        for part in stretches(word):
                            parts[part] += n
                values = [pa.array([lang] * len(parts), pa.string()), pa.array(parts, pa.string()), pa.array(parts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(values, ["lang", "part", "n"])

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                runs[lang].update(text.as_py().lower().split())
                if sum(map(len, runs.values())) > COUNTED_AT_ONCE:
                    yield from rows()
                    runs.clear()
        yield from rows()

    return _labelled(documents).mapInArrow(counted, "lang string, part string, n long").groupBy("lang", "part").agg(F.sum("n").alias("n"))


def train(documents: DataFrame, path: str) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all labelled ``documents``; rows with a null in either teach nothing.

    The words are counted once and stored. Each round of expectation
    maximisation goes over them in parallel; only one sum for each piece and
    language comes back.
    """
    spark, pieces = documents.sparkSession, letter_pieces(path)
    trie = PieceTrie(pieces)
    stored = run_folder(spark, "languages") + "/words"
    # Words take far longer than their size suggests, so they are dealt over all cores.
    _counted_parts(documents).repartition(spark.sparkContext.defaultParallelism, "part").write.parquet(stored)
    counts = spark.read.parquet(stored)
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    chances = {lang: _first_chances(pieces) for lang in languages}
    for _ in range(ROUNDS if languages else 0):
        shared = spark.sparkContext.broadcast((trie, chances))  # as large as the vocabulary times the languages

        def expected(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own_trie, own_chances = shared.value
            sums = {lang: np.zeros(len(own_trie.sizes)) for lang in own_chances}
            for batch in batches:
                by_lang: dict[str, list[tuple[str, int]]] = {}
                for lang, part, n in zip(*(column.to_pylist() for column in batch.columns)):
                    by_lang.setdefault(lang, []).append((part, n))
                for lang, parts in by_lang.items():
                    sums[lang] += expected_pieces(parts, own_trie, own_chances[lang])
            for lang, values in sums.items():
                found = np.flatnonzero(values)
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(values[found])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "piece", "expected"])

        sums = {lang: np.zeros(len(pieces) + 1) for lang in languages}
        summed = counts.select("lang", "part", "n").mapInArrow(expected, "lang string, piece int, expected double")
        for lang, piece, value in summed.groupBy("lang", "piece").agg(F.sum("expected")).toLocalIterator():
            sums[lang][piece] = value
        chances = {lang: _next_chances(values) for lang, values in sums.items()}
    columns = [np.array(chances[lang]) for lang in languages]
    return LanguageModel(languages, pieces, np.column_stack(columns) if columns else np.zeros((len(pieces) + 1, 0)))


def bounded(documents: DataFrame, model: LanguageModel) -> LanguageModel:
    """``model`` with the lowest fits learnt from all labelled ``documents``, so that it also knows text in none of its languages.

    Some of them should be others than those that the model was trained on,
    which fit it better. A few wrong labels do not move the limits.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # as large as the vocabulary times the languages

    @F.arrow_udf("double")
    def fitted(texts: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array(shared.value.fits((x.as_py() for x in texts), langs.to_pylist()), pa.float64())

    fits = _labelled(documents).select("lang", fitted("text", "lang").alias("fit"))
    found = {r.lang: r.at for r in fits.groupBy("lang").agg(F.percentile_approx("fit", [0.01, 0.5], 10_000).alias("at")).collect()}
    lowest = []
    for lang in model.languages:
        low, middle = found.get(lang) or (float("-inf"), 0.0)
        lowest.append(middle - RANGE * (middle - low))
    return replace(model, lowest_fits=tuple(lowest))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``; null text and text without letters are ``und`` with score 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # as large as the vocabulary times the languages

    @F.arrow_udf("struct<lang: string, score: double>")
    def identified(texts: pa.Array) -> pa.Array:
        found = shared.value.identify_all(x.as_py() for x in texts)
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "score"]
        )

    return identified.asNondeterministic()(F.coalesce(text, F.lit("")))

