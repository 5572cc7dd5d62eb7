"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

A linear classifier over which word beginnings a document holds, trained by
non-negative positive-unlabelled learning: the unlabelled documents stand in for
clean ones once the share of toxic text among them, the class prior, is taken
out of their risk; that corrected risk is never let below zero. All unlabelled
documents take part: each share of them trains a classifier, and the weights
are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.llm.memory import Memory
from ledgernest.llm.sampling import sampled

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
# Documents labelled toxic to learn from at most, about; whole texts.
TOXIC_SAMPLE = 2_500
# Unlabelled documents for each classifier, about.
UNLABELLED_SHARE = 100_000
# A feature must be in this number of toxic documents, this many times commoner there than in
# unlabelled text, and by this many standard errors; see also :func:`surprise`.
LEAST_DOCUMENTS, LEAST_LIFT, LEAST_ERRORS = 4, 3.0, 5.0
STEPS, RATE, SHRINK = 400, 0.1, 1e-3
REMEMBERED_WORDS = 400_000


def word_features(word: str) -> set[int]:
    """Hashes of the word's beginnings and of the whole word."""
    return {crc32(part.encode()) for part in (word + ".", *(word[:n] for n in BEGINNINGS))}


def document_features(text: str) -> np.ndarray:
    """Distinct features of a whole text."""
    found: set[int] = set()
    for word in set(WORDS.findall(text.lower())):
        found |= word_features(word)
    return np.fromiter(found, np.int64, len(found))


def surprise(toxic: np.ndarray, unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """For numbers of documents with a feature, of so many: -log of the most that chance gives a split as uneven.

    Standard errors say too little about rare features, of which there are
    many. This bound (Chernoff's) holds for any number, so the markers of a
    rare language or kind of abuse are told from words that are merely rare.
    """
    rate = (toxic + unlabelled) / (n_toxic + n_unlabelled)
    sides = (toxic, n_toxic * rate), (unlabelled, n_unlabelled * rate)
    return sum(found * np.log(np.maximum(found, 1) / np.maximum(expected, 1e-300)) for found, expected in sides)


def corrected_risk(totals: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float, np.ndarray]:
    """The risks of toxic and of clean text under logistic loss, and the slope to follow for each of ``totals``.

    A document counts ``toxic`` times as confirmed and ``unlabelled`` times as
    unlabelled. The clean risk is that of the unlabelled less the toxic share
    in them. Where it falls below zero, the model has overfitted and the slope
    leads back up.
    """
    each = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
    of_toxic, of_unlabelled = prior * toxic / toxic.sum(), unlabelled / unlabelled.sum()
    # Logistic loss: -log(p) for label 1, -log(1 - p) for label 0.
    toxic_risk, clean_risk = -(of_toxic * np.log(each)).sum(), -((of_unlabelled - of_toxic) * np.log1p(-each)).sum()
    slope = (of_unlabelled - of_toxic) * each
    return toxic_risk, clean_risk, slope - of_toxic * (1 - each) if clean_risk >= 0 else -slope


def possible_prior(marked: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """``prior``, or less if the unlabelled text has too few ``marked`` documents to hold such a share of toxic ones.

    Labelled documents were often picked because they looked toxic, so their
    toxic share can be above that of all text.
    """
    in_toxic, in_unlabelled = toxic[marked].sum() / toxic.sum(), unlabelled[marked].sum() / unlabelled.sum()
    return min(prior, in_unlabelled / in_toxic) if in_toxic else prior


def fit(owner: np.ndarray, column: np.ndarray, size: int, toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights, the last one the bias, that minimise the non-negative corrected risk by Adam steps.

    Document ``owner[i]`` holds feature ``column[i]`` of ``size`` features.
    """
    weights = np.zeros(size + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        totals = np.bincount(owner, weights[column], len(toxic)) + weights[-1]
        *_, pull = corrected_risk(totals, toxic, unlabelled, prior)
        slope = np.append(np.bincount(column, pull[owner], size), pull.sum())
        slope[:-1] += SHRINK * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass(frozen=True)
class Features:
    """Chosen feature hashes, and which of them a text has."""

    hashes: np.ndarray

    @cached_property
    def _places(self) -> dict[int, int]:
        return {feature: i for i, feature in enumerate(self.hashes.tolist())}

    @cached_property
    def _remembered(self) -> Memory:
        return Memory(self._known, REMEMBERED_WORDS, f"toxicity by {id(self)}")

    def _known(self, word: str) -> bytes:
        return np.array([self._places[f] for f in word_features(word) if f in self._places], np.int32).tobytes()

    def places(self, text: str) -> np.ndarray:
        """Places of the features that the whole text has, ascending, each once."""
        return np.unique(np.frombuffer(b"".join(map(self._remembered.__getitem__, set(WORDS.findall(text.lower())))), np.int32))


@dataclass(frozen=True)
class ToxicityModel:
    """Features with their weights and a bias."""

    features: Features
    weights: np.ndarray

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic."""
        total = self.weights[self.features.places(text)].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def documents_with(texts: DataFrame, features: Features) -> np.ndarray:
    """For each feature, how many of all ``texts`` have it."""
    shared = texts.sparkSession.sparkContext.broadcast(features)  # those of a bounded sample

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value.hashes), np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[shared.value.places(text.as_py())] += 1
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], ["place", "n"])

    rows = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(rows["place"].to_numpy(), rows["n"].to_numpy(), len(features.hashes))


def fit_shares(texts: DataFrame, n_texts: int, features: Features, owner: np.ndarray, column: np.ndarray, n_toxic: int, prior: float) -> np.ndarray:
    """The average weights of classifiers that each learn from all toxic documents and a share of the unlabelled ``texts``.

    ``owner`` and ``column`` say which of the ``n_toxic`` toxic documents has which feature.
    Texts with the same features travel and count as one row.
    """
    shared = texts.sparkSession.sparkContext.broadcast((features, owner, column))  # those of a bounded sample

    @F.arrow_udf("binary")
    def places(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value[0].places(x.as_py()).tobytes() for x in texts], pa.binary())

    def fitted(share: pa.Table) -> pa.Table:
        chosen, toxic_owner, toxic_column = shared.value
        held = [np.frombuffer(x.as_py(), np.int32) for x in share["places"]]
        own = np.repeat(np.arange(len(held)) + n_toxic, [len(x) for x in held])
        toxic = np.append(np.ones(n_toxic), np.zeros(len(held)))
        unlabelled = np.append(np.zeros(n_toxic), share["n"].to_numpy())
        columns = np.concatenate([toxic_column, *held]).astype(np.int64)
        owners = np.append(toxic_owner, own)
        possible = possible_prior(np.unique(owners), toxic, unlabelled, prior)
        weights = fit(owners, columns, len(chosen.hashes), toxic, unlabelled, possible)
        return pa.table({"weights": pa.array([weights.tolist()], pa.list_(pa.float64()))})

    shares = F.pmod(F.xxhash64("doc_id"), F.lit(-(-n_texts // UNLABELLED_SHARE)))
    alike = texts.select(shares.alias("share"), places("text").alias("places")).groupBy("share", "places").agg(F.count("*").alias("n"))
    weights = alike.groupBy("share").applyInArrow(fitted, "weights array<double>").select(F.posexplode("weights").alias("at", "weight"))
    rows = weights.groupBy("at").agg(F.avg("weight").alias("weight")).toArrow().sort_by("at")
    return rows["weight"].to_numpy()


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    A bounded sample of the toxic documents, picked evenly by ``doc_id``, is
    brought to the driver as feature hashes; all documents serve as unlabelled
    text. The prior is the toxic share among the labelled; see :func:`possible_prior`. Without a toxic
    label every score is 0.
    """
    known = labels.select("doc_id", "toxic").where("toxic is not null")
    toxic_ids = sampled(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", TOXIC_SAMPLE)
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    texts = documents.select("doc_id", "text").where("text is not null")

    @F.arrow_udf("array<long>")
    def features_of(texts: pa.Array) -> pa.Array:
        return pa.array([document_features(x.as_py()) for x in texts], pa.list_(pa.int64()))

    toxic = texts.join(F.broadcast(toxic_ids), "doc_id").select(features_of("text").alias("features")).toArrow()  # a bounded sample
    if not len(toxic):
        return ToxicityModel(Features(np.empty(0, np.int64)), np.array([-30.0]))
    found = toxic["features"].combine_chunks()
    owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
    hashes, places, n_toxic = np.unique(found.values.to_numpy(), return_inverse=True, return_counts=True)
    often = n_toxic >= LEAST_DOCUMENTS
    n_texts, n_unlabelled = texts.count(), np.zeros(len(hashes))
    n_unlabelled[often] = documents_with(texts, Features(hashes[often]))
    in_toxic, in_unlabelled = n_toxic / len(found), n_unlabelled / n_texts
    error = np.sqrt(np.maximum(in_unlabelled, 1 / n_texts) / len(found))
    used = often & (in_toxic >= LEAST_LIFT * in_unlabelled) & (in_toxic - in_unlabelled >= LEAST_ERRORS * error)
    # Chance alone lets less than one feature of all pass this.
    used &= surprise(n_toxic, n_unlabelled, len(found), n_texts) > np.log(max(len(hashes), 1))
    column, chosen, features = np.cumsum(used) - 1, used[places], Features(hashes[used])
    return ToxicityModel(features, fit_shares(texts, n_texts, features, owner[chosen], column[places[chosen]], len(found), prior))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a whole text; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # as large as the chosen features

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(x.as_py()) for x in texts], pa.float64())

    return scored.asNondeterministic()(F.coalesce(text, F.lit("")))
