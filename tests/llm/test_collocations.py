"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgernest.llm import collocations as module
from ledgernest.llm import jobs
from ledgernest.llm.collocations import collocations, quicksort_counts
from paths import MEDIUM, ODD

SCHEMA = "doc_id long, lang string, text string, n long, word string"


def expected(documents, least=10, covered=50, top=2000):
    counts = {}
    for lang, text in documents:
        own = counts.setdefault(lang or "und", Counter()) if text is not None else Counter()
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + 2] for p, a in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * a >= covered * own[p[i : i + 2]]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in hidden:
                cuts = [(10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    # Made-up texts: one very frequent word, several languages, odd white space, and phrases cut by punctuation.
    rng = random.Random(3)
    words = ["the"] * 12 + ["New", "york", "city", "é", " x", "a b", "of", "state", "ÄB", *"abcdefghij"]
    marks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", " ? ", "\x1c", "-"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60)))
        rows.append((i, rng.choice(["en", "en", "fr", None]), rng.choice([None, "", "...", text, text, text, text]), 1, "clash"))
    rows.append((400, "de", "New York City " * 3000, 1, "clash"))
    documents = spark.createDataFrame(rows, SCHEMA)
    # Frequent words go several ways, as in a large corpus.
    monkeypatch.setattr(module, "ROUTE", 100)
    want = expected([(r[1], r[2]) for r in rows])
    assert sorted(map(tuple, collocations(spark, documents).collect())) == want and len(want) > 90
    assert sorted(map(tuple, collocations(spark, documents, least=30, top=5).collect())) == expected([(r[1], r[2]) for r in rows], 30, top=5)


def test_quicksort_counts_all_common_beginnings():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 6, (2, 500))
    keys[1, rng.random(500) < 0.2] = -1
    weights, groups = rng.integers(1, 4, 500), rng.integers(0, 3, 500)
    want = Counter()
    for (x, y), weight, group in zip(keys.T.tolist(), weights.tolist(), groups.tolist()):
        want[group, x] += weight
        if y >= 0:
            want[group, x, y] += weight
    suffix, length, count = quicksort_counts(keys, weights, groups, 12)
    got = {(int(groups[s]), *keys[:n, s].tolist()): int(c) for s, n, c in zip(suffix, length, count)}
    assert len(got) == len(suffix) and got == {k: n for k, n in want.items() if n >= 12}


def test_no_phrases(spark):
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark, spark.createDataFrame([(1, "en", None, 1, ""), (2, None, "one", 1, "")], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", [MEDIUM, ODD], ids=["medium", "odd"])
def test_job_over_whole_tables(spark, folder):
    documents = [(r["lang"], r["text"]) for r in jobs.read_documents(spark, folder).collect()]
    assert sorted(map(tuple, jobs.phrases(spark, folder).collect())) == expected(documents)
