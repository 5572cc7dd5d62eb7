"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgernest.llm import jobs
from ledgernest.llm.exact_duplicates import exact_duplicates
from paths import ODD, SMALL

SCHEMA = "doc_id long, text string, keep_id string, part int"


@pytest.fixture
def many_ranges(spark):
    """Small partitions stay apart, as those of a large table do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def expected(rows, best):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (doc_id, best(ids), len(ids), doc_id == best(ids), sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


def result(rows):
    named = rows.withColumn("digest", F.lower(F.hex("digest")))
    return sorted(tuple(r) for r in named.collect())


@pytest.mark.parametrize("largest", [False, True])
def test_groups_equal_plain_grouping(spark, many_ranges, largest):
    # Made-up rows: a text with a third of all rows, empty and null texts, a long text and long common beginnings.
    texts = ["same"] * 300 + ["", None, "x" * 300_000, "x" * 300_000] + ["y" * 100 + str(i % 90) for i in range(300)]
    texts += ["Same", "same ", "same\n", "straße", "strasse", "\u0000", "é", "é"]
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(7)
    got = exact_duplicates(spark, documents, keep_largest=largest)
    assert result(got) == expected(rows, max if largest else min)


def test_one_row_of_a_group_stays_though_ids_repeat_or_are_null(spark, many_ranges):
    rows = [(None, "a"), (None, "a"), (5, "b"), (5, "b"), (None, "b"), (None, None)]
    got = exact_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [
        (0, 1, True), (0, 2, False), (0, 2, True), (5, 3, False), (5, 3, False), (5, 3, True),
    ]
    assert [r["doc_id"] for r in got if r["kept"] and r["keep_id"] == 5] == [5]


def test_texts_can_be_normalised(spark):
    documents = spark.createDataFrame([(1, " A b"), (2, "a b"), (3, "ab")], "doc_id long, text string")
    got = exact_duplicates(spark, documents, F.lower(F.trim("text")))
    assert {r["doc_id"]: r["keep_id"] for r in got.collect()} == {1: 1, 2: 1, 3: 3}


def test_no_documents(spark):
    assert exact_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_job_over_whole_tables(spark, folder):
    rows = [(r["doc_id"], r["text"]) for r in jobs.read_documents(spark, folder).collect()]
    assert sorted(tuple(r) for r in jobs.exact_copies(spark, folder).collect()) == expected(rows, max)
