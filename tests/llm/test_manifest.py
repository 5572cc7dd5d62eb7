"""Proofs of dataset membership against a hash tree in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgernest.llm.manifest import leaf_digest, manifest_proofs


def node(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return node("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(digests):
    """The root, and every leaf's siblings on the way to it."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, joined = [], []
        for start in range(0, len(digests), 16):
            run = digests[start : start + 16]
            for k in range(len(run)):
                for i in members[start + k]:
                    paths[i] += run[:k] + run[k + 1 :]
            above.append(node(run))
            joined.append([i for own in members[start : start + 16] for i in own])
        digests, members = above, joined
    return digests[0], paths


def expected(rows):
    sources = defaultdict(list)
    for doc_id, source, text in sorted(rows, key=lambda r: r[0]):
        sources[source].append((doc_id, leaf(doc_id, source, text)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x for _, x in sources[s]]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    return {
        doc_id: (own, trees[s][0], root, node(trees[s][1][i] + upper[k]))
        for k, s in enumerate(order)
        for i, (doc_id, own) in enumerate(sources[s])
    }


@pytest.mark.parametrize("inner", [3, 1])
def test_proofs_equal_a_plain_tree(spark, inner):
    # Made-up rows: one source of 300 rows, some of 1 to 33, a null and an empty source, null and empty texts.
    sizes = {"big": 300, None: 17, "": 1, "é": 16, "z": 33, **{f"s{i:02}": 1 + i % 3 for i in range(20)}}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    rows = [(i * 7919 % 10007, s, None if i % 11 == 0 else "" if i % 13 == 0 else f"Text ü {k}") for i, (s, k) in enumerate(rows)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, tree string")
    made = leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    changed = leaf_digest(F.col("doc_id"), F.col("source"), F.upper("text"))
    received = F.when(F.col("doc_id") % 5 == 0, changed)
    got = manifest_proofs(spark, table.withColumns({"leaf": made, "received": received}), inner).collect()
    want = expected(rows)
    texts = {r[0]: r[2] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[name].hex() for name in ("leaf", "subroot", "root", "proof_sha256")) == want[r["doc_id"]]
        assert (r["folded_root"] == r["root"]) == (r["doc_id"] % 5 != 0 or not texts[r["doc_id"]])


def test_a_single_row_is_its_own_root(spark):
    table = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    [row] = manifest_proofs(spark, table.select("*", leaf_digest(F.col("text")).alias("leaf"), F.lit(None).cast("binary").alias("received"))).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"]
    assert row["leaf"].hex() == sha256(b"1:x").hexdigest() and row["proof_sha256"].hex() == sha256(b"").hexdigest()


def test_null_and_repeated_ids_have_a_place(spark):
    rows = [(None, None, "a"), (None, None, "b"), (1, "s", "x"), (1, "s", "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    table = table.withColumns({"leaf": leaf_digest(F.col("doc_id"), F.col("text")), "received": F.lit(None).cast("binary")})
    got = manifest_proofs(spark, table).collect()
    assert len(got) == 4 and len({r["root"] for r in got}) == 1
    assert all(r["folded_root"] == r["root"] for r in got)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf binary, received binary")
    assert manifest_proofs(spark, empty).count() == 0
