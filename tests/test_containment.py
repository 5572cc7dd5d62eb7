"""Substring key matching equals a brute-force check on hand-written keys."""

from __future__ import annotations

import pytest

from ledgernest.operators.containment import CHILD_KEY, PARENT_KEY, _distinct_substrings, containment_pairs
from ledgernest.plans.contains import account_summary_contains, contains_leakage

PARENTS = ["C1", "C10", "1", "", "IND57", " IND5", None, "C1"]
CHILDREN = ["C1", "C10", "C11", "xC1x", "IND570", " IND57", "", None, "c1", "1"]


@pytest.fixture(scope="module")
def frames(spark):
    parents = spark.createDataFrame([(k, "f", "s") for k in PARENTS], "customerId string, forename string, surname string")
    children = spark.createDataFrame(
        [(k, f"A{i}", i) for i, k in enumerate(CHILDREN)], "customerId string, accountId string, balance bigint"
    )
    return parents, children


def brute_force_pairs():
    return {
        (p, c)
        for p in set(PARENTS) - {None}
        for c in set(CHILDREN) - {None}
        if p in c
    }


def test_pairs_equal_brute_force(frames):
    parents, children = frames
    got = {(r.parent_key, r.child_key) for r in containment_pairs(parents, children).collect()}
    assert got == brute_force_pairs()


def test_summary_arrays_and_exact_statistics(frames):
    parents, children = frames
    rows = {r.customerId: r for r in account_summary_contains(parents, children).collect()}
    c1 = rows["C1"]
    assert [a.customerId for a in c1.accounts] == ["C1", "C10", "C11", "xC1x"]
    assert c1.numberAccounts == 1
    assert len(rows[""].accounts) == len([c for c in CHILDREN if c is not None])
    assert rows[None].accounts == []


def test_leakage_is_contains_minus_equality(frames):
    parents, children = frames
    got = sorted((r.parent_id, r.customerId) for r in contains_leakage(parents, children).collect())
    want = sorted((p, c) for p, c in brute_force_pairs() if p != c)
    assert got == want


def test_no_nested_loop_join(frames):
    parents, children = frames
    plan = account_summary_contains(parents, children)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_account_rows_are_not_shuffled_to_find_few_leaked_ones(frames):
    plan = contains_leakage(*frames)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_substrings_that_begin_like_a_parent_key(spark):
    parents = spark.createDataFrame([("IND57",), ("IND0000057",), ("X",)], [PARENT_KEY])
    children = spark.createDataFrame([("IND0000057",), ("7IND573 IND57",), ("57575757575757",)], [CHILD_KEY])
    got = sorted(r.parent_key for r in _distinct_substrings(children, parents).select(PARENT_KEY).collect())
    assert got == ["IND0000057", "IND57"]


def test_statistics_come_with_the_arrays(frames):
    plan = account_summary_contains(*frames)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1
