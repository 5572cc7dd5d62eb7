"""Accounts nested in bounded pieces, and the exact positions that cut them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgernest import jobs
from ledgernest.operators.pieces import ACCOUNT_PIECES_SQL, account_pieces
from ledgernest.operators.positions import with_positions
from ledgernest.plans.summary import account_summary
from oracle import assert_matches_sql
from paths import ODD, SMALL

CUSTOMERS = "customerId string, forename string, surname string"
ACCOUNTS = "customerId string, accountId string, balance bigint"


@pytest.fixture
def many_ranges(spark):
    """Small partitions stay apart, as those of a large table do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["small", "odd"])
def test_pieces_equal_reference_sql(spark, folder):
    assert_matches_sql(jobs.account_pieces(spark, folder), folder, ACCOUNT_PIECES_SQL)


def test_pieces_in_order_are_the_whole_array(spark, many_ranges):
    # Made-up rows: one holder with half of them, repeated rows, NULL fields, a NULL key and an unknown holder.
    rows = [("big", f"A{i * 7 % 90:03}", i) for i in range(90)] + [(f"c{i % 20}", f"B{i:03}", None) for i in range(80)]
    rows += [("big", "A001", 5)] * 6 + [("c1", None, 3), (None, "A1", 1)] + [("unknown", "Z", i) for i in range(9)]
    accounts = spark.createDataFrame(rows, ACCOUNTS)
    names = ["big", "big", "none", None, *(f"c{i}" for i in range(20))]
    customers = spark.createDataFrame([(name, "a", "b") for name in names], CUSTOMERS)
    got = defaultdict(dict)
    for row in account_pieces(spark, customers, accounts, size=4).collect():
        assert row["piece"] not in got[row["customerId"]]
        got[row["customerId"]][row["piece"]] = row["accounts"]
    want = {r["customerId"]: r["accounts"] for r in account_summary(customers, accounts).collect() if r["customerId"]}
    assert got.keys() == want.keys()
    for key, pieces in got.items():
        assert sorted(pieces) == [*range(1, len(pieces) + 1)]
        assert all(len(pieces[n]) == 4 for n in range(1, len(pieces)))
        assert [a for n in sorted(pieces) for a in pieces[n]] == want[key]
    assert got["none"] == {1: []}


def test_positions_cross_ranges_and_tell_equal_rows_apart(spark, many_ranges):
    rows = spark.createDataFrame([("a", i // 50) for i in range(400)] + [("b", None), ("b", 3)], "key string, value long")
    numbered = with_positions(spark, rows.repartition(5), ["key"], ["value"])
    got = sorted((r["position"], r["value"]) for r in numbered.where("key = 'a'").collect())
    assert got == [(i, i // 50) for i in range(400)]
    assert [(r["position"], r["value"]) for r in numbered.where("key = 'b'").orderBy("position").collect()] == [(0, None), (1, 3)]


def test_no_rows_give_no_pieces(spark):
    assert account_pieces(spark, spark.createDataFrame([], CUSTOMERS), spark.createDataFrame([], ACCOUNTS)).count() == 0
