"""Households over addresses made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from ledgernest.operators.households import households


def run(spark, customers, accounts, addresses):
    tables = (
        spark.createDataFrame([(c, "a", "b") for c in customers], "customerId string, forename string, surname string"),
        spark.createDataFrame(accounts, "customerId string, accountId string, balance long"),
        spark.createDataFrame(addresses, "addressId string, customerId string, address string"),
    )
    return {r[0]: tuple(r[1:]) for r in households(spark, *tables).collect()}


def test_who_shares_an_address(spark):
    addresses = [
        ("D1", "C3", "1, Elm Row, Orlin, Kalimar"), ("D2", "C2", "+1,  elm row\t, ORLIN, Kalimar "), ("D3", "C2", "2, Oak Row, Orlin, Kalimar"),
        ("D4", "C1", "2, Oak Row, Orlin, Kalimar"), ("D4", "C1", "2, Oak Row, Orlin, Kalimar"), ("D5", "C4", "nowhere"), ("D6", "C5", "nowhere"),
        # An unknown customer links nobody, nor does an address without a street.
        ("D7", "gone", "2, Oak Row, Orlin, Kalimar"), ("D8", "gone", "3, Ash Row, Orlin, Kalimar"), ("D9", "C4", "3, Ash Row, Orlin, Kalimar"),
        ("E1", "C5", "4, , Orlin, Kalimar"), ("E2", "C4", "4, , Orlin, Kalimar"), ("E3", None, "3, Ash Row, Orlin, Kalimar"), ("E4", "C5", None),
    ]
    accounts = [("C1", "A1", 2**62), ("C2", "A2", 2**62), ("C3", "A3", -(2**62)), ("C4", "A4", None), ("gone", "A5", 9), (None, "A6", 9)]
    assert run(spark, ["C3", "C1", "C2", "C2", "C4", "C5", None], accounts, addresses) == {
        **dict.fromkeys(["C1", "C2", "C3"], ("C1", 3, 2**62)), "C4": ("C4", 1, 0), "C5": ("C5", 1, 0)
    }


def test_empty_tables_and_totals_beyond_64_bits(spark):
    assert run(spark, [], [], []) == {}
    shared = [("D1", "C1", "1, a, b, c"), ("D2", "C2", "1, a, b, c")]
    with pytest.raises(PySparkException, match="64-bit"):
        run(spark, ["C1", "C2"], [("C1", "A1", 2**62), ("C2", "A2", 2**62)], shared)


def test_a_long_chain_and_a_crowded_address(spark):
    names = [f"C{n:03}" for n in range(300)]
    random.Random(5).shuffle(names)
    chain = [("D", names[n + end], f"{n}, a, b, c") for n in range(199) for end in (0, 1)]
    crowd = [("D", name, "999, a, b, c") for name in names[200:]]
    found = run(spark, names, [], chain + crowd)
    assert {found[name] for name in names[:200]} == {(min(names[:200]), 200, 0)}
    assert {found[name] for name in names[200:]} == {(min(names[200:]), 100, 0)}
