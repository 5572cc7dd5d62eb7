"""One current record per customer."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ledgernest.operators.master import customer_master

PLACE = ", _file_order int, _row_index long"


def master(spark, customers, accounts):
    """The result for rows in stored order, as a dictionary by customer."""
    places = [[(*row, i // 3, i % 3) for i, row in enumerate(rows)] for rows in (customers, accounts)]
    people = spark.createDataFrame(places[0], "customerId string, forename string, surname string" + PLACE)
    held = spark.createDataFrame(places[1], "customerId string, accountId string, balance long" + PLACE)
    return {r[0]: tuple(r[1:]) for r in customer_master(people.repartition(3), held.repartition(3)).collect()}


# Made-up rows: other spellings of a key, a later row without a name, moved, corrected and unnamed accounts.
CUSTOMERS = [("C1", "old", "name"), (" c1\t", "New", None), ("C2", "b", "b"), (None, "n", "n"), ("C3", "c", "c")]
ACCOUNTS = [
    ("C1", "A1", 5), ("c1", "A1", 7), ("C1", "A2", 9), ("C2 ", "A2", 1), ("C2", None, 3), ("C2", None, 3),
    ("gone", "A4", 2**62), ("GONE", "A5", 2**62), (None, "A6", 1), ("C1", "A7", None), ("C3", "A8", 4), (None, "A8", 4),
]


def test_the_last_stored_row_counts(spark):
    assert master(spark, CUSTOMERS, ACCOUNTS) == {"C1": ("New", None, 2, 7), "C2": ("b", "b", 3, 7), "C3": ("c", "c", 0, 0)}


def test_loading_rows_again_changes_nothing(spark):
    twice = [row for row in ACCOUNTS for _ in range(2 if row[1] else 1)]
    assert master(spark, [r for r in CUSTOMERS for _ in range(2)], twice) == master(spark, CUSTOMERS, ACCOUNTS)


def test_a_total_beyond_64_bits_is_an_error(spark):
    with pytest.raises(PySparkException, match="64-bit"):
        master(spark, [("C1", "a", "b")], [("C1", "A1", 2**62), ("C1", "A2", 2**62)])
