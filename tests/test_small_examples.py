"""Small worked examples of each building block, on rows written here."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.operators import nesting
from ledgernest.operators.nesting import ACCOUNT_FIELDS, ACCOUNT_ORDER, collect_children, nest_join
from ledgernest.operators.selection import filter_contains, project_keys
from ledgernest.operators.stats import account_stats, fill_numeric_nulls, left_join_stats
from ledgernest.plans.document import customer_document

ACCOUNT_DDL = "customerId string, accountId string, balance bigint"


def test_statistics_of_two_holders(spark):
    accounts = spark.createDataFrame(
        [("K7", "B4", -40), ("K5", "B1", 12), ("K5", "B2", 3), ("K7", "B3", 90), ("K5", "B9", 0)], ACCOUNT_DDL
    )
    got = {r.customerId: (r.numberAccounts, r.totalBalance, r.averageBalance) for r in account_stats(accounts).collect()}
    assert got == {"K5": (3, 15, 5.0), "K7": (2, 50, 25.0)}


def test_keys_with_one_zero_and_two_children(spark):
    parents = spark.createDataFrame([("K1",), ("K2",), ("K3",)], "customerId string")
    children = spark.createDataFrame(
        [("K1", "A2", 5), ("K3", "A9", 1), ("K1", "A1", 7)], ACCOUNT_DDL
    )
    nested = nest_join(parents, children, "customerId", "accounts", ACCOUNT_FIELDS, ACCOUNT_ORDER, schemas.ACCOUNT)
    got = {r.customerId: [a.accountId for a in r.accounts] for r in nested.collect()}
    assert got == {"K1": ["A1", "A2"], "K2": [], "K3": ["A9"]}
    arrays = collect_children(children, "customerId", "accounts", ACCOUNT_FIELDS, ACCOUNT_ORDER)
    assert arrays.count() == 2


def test_keys_keep_rows_and_order(spark):
    customers = spark.createDataFrame([("K2", "a", "b"), ("K1", "c", "d"), ("K2", "a", "b")], "customerId string, forename string, surname string")
    assert [r.customerId for r in project_keys(customers.coalesce(1)).collect()] == ["K2", "K1", "K2"]


def test_contains_filter_is_case_sensitive(spark):
    accounts = spark.createDataFrame(
        [("IND000000000123", "A1", 1), ("IND000000000123 ", "A2", 2), ("ind000000000123", "A3", 3), ("IND12", "A4", 4), (None, "A5", 5)],
        ACCOUNT_DDL,
    )
    assert sorted(r.accountId for r in filter_contains(accounts, "IND00000000012").collect()) == ["A1", "A2"]


def test_fill_only_numbers(spark):
    accounts = spark.createDataFrame([(None, None, None), ("K1", "A1", 3)], ACCOUNT_DDL)
    rows = fill_numeric_nulls(accounts).collect()
    assert {(r.customerId, r.accountId, r.balance) for r in rows} == {(None, None, 0), ("K1", "A1", 3)}


def test_statistics_join_drops_unknown_keys(spark):
    customers = spark.createDataFrame([("K1", "a", "b")], "customerId string, forename string, surname string")
    stats = spark.createDataFrame(
        [("K1", 1, 5, 5.0), ("K9", 2, 9, 4.5)], "customerId string, numberAccounts int, totalBalance int, averageBalance double"
    )
    joined = left_join_stats(customers, stats)
    assert [(r.customerId, r.numberAccounts, r.totalBalance) for r in joined.collect()] == [("K1", 1, 5)]
    assert joined.schema["totalBalance"].dataType.simpleString() == "bigint"


def test_document_widens_a_summary_stored_with_narrow_types(spark):
    # A summary whose statistics and nested balances were stored as int.
    summary = spark.createDataFrame(
        [("K1", "a", "b", [("K1", "A1", 5)], 1, 5, 5.0)],
        "customerId string, forename string, surname string, "
        "accounts array<struct<customerId:string,accountId:string,balance:int>>, "
        "numberAccounts int, totalBalance int, averageBalance double",
    )
    addresses = spark.createDataFrame([("D1", "K1", "1, a, b, c")], "addressId string, customerId string, address string")
    doc = customer_document(summary, addresses, strict=True)
    assert doc.schema.simpleString() == schemas.CUSTOMER_DOCUMENT.simpleString()
    row = doc.first()
    assert row.accounts[0].balance == 5 and row.address[0].streetNumber == 1


def test_large_tables_are_nested_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(nesting, "ROWS_PER_TASK", 5)
    rows = spark.range(400).selectExpr("concat('C', id % 200) AS customerId", "concat('A', id) AS accountId", "id AS balance")
    arrays = collect_children(rows, "customerId", "accounts", ACCOUNT_FIELDS, ACCOUNT_ORDER)
    found = arrays.select(F.spark_partition_id().alias("task"), F.size("accounts").alias("n")).collect()
    assert [r.n for r in found] == [2] * 200
    assert len({r.task for r in found}) > 40
