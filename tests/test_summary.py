"""Account summary, statistics and binding on hand-written rows."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.operators.quality import summary_violations
from ledgernest.operators.stats import account_stats, left_join_stats
from ledgernest.plans.summary import account_arrays, account_summary

CUSTOMER_DDL = "customerId string, forename string, surname string"
ACCOUNT_DDL = "customerId string, accountId string, balance bigint"


@pytest.fixture(scope="module")
def customers(spark):
    rows = [
        ("C1", "Ann", "Lee"),
        ("C1", "Ann", "Lee"),  # repeated customer row
        ("C10", "Bo", "Ng"),
        ("C2", "Cy", None),
        (None, "Di", "Null"),
        ("c1 ", "Ed", "Case"),
        ("C3", "Fa", "Nulls"),
    ]
    return spark.createDataFrame(rows, CUSTOMER_DDL)


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [
        ("C1", "A2", 31),
        ("C1", "A1", -8),
        ("C1", "A1", -8),  # replayed row
        ("C10", "A3", 2500),
        ("C9", "A4", 5),  # orphan
        (None, "A5", 7),
        ("C3", "A6", None),
        ("C3", None, 10),
        ("C2", "A7", None),
    ]
    return spark.createDataFrame(rows, ACCOUNT_DDL)


def by_key(rows):
    out = {}
    for r in rows:
        out.setdefault(r.customerId, []).append(r)
    return out


def test_summary_rows(customers, accounts):
    rows = by_key(account_summary(customers, accounts).collect())
    assert len(rows["C1"]) == 2 and rows["C1"][0] == rows["C1"][1]
    c1 = rows["C1"][0]
    assert [(a.accountId, a.balance) for a in c1.accounts] == [("A1", -8), ("A1", -8), ("A2", 31)]
    assert (c1.numberAccounts, c1.totalBalance, c1.averageBalance) == (3, 15, 5.0)
    c3 = rows["C3"][0]
    assert [(a.accountId, a.balance) for a in c3.accounts] == [(None, 10), ("A6", None)]
    assert (c3.numberAccounts, c3.totalBalance, c3.averageBalance) == (2, 10, 10.0)
    c2 = rows["C2"][0]
    assert (c2.numberAccounts, c2.totalBalance, c2.averageBalance) == (1, 0, 0.0)
    for key in [None, "c1 "]:
        row = rows[key][0]
        assert row.accounts == [] and (row.numberAccounts, row.totalBalance, row.averageBalance) == (0, 0, 0.0)
    assert sum(len(v) for v in rows.values()) == customers.count()


def test_summary_types_and_laws(customers, accounts):
    summary = account_summary(customers, accounts)
    assert summary.schema.simpleString() == schemas.ACCOUNT_SUMMARY.simpleString()
    assert summary_violations(summary).count() == 0


def test_violations_are_found(spark, customers, accounts):
    broken = account_summary(customers, accounts).withColumn(
        "numberAccounts", F.when(F.col("customerId") == "C10", 5).otherwise(F.col("numberAccounts"))
    ).withColumn("accounts", F.when(F.col("customerId") == "C2", F.lit(None)).otherwise(F.col("accounts")))
    laws = {(r.customerId, r.law) for r in summary_violations(broken).collect()}
    assert laws == {("C10", "count"), ("C2", "empty")}


def test_independent_of_partitioning(customers, accounts):
    a = sorted(map(str, account_summary(customers, accounts).collect()))
    b = sorted(map(str, account_summary(customers.repartition(3), accounts.repartition(5, "balance")).collect()))
    assert a == b


def test_account_stats_keeps_orphans_and_null_key(customers, accounts):
    rows = {r.customerId: r for r in account_stats(accounts).collect()}
    assert rows[None].numberAccounts == 0 and rows[None].totalBalance == 7
    assert rows["C9"].numberAccounts == 1
    assert rows["C2"].totalBalance is None and rows["C2"].averageBalance is None


def test_left_join_stats_equals_summary_without_arrays(customers, accounts):
    a = sorted(map(str, left_join_stats(customers, account_stats(accounts)).collect()))
    b = sorted(map(str, account_summary(customers, accounts).drop("accounts").collect()))
    assert a == b


def test_collect_children_sizes_add_up(accounts):
    arrays = account_arrays(accounts)
    assert arrays.select(F.sum(F.size("accounts"))).first()[0] == accounts.count()


def test_overflow_is_an_error(spark, customers):
    big = spark.createDataFrame([("C1", "A1", 2**63 - 1), ("C1", "A2", 1)], ACCOUNT_DDL)
    with pytest.raises(Exception, match="64-bit"):
        account_summary(customers, big).collect()


@pytest.mark.parametrize("order", list(permutations([2**63 - 1, 1, -10])))
def test_a_sum_that_fits_is_exact_in_any_order(spark, order):
    rows = spark.createDataFrame([("C1", f"A{i}", x) for i, x in enumerate(order)], ACCOUNT_DDL).coalesce(1)
    assert account_stats(rows).first().totalBalance == 2**63 - 10


def test_each_law_is_reported(spark):
    # Summary rows made up to break one law each.
    good, late = ("C1", "A1", 5), ("C1", "A0", 2)
    rows = [("C1", [good], 1, 6), ("C1", [("C2", "A1", 5)], 1, 5), ("C1", [good, late], 2, 7)]
    table = spark.createDataFrame(
        rows, "customerId string, accounts array<struct<customerId:string,accountId:string,balance:bigint>>, numberAccounts long, totalBalance long"
    )
    assert sorted(r.law for r in summary_violations(table).collect()) == ["key", "order", "total"]


def test_int_balance_is_widened(spark, customers):
    narrow = spark.createDataFrame([("C1", "A1", 5)], "customerId string, accountId string, balance int")
    row = [r for r in account_summary(customers, narrow).collect() if r.customerId == "C1"][0]
    assert row.totalBalance == 5
    assert account_summary(customers, narrow).schema["totalBalance"].dataType.simpleString() == "bigint"


def test_lossy_or_missing_columns_are_rejected(spark, customers):
    fractional = spark.createDataFrame([("C1", "A1", 1.5)], "customerId string, accountId string, balance double")
    with pytest.raises(schemas.SchemaMismatch):
        account_summary(customers, fractional)
    missing = spark.createDataFrame([("C1", "A1")], "customerId string, accountId string")
    with pytest.raises(schemas.SchemaMismatch, match="balance"):
        account_summary(customers, missing)


def test_plan_scans_accounts_once_without_python(customers, accounts, spark, tmp_path):
    accounts.write.parquet(str(tmp_path / "a"))
    plan = account_summary(customers, spark.read.parquet(str(tmp_path / "a")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "NestedLoop" not in plan


def test_overflow_is_an_error_without_ansi_mode(spark, customers):
    big = spark.createDataFrame([("C1", "A1", 2**63 - 1), ("C1", "A2", 1)], ACCOUNT_DDL)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="64-bit"):
            account_summary(customers, big).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
