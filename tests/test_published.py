"""Repairing, replaying, comparing and auditing published documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgernest import jobs
from ledgernest.operators.reconciliation import reconcile_documents
from ledgernest.plans.publish import PublishFolders, publish_documents
from ledgernest.plans.replay import replay_quarantined_addresses
from oracle import canon_rows
from paths import ODD

# Made-up rows: repeated and orphaned addresses, some of which can be repaired.
CUSTOMERS = [("C1", "Ada", "L"), ("C1", "Ada", "L"), ("C2", None, ""), ("C3", "x", "y"), (None, "n", "n")]
ACCOUNTS = [("C1", "A1", 5), ("C1", "A1", 5), ("C1", None, None), ("C3", "A2", -(2**62)), ("gone", "A3", 7), (None, "A4", 1)]
ADDRESSES = [
    ("D1", "C1", "7,Elm Row, Orlin,varnesia "),
    ("D1", "C1", "7A, Elm Row, Orlin, Varnesia"),
    ("D1", "C1", "1, Elm Row, Orlin, Varnesia"),
    ("D2", "C1", None),
    ("D3", "C2", " 9, Oak, Orlin, KALIMAR"),
    ("D3", "C2", " 9, Oak, Orlin, KALIMAR"),
    ("D4", "gone", "3,Ash,Orlin,Varnesia"),
    ("D5", None, "4,Ash,Orlin,Atlantis"),
    ("D6", "C3", "2, Elm Row, Orlin, Kalimar"),
    ("D7", "C3", "2, Elm Row, Orlin, kalimar"),
]
REPAIRED = {
    "7,Elm Row, Orlin,varnesia ": "7, Elm Row, Orlin, Varnesia",
    " 9, Oak, Orlin, KALIMAR": "9, Oak, Orlin, Kalimar",
    "3,Ash,Orlin,Varnesia": "3, Ash, Orlin, Varnesia",
    "4,Ash,Orlin,Atlantis": "4, Ash, Orlin, Atlantis",
}


@pytest.fixture
def tables(spark):
    return (
        spark.createDataFrame(CUSTOMERS, "customerId string, forename string, surname string"),
        spark.createDataFrame(ACCOUNTS, "customerId string, accountId string, balance long"),
        spark.createDataFrame(ADDRESSES, "addressId string, customerId string, address string"),
    )


def folders_in(root) -> PublishFolders:
    return PublishFolders(f"{root}/summary", f"{root}/document", f"{root}/invalid")


def stored(spark, folders):
    return [canon_rows(spark.read.parquet(path).collect()) for path in (folders.document, folders.invalid_addresses)]


class Stopped(Exception):
    """Stands for a lost run."""


def test_reconciliation_notices_a_single_element(spark, tables, scratch):
    publish_documents(*tables, folders_in(scratch), strict=False)
    documents = spark.read.parquet(f"{scratch}/document")

    def verdicts(stored_documents):
        return {r["source"]: r["reconciled"] for r in reconcile_documents(stored_documents, *tables).collect()}

    assert verdicts(documents) == {"account_data": True, "address_data": True}
    rows = {r["source"]: r for r in reconcile_documents(documents, *tables).collect()}
    assert [rows["account_data"][c] for c in ("rows_in", "rows_orphaned", "rows_published")] == [6, 2, 4]
    assert rows["account_data"]["balance_published"] == 10 - 2**62 and rows["address_data"]["balance_in"] is None
    is_c3 = F.col("customerId") == "C3"
    lost = documents.withColumn("address", F.when(is_c3, F.slice("address", 2, 9)).otherwise(F.col("address")))
    assert verdicts(lost) == {"account_data": True, "address_data": False}
    added = documents.withColumn("accounts", F.when(is_c3, F.concat("accounts", "accounts")).otherwise(F.col("accounts")))
    assert verdicts(added) == {"account_data": False, "address_data": True}
    # One of two equal documents loses an element.
    one = F.monotonically_increasing_id() == documents.withColumn("i", F.monotonically_increasing_id()).where("customerId = 'C1'").first()["i"]
    assert not verdicts(documents.withColumn("accounts", F.when(one, F.slice("accounts", 2, 9)).otherwise(F.col("accounts"))))["account_data"]


def test_jobs_work_on_the_published_folders(spark):
    jobs.publish_documents_lenient(spark, ODD)
    assert all(r["reconciled"] for r in jobs.reconcile_published_documents(spark, ODD).collect())
    empty = F.size(F.filter("address", lambda x: x["streetNumber"].isNull()))
    before = jobs.publish_documents_lenient(spark, ODD).agg(F.sum(empty)).first()[0]
    assert jobs.replay_published_addresses(spark, ODD).agg(F.sum(empty)).first()[0] < before
    assert all(r["reconciled"] for r in jobs.reconcile_published_documents(spark, ODD).collect())
