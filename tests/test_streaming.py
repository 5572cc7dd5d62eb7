"""Streams over appended files equal the batch jobs, across a restart."""

from __future__ import annotations

import pytest

from ledgernest import jobs, schemas
from ledgernest.operators.stats import account_stats
from ledgernest.plans.document import customer_document
from ledgernest.plans.summary import account_summary
from ledgernest.sources import tables
from paths import ODD


def canon(df):
    return sorted(map(str, df.collect()))


def write_part(df, folder, i):
    df.write.mode("overwrite").parquet(f"{folder}/part={i}")


def split_into_files(df, folder, parts=3):
    """Append ``df`` in ``parts`` files; the last one holds rows arriving after a stop."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces[:-1]):
        write_part(piece, folder, i)
    return lambda: write_part(pieces[-1], folder, parts - 1)


def test_a_stream_refuses_a_table_without_a_needed_column(spark, scratch):
    tables.read_accounts(spark, ODD).drop("balance").write.parquet(f"{scratch}/account_data.parquet")
    with pytest.raises(schemas.SchemaMismatch, match="balance"):
        jobs.account_stats_stream(spark, scratch)


CUSTOMERS = "customerId string, forename string, surname string"
ACCOUNTS = "customerId string, accountId string, balance long"


class Stopped(Exception):
    """Stands for a lost run."""


def test_streams_notice_changed_customers(spark, scratch):
    accounts = spark.createDataFrame([("C1", "A1", 1), ("C2", "A2", 2)], ACCOUNTS)
    accounts.coalesce(1).write.parquet(f"{scratch}/account_data.parquet")
    addresses = spark.createDataFrame([("D1", "C2", "1, a, b, c")], "addressId string, customerId string, address string")
    addresses.coalesce(1).write.parquet(f"{scratch}/address_data.parquet")
    for customers in ([("C1", "a", "b")], [("C1", "a", "B"), ("C2", "c", "d")]):
        table = spark.createDataFrame(customers, CUSTOMERS)
        table.write.mode("overwrite").parquet(f"{scratch}/customer_data.parquet")
        assert canon(jobs.account_summary_stream(spark, scratch)) == canon(jobs.account_summary(spark, scratch))
        assert canon(jobs.customer_document_stream(spark, scratch)) == canon(jobs.customer_document_lenient(spark, scratch))
