"""Publishing: validation before writes, overwrites, reruns and read-back."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgernest import schemas
from ledgernest.plans.publish import PublishFolders, publish_documents
from ledgernest.sources.parquet_io import overwrite_parquet, read_parquet

CUSTOMERS = [("C1", "Ann", "Lee"), ("C2", "Bo", "Ng"), (None, "Cy", "Xu")]
ACCOUNTS = [("C1", "A1", 10), ("C1", "A2", None), ("C9", "A3", 4)]
GOOD = [("D1", "C1", "1, a, b, c"), ("D2", "C1", "2, a, b, c"), ("D3", "C1", "3, a, b, c"), ("D4", "C8", "4, a, b, c")]
BAD = GOOD + [("D5", "C2", "12A, a, b, c")]


def frames(spark, addresses):
    return (
        spark.createDataFrame(CUSTOMERS, "customerId string, forename string, surname string"),
        spark.createDataFrame(ACCOUNTS, "customerId string, accountId string, balance bigint"),
        spark.createDataFrame(addresses, "addressId string, customerId string, address string"),
    )


def folders(root):
    return PublishFolders(f"{root}/summary", f"{root}/document", f"{root}/invalid")


def test_strict_publish_writes_both(spark, scratch):
    doc = publish_documents(*frames(spark, GOOD), PublishFolders(f"{scratch}/s", f"{scratch}/d"), strict=True)
    rows = {r.customerId: r for r in doc.collect()}
    assert [a.addressId for a in rows["C1"].address] == ["D1", "D2", "D3"]
    assert len(rows["C1"].accounts) == 2 and rows["C2"].address == [] and rows[None].accounts == []
    assert doc.schema.simpleString() == schemas.CUSTOMER_DOCUMENT.simpleString()
    stored = read_parquet(spark, f"{scratch}/s", schemas.ACCOUNT_SUMMARY)
    assert stored.schema.simpleString() == schemas.ACCOUNT_SUMMARY.simpleString()
    assert {r.customerId: r.accounts for r in stored.collect()}["C2"] == []


def test_lenient_publish_and_rerun(spark, scratch):
    first = publish_documents(*frames(spark, BAD), folders(scratch), strict=False).collect()
    c2 = {r.customerId: r for r in first}["C2"]
    assert [(a.addressId, a.streetNumber, a.street) for a in c2.address] == [("D5", None, None)]
    assert [r.addressId for r in spark.read.parquet(f"{scratch}/invalid").collect()] == ["D5"]
    again = publish_documents(*frames(spark, BAD), folders(scratch), strict=False)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    smaller = publish_documents(*frames(spark, GOOD[:1]), folders(scratch), strict=False)
    rows = {r.customerId: r for r in smaller.collect()}
    assert [a.addressId for a in rows["C1"].address] == ["D1"]
    assert spark.read.parquet(f"{scratch}/invalid").count() == 0


def test_overwrite_leaves_only_second_rows(spark, scratch):
    df = spark.createDataFrame(ACCOUNTS, "customerId string, accountId string, balance bigint")
    overwrite_parquet(df, f"{scratch}/t")
    overwrite_parquet(df.where("balance > 5"), f"{scratch}/t")
    overwrite_parquet(df.where("balance > 5"), f"{scratch}/t")
    assert [r.accountId for r in spark.read.parquet(f"{scratch}/t").collect()] == ["A1"]


def test_rerun_after_a_stop_between_writes(spark, scratch, monkeypatch):
    from ledgernest.plans import publish

    publish_documents(*frames(spark, BAD), folders(scratch), strict=False)
    real_write = publish.overwrite_parquet
    calls = []

    def stop_after_summary(df, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped between writes")  # made-up failure for the test
        real_write(df, path)

    monkeypatch.setattr(publish, "overwrite_parquet", stop_after_summary)
    with pytest.raises(RuntimeError):
        publish_documents(*frames(spark, GOOD[:1]), folders(scratch), strict=False)
    monkeypatch.setattr(publish, "overwrite_parquet", real_write)
    rerun = publish_documents(*frames(spark, GOOD[:1]), folders(scratch), strict=False)
    assert [a.addressId for r in rerun.collect() for a in r.address] == ["D1"]
    summary = spark.read.parquet(f"{scratch}/summary")
    assert sorted(r.customerId or "" for r in summary.collect()) == ["", "C1", "C2"]
    assert spark.read.parquet(f"{scratch}/invalid").count() == 0


def test_stored_tables_are_packed_tightly(spark, scratch):
    publish_documents(*frames(spark, BAD), folders(scratch), strict=False)
    names = [path.name for path in Path(scratch).glob("*/*.parquet")]
    assert names and all(name.endswith(".zstd.parquet") for name in names)
