"""Binding tables to entity schemas by column name."""

from __future__ import annotations

import pytest

from ledgernest import schemas


def test_extra_columns_stay_in_place_and_ints_widen(spark):
    df = spark.createDataFrame([(1, "K1", "A1", 5)], "extra int, customerId string, accountId string, balance int")
    bound = schemas.conform(df, schemas.ACCOUNT)
    assert bound.columns == ["extra", "customerId", "accountId", "balance"]
    assert bound.schema["balance"].dataType.simpleString() == "bigint"


def test_nested_elements_are_rebuilt_by_name(spark):
    df = spark.createDataFrame(
        [("K1", "a", "b", [(5, "A1", "K1")], 1, 5, 5.0)],
        "customerId string, forename string, surname string, "
        "accounts array<struct<balance:int,accountId:string,customerId:string>>, "
        "numberAccounts int, totalBalance bigint, averageBalance double",
    )
    bound = schemas.conform(df, schemas.ACCOUNT_SUMMARY)
    assert bound.schema.simpleString() == schemas.ACCOUNT_SUMMARY.simpleString()
    assert bound.first().accounts[0].asDict() == {"customerId": "K1", "accountId": "A1", "balance": 5}


@pytest.mark.parametrize(
    "ddl, message",
    [
        ("customerId string, accountId string", "missing column 'balance'"),
        ("customerId string, accountId string, balance double", "cannot widen"),
        ("customerId string, accountId string, balance string", "cannot widen"),
        # A key stored as a number has already lost its leading zeros, so it is not turned into text.
        ("customerId int, accountId string, balance bigint", "cannot widen"),
    ],
)
def test_missing_or_lossy_columns_are_rejected(spark, ddl, message):
    df = spark.createDataFrame([], ddl)
    with pytest.raises(schemas.SchemaMismatch, match=message):
        schemas.conform(df, schemas.ACCOUNT)
