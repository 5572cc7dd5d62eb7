"""One current record per real customer, from rows that repeat, correct and misspell each other.

The current row of a key is the one stored last. It is found by an aggregate
over stored positions, which Spark computes partly before the shuffle, so that a
key with very many rows is never put in order or gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.functions.aggregates import within_64_bits
from ledgernest.functions.keys import normal_key
from ledgernest.sources.tables import POSITION_COLS


def last_stored(values: Sequence[str]) -> Column:
    """Aggregate: ``values`` of the group's last row in stored order, as one struct; NULLs are taken as they are."""
    return F.max(F.struct(*POSITION_COLS, F.struct(*values).alias("values")))["values"]


def current_accounts(accounts: DataFrame) -> DataFrame:
    """The account rows that count: the last one of each accountId, and every one without."""
    # Rows without an accountId are told apart by their position, each a group of its own.
    unnamed = F.when(F.col("accountId").isNull(), F.struct(*POSITION_COLS))
    last = accounts.groupBy("accountId", unnamed.alias("_unnamed")).agg(last_stored(["customerId", "balance"]).alias("last"))
    return last.select("last.customerId", "accountId", "last.balance")


def customer_master(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per normal form of a customer key, with the latest names, accounts counted once and their total.

    Both tables must carry stored positions (see
    :func:`ledgernest.sources.tables.read_accounts_with_position`). Keys with the
    same normal form are one customer. Accounts of unknown or NULL customers
    appear nowhere; a total beyond 64 bits is an error.
    """
    customers = schemas.conform(customers, schemas.CUSTOMER).where("customerId IS NOT NULL")
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    people = customers.groupBy(normal_key(F.col("customerId")).alias("customerId")).agg(
        last_stored(["forename", "surname"]).alias("last")
    )
    held = (
        current_accounts(accounts)
        .where("customerId IS NOT NULL")
        .groupBy(normal_key(F.col("customerId")).alias("customerId"))
        .agg(F.count("*").alias("numberAccounts"), F.sum(F.col("balance").cast("decimal(19,0)")).alias("total"))
    )
    known = people.join(held, "customerId", "left")
    return known.select(
        "customerId",
        "last.forename",
        "last.surname",
        F.coalesce("numberAccounts", F.lit(0)).alias("numberAccounts"),
        F.coalesce(within_64_bits(F.col("total"), "totalBalance"), F.lit(0)).alias("totalBalance"),
    )


_NORMAL_KEY_SQL = r"translate(trim({0}, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

# Reference result in DuckDB SQL, for tables of one file each, whose rows DuckDB numbers.
CUSTOMER_MASTER_SQL = f"""
WITH people AS (
    SELECT *, {_NORMAL_KEY_SQL.format("customerId")} AS k, row_number() OVER () AS place FROM customer_data
),
latest AS (SELECT * FROM people WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY place DESC) = 1),
numbered AS (
    SELECT *, {_NORMAL_KEY_SQL.format("customerId")} AS k, row_number() OVER () AS place FROM account_data
),
counting AS (
    SELECT * FROM numbered
    QUALIFY accountId IS NULL OR row_number() OVER (PARTITION BY accountId ORDER BY place DESC) = 1
),
held AS (SELECT k, count(*) AS n, sum(balance) AS total FROM counting GROUP BY k)
SELECT l.k AS customerId, l.forename, l.surname, coalesce(h.n, 0) AS numberAccounts,
       CAST(coalesce(h.total, 0) AS BIGINT) AS totalBalance
FROM latest l LEFT JOIN held h ON l.k = h.k
"""
