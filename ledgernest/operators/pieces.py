"""Accounts nested in pieces of bounded size, for holders whose accounts don't fit in one row.

Nearly all holders have few accounts and are nested in one aggregation, as in
the summary. The accounts of the others are numbered with
:func:`ledgernest.operators.positions.with_positions`, which spreads one holder
over many tasks, and cut by their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.functions.arrays import sorted_struct_list
from ledgernest.operators.joins import broadcast_if_small
from ledgernest.operators.nesting import ACCOUNT_FIELDS, ACCOUNT_ORDER, nest_join
from ledgernest.operators.positions import with_positions
from ledgernest.operators.quality import distinct_keys
from ledgernest.sources.workspace import run_folder

ACCOUNTS_PER_PIECE = 1000


def account_pieces(
    spark: SparkSession, customers: DataFrame, accounts: DataFrame, size: int = ACCOUNTS_PER_PIECE
) -> DataFrame:
    """One row per customer and piece: ``customerId``, ``piece`` (from 1) and ``accounts``, ``size`` of them.

    Only a customer's last piece may be shorter. The pieces, joined in order,
    are the account array of the summary. A customer without accounts has one
    empty piece; accounts of unknown or NULL customers appear nowhere.
    """
    accounts = schemas.conform(accounts, schemas.ACCOUNT).select(*ACCOUNT_FIELDS)
    keys = distinct_keys(customers)
    # At most one holder for every ``size`` rows; stored, as it decides about several reads of the accounts.
    folder = run_folder(spark, "account_pieces")
    counted = accounts.where("customerId IS NOT NULL").groupBy("customerId").agg(F.count("*").alias("n"))
    counted.where(F.col("n") > size).select("customerId").write.parquet(folder)
    large = broadcast_if_small(spark.read.parquet(folder))

    few = accounts.join(large, "customerId", "left_anti")
    whole = nest_join(
        keys.join(large, "customerId", "left_anti"), few, "customerId", "accounts", ACCOUNT_FIELDS, ACCOUNT_ORDER, schemas.ACCOUNT
    )
    many = accounts.join(broadcast_if_small(large.join(keys, "customerId", "left_semi")), "customerId", "left_semi")
    numbered = with_positions(spark, many.select(*ACCOUNT_FIELDS), ["customerId"], ACCOUNT_ORDER)
    piece = (F.floor(F.col("position") / size) + 1).alias("piece")
    cut = numbered.groupBy("customerId", piece).agg(
        sorted_struct_list(ACCOUNT_FIELDS, ACCOUNT_ORDER, constant=["customerId"]).alias("accounts")
    )
    return whole.select("customerId", F.lit(1).cast("bigint").alias("piece"), "accounts").unionByName(cut)


# Reference result in DuckDB SQL: accounts numbered in one window per customer, then cut.
ACCOUNT_PIECES_SQL = f"""
WITH customers AS (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY customerId
                                  ORDER BY accountId ASC NULLS FIRST, balance ASC NULLS FIRST) - 1)
              // {ACCOUNTS_PER_PIECE} + 1 AS piece
    FROM account_data
),
pieces AS (
    SELECT customerId, piece,
           list(struct_pack(customerId := customerId, accountId := accountId, balance := balance)
                ORDER BY accountId ASC NULLS FIRST, balance ASC NULLS FIRST) AS accounts
    FROM numbered
    GROUP BY customerId, piece
)
SELECT c.customerId, coalesce(p.piece, 1) AS piece, coalesce(p.accounts, []) AS accounts
FROM customers c LEFT JOIN pieces p ON c.customerId = p.customerId
"""
