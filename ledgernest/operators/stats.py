"""Per-customer account statistics, zero-filling and the statistics join.

All measures are algebraic (count, exact sum), so Spark computes them with a
partial aggregate before the shuffle: a key that owns a third of all rows
still sends one partial row per map task. No array is built on this path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.functions.aggregates import checked_sum, mean_of

STAT_COLUMNS = ["numberAccounts", "totalBalance", "averageBalance"]

_N_BALANCES = "_n_balances"


def stat_aggregates(key: Column | str = "customerId", balance: Column | str = "balance") -> list[Column]:
    """Aggregates ``numberAccounts``, ``totalBalance`` and a hidden balance count.

    ``numberAccounts`` counts rows with a non-NULL key (so a NULL-key group
    counts 0); ``totalBalance`` sums non-NULL balances exactly. Finish with
    :func:`finish_stats` to add ``averageBalance``.
    """
    return [
        F.count(key).alias("numberAccounts"),
        checked_sum(balance, "totalBalance").alias("totalBalance"),
        F.count(balance).alias(_N_BALANCES),
    ]


def finish_stats(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select ``keep`` plus the three statistics from :func:`stat_aggregates` output."""
    return df.select(
        *keep,
        "numberAccounts",
        "totalBalance",
        mean_of(F.col("totalBalance"), F.col(_N_BALANCES)).alias("averageBalance"),
    )


def account_stats(accounts: DataFrame) -> DataFrame:
    """One row per distinct holder key of ``accounts``, orphans and NULL included.

    ``totalBalance`` and ``averageBalance`` are NULL for a key whose balances
    are all NULL; ``averageBalance`` divides by the number of non-NULL
    balances, not by ``numberAccounts``.
    """
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    grouped = accounts.groupBy("customerId").agg(*stat_aggregates())
    return finish_stats(grouped, ["customerId"])


def fill_numeric_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL (and NaN) by 0 in numeric columns; other columns untouched."""
    return df.na.fill(0, subset=list(subset) if subset else None)


def left_join_stats(customers: DataFrame, stats: DataFrame) -> DataFrame:
    """Every customer row with its statistics, zero-filled.

    An exact left equi-join: statistics of keys no customer has are dropped,
    customers without statistics get zeros. Customer columns are unchanged.
    """
    customers = schemas.conform(customers, schemas.CUSTOMER)
    stats = schemas.conform(stats, schemas.ACCOUNT_STATS).where(F.col("customerId").isNotNull())
    joined = customers.join(stats, on="customerId", how="left")
    joined = joined.select(*[F.col(c) for c in customers.columns], *STAT_COLUMNS)
    return fill_numeric_nulls(joined, STAT_COLUMNS)


# Reference result in DuckDB SQL: statistics per holder key, NULL key included.
ACCOUNT_STATS_SQL = """
SELECT customerId,
       count(customerId) AS numberAccounts,
       CAST(sum(balance) AS BIGINT) AS totalBalance,
       avg(balance) AS averageBalance
FROM account_data
GROUP BY customerId
"""

# Reference result in DuckDB SQL: customers with zero-filled statistics.
LEFT_JOIN_STATS_SQL = f"""
SELECT c.customerId, c.forename, c.surname,
       coalesce(s.numberAccounts, 0) AS numberAccounts,
       coalesce(s.totalBalance, 0) AS totalBalance,
       coalesce(s.averageBalance, 0.0) AS averageBalance
FROM customer_data c
LEFT JOIN ({ACCOUNT_STATS_SQL}) s ON c.customerId = s.customerId
"""

# Reference result in DuckDB SQL: account rows with NULL balances set to 0.
FILL_NUMERIC_NULLS_SQL = """
SELECT customerId, accountId, coalesce(balance, 0) AS balance FROM account_data
"""
