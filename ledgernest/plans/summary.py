"""The account summary: customers with nested accounts and statistics.

Plan: one grouped aggregation over the accounts computes, per holder key and
in the same pass, the ordered account array, the count and the exact sum of
balances; one exact left join attaches it to every customer row; customers
without accounts get ``[]`` and zeros. Orphan accounts fall out at the join.
The account table is scanned once and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgernest import schemas
from ledgernest.operators.nesting import (
    ACCOUNT_FIELDS,
    ACCOUNT_ORDER,
    attach_children,
    collect_children,
    nest_join,
)
from ledgernest.operators.quality import summary_violations_sql
from ledgernest.operators.stats import (
    STAT_COLUMNS,
    fill_numeric_nulls,
    finish_stats,
    stat_aggregates,
)
from ledgernest.sources.tables import POSITION_COLS

# Sort keys of an account array in stored-file order.
FILE_ORDER = POSITION_COLS


def _summary_from_nested(customers: DataFrame, nested: DataFrame) -> DataFrame:
    """Join per-key arrays and raw statistics to customers and zero-fill."""
    per_key = finish_stats(nested, ["customerId", "accounts"])
    joined = attach_children(
        customers, per_key, "customerId", "accounts", schemas.ACCOUNT, carry=STAT_COLUMNS
    )
    return fill_numeric_nulls(joined, STAT_COLUMNS)


def account_summary(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every customer row with its ordered accounts and their statistics.

    Accounts match by exact key equality. ``accounts`` holds the rows as
    ``struct(customerId, accountId, balance)`` ordered by ``accountId`` then
    ``balance``, NULLs first; ``numberAccounts`` counts them; ``totalBalance``
    and ``averageBalance`` cover the non-NULL balances, 0 when there are none.
    """
    customers = schemas.conform(customers, schemas.CUSTOMER)
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    nested = collect_children(
        accounts, "customerId", "accounts", ACCOUNT_FIELDS, ACCOUNT_ORDER, extra=stat_aggregates()
    )
    return _summary_from_nested(customers, nested)


def account_summary_file_order(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """As :func:`account_summary`, with each array in stored-file order.

    ``accounts`` must carry the stored position columns (see
    :func:`ledgernest.sources.tables.read_accounts_with_position`): elements are
    then ordered by file and row index, so late rows written at the end of a
    file come last and repeated rows stay in their own places.
    """
    customers = schemas.conform(customers, schemas.CUSTOMER)
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    nested = collect_children(
        accounts, "customerId", "accounts", ACCOUNT_FIELDS, FILE_ORDER, extra=stat_aggregates()
    )
    return _summary_from_nested(customers, nested)


def attach_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every customer row with the ordered array of its accounts, no statistics."""
    customers = schemas.conform(customers, schemas.CUSTOMER)
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    return nest_join(
        customers, accounts, "customerId", "accounts", ACCOUNT_FIELDS, ACCOUNT_ORDER, schemas.ACCOUNT
    )


def account_arrays(accounts: DataFrame) -> DataFrame:
    """One row per distinct holder key, NULL and orphan keys included.

    ``accounts`` is the ordered array of the key's rows; it is never empty and
    the sizes add up to the number of account rows.
    """
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    return collect_children(
        accounts,
        "customerId",
        "accounts",
        ACCOUNT_FIELDS,
        ACCOUNT_ORDER,
        keep_null_key=True,
    )


# Reference result in DuckDB SQL over tables named customer_data and account_data.
ACCOUNT_SUMMARY_SQL = """
WITH per_key AS (
    SELECT customerId,
           list(struct_pack(customerId := customerId, accountId := accountId, balance := balance)
                ORDER BY accountId ASC NULLS FIRST, balance ASC NULLS FIRST) AS accounts,
           count(*) AS numberAccounts,
           CAST(sum(balance) AS BIGINT) AS totalBalance,
           avg(balance) AS averageBalance
    FROM account_data
    WHERE customerId IS NOT NULL
    GROUP BY customerId
)
SELECT c.customerId, c.forename, c.surname,
       coalesce(p.accounts, []) AS accounts,
       coalesce(p.numberAccounts, 0) AS numberAccounts,
       coalesce(p.totalBalance, 0) AS totalBalance,
       coalesce(p.averageBalance, 0.0) AS averageBalance
FROM customer_data c
LEFT JOIN per_key p ON c.customerId = p.customerId
"""

# Reference result in DuckDB SQL: customers with nested accounts only.
ATTACH_ACCOUNTS_SQL = """
WITH per_key AS (
    SELECT customerId,
           list(struct_pack(customerId := customerId, accountId := accountId, balance := balance)
                ORDER BY accountId ASC NULLS FIRST, balance ASC NULLS FIRST) AS accounts
    FROM account_data
    WHERE customerId IS NOT NULL
    GROUP BY customerId
)
SELECT c.customerId, c.forename, c.surname, coalesce(p.accounts, []) AS accounts
FROM customer_data c
LEFT JOIN per_key p ON c.customerId = p.customerId
"""

# Reference result in DuckDB SQL: one ordered array per holder key, NULL key included.
COLLECT_CHILDREN_SQL = """
SELECT customerId,
       list(struct_pack(customerId := customerId, accountId := accountId, balance := balance)
            ORDER BY accountId ASC NULLS FIRST, balance ASC NULLS FIRST) AS accounts
FROM account_data
GROUP BY customerId
"""

# Reference result in DuckDB SQL: the broken laws of the account summary (none when it is right).
SUMMARY_INVARIANTS_SQL = summary_violations_sql(ACCOUNT_SUMMARY_SQL)
