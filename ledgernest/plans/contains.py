"""Pipelines with substring key matching, for data keyed by embedded identifiers.

In this mode a customer's arrays take every child row whose key *contains* the
customer key, so ``IND57`` also receives the rows of ``IND570``, and a key with
stray blanks contains its clean form. Statistics still match keys exactly, so
an array may hold more elements than ``numberAccounts`` counts. The matching
itself is the equi-join of :mod:`ledgernest.operators.containment`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.operators.address_parsing import PARSE_ADDRESSES_SQL
from ledgernest.operators.containment import PARENT_KEY, leaked_rows, nest_contains
from ledgernest.operators.nesting import ACCOUNT_FIELDS, ADDRESS_FIELDS, attach_children
from ledgernest.operators.quality import distinct_keys
from ledgernest.operators.stats import STAT_COLUMNS, fill_numeric_nulls, finish_stats, stat_aggregates
from ledgernest.plans.document import DOCUMENT_BASE, parsed_address_rows

# Element order of a contains-matched account array.
CONTAINS_ACCOUNT_ORDER = ["accountId", "customerId", "balance"]


def contained_account_arrays(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per distinct non-NULL customer key: the accounts whose key contains it."""
    customers = schemas.conform(customers, schemas.CUSTOMER)
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    nested = nest_contains(customers, accounts, "accounts", ACCOUNT_FIELDS, CONTAINS_ACCOUNT_ORDER)
    return attach_children(distinct_keys(customers), nested, "customerId", "accounts", schemas.ACCOUNT)


def account_summary_contains(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account summary whose arrays use substring matching; statistics stay exact."""
    customers = schemas.conform(customers, schemas.CUSTOMER)
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    own = F.col(PARENT_KEY) == F.col("customerId")
    exact = stat_aggregates(F.when(own, F.col("customerId")), F.when(own, F.col("balance")))
    nested = nest_contains(customers, accounts, "accounts", ACCOUNT_FIELDS, CONTAINS_ACCOUNT_ORDER, extra=exact)
    per_key = finish_stats(nested, ["customerId", "accounts"])
    joined = attach_children(customers, per_key, "customerId", "accounts", schemas.ACCOUNT, carry=STAT_COLUMNS)
    return fill_numeric_nulls(joined, STAT_COLUMNS)


def customer_document_contains(summary: DataFrame, addresses: DataFrame) -> DataFrame:
    """Lenient document whose address arrays use substring matching too.

    ``summary`` is a stored substring-mode summary; its accounts are kept.
    Malformed addresses are nested with NULL parts.
    """
    summary = schemas.conform(summary, schemas.ACCOUNT_SUMMARY)
    parsed = parsed_address_rows(addresses)
    nested = nest_contains(summary, parsed, "address", ADDRESS_FIELDS, ADDRESS_FIELDS)
    return attach_children(summary.select(*DOCUMENT_BASE), nested, "customerId", "address", schemas.ADDRESS)


def contains_leakage(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account rows substring matching gives to a customer key that is not theirs."""
    accounts = schemas.conform(accounts, schemas.ACCOUNT)
    rows = leaked_rows(schemas.conform(customers, schemas.CUSTOMER), accounts)
    return rows.select(F.col(PARENT_KEY).alias("parent_id"), "customerId", "accountId", "balance")


_ACCOUNT_LIST_SQL = (
    "list(struct_pack(customerId := a.customerId, accountId := a.accountId, balance := a.balance) "
    "ORDER BY a.accountId ASC NULLS FIRST, a.customerId ASC NULLS FIRST, a.balance ASC NULLS FIRST)"
)
_CONTAINED_ACCOUNTS_SQL = f"""
SELECT p.customerId AS pk, {_ACCOUNT_LIST_SQL} AS accounts
FROM (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL) p
JOIN account_data a ON contains(a.customerId, p.customerId)
GROUP BY p.customerId
"""

# Reference result in DuckDB SQL: per distinct customer key, accounts containing it.
NEST_JOIN_CONTAINS_SQL = f"""
SELECT p.customerId, coalesce(m.accounts, []) AS accounts
FROM (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL) p
LEFT JOIN ({_CONTAINED_ACCOUNTS_SQL}) m ON p.customerId = m.pk
"""

# Reference result in DuckDB SQL: the substring-mode account summary.
ACCOUNT_SUMMARY_CONTAINS_SQL = f"""
WITH stats AS (
    SELECT customerId, count(*) AS n, CAST(sum(balance) AS BIGINT) AS total, avg(balance) AS mean
    FROM account_data WHERE customerId IS NOT NULL GROUP BY customerId
)
SELECT c.customerId, c.forename, c.surname, coalesce(m.accounts, []) AS accounts,
       coalesce(s.n, 0) AS numberAccounts, coalesce(s.total, 0) AS totalBalance,
       coalesce(s.mean, 0.0) AS averageBalance
FROM customer_data c
LEFT JOIN ({_CONTAINED_ACCOUNTS_SQL}) m ON c.customerId = m.pk
LEFT JOIN stats s ON c.customerId = s.customerId
"""

# Reference result in DuckDB SQL: account rows leaked to other customer keys.
CONTAINS_LEAKAGE_SQL = """
SELECT p.customerId AS parent_id, a.customerId, a.accountId, a.balance
FROM (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL) p
JOIN account_data a ON contains(a.customerId, p.customerId) AND a.customerId <> p.customerId
"""


def _customer_document_contains_sql() -> str:
    return f"""
WITH summary AS ({ACCOUNT_SUMMARY_CONTAINS_SQL}),
m AS (
    SELECT p.customerId AS pk,
           list(struct_pack(addressId := a.addressId, customerId := a.customerId,
                            streetNumber := a.streetNumber, street := a.street,
                            city := a.city, country := a.country)
                ORDER BY a.addressId ASC NULLS FIRST, a.customerId ASC NULLS FIRST,
                         a.streetNumber ASC NULLS FIRST, a.street ASC NULLS FIRST,
                         a.city ASC NULLS FIRST, a.country ASC NULLS FIRST) AS address
    FROM (SELECT DISTINCT customerId FROM summary WHERE customerId IS NOT NULL) p
    JOIN ({PARSE_ADDRESSES_SQL}) a ON contains(a.customerId, p.customerId)
    GROUP BY p.customerId
)
SELECT s.customerId, s.forename, s.surname, s.accounts, coalesce(m.address, []) AS address
FROM summary s LEFT JOIN m ON s.customerId = m.pk
"""


# Reference result in DuckDB SQL: the substring-mode lenient document.
CUSTOMER_DOCUMENT_CONTAINS_SQL = _customer_document_contains_sql()
