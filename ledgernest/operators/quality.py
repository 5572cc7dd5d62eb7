"""Data checks on the record tables: orphans, missing children, repeats, near misses.

These explain what the nesting jobs leave out or would get wrong: rows that
no customer owns, customers without children, keys held by several rows, and
keys that only fail to match because of case or stray blanks. Every check is
an anti/semi join or a two-level aggregation on keys. But for the search for
repeated keys, a key that holds a third of all rows is reduced on the map side
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgernest.functions.aggregates import checked_sum
from ledgernest.functions.keys import normal_key

# About how many different keys a task holds in memory when hardly any is repeated.
KEYS_PER_TASK = 250_000


def distinct_keys(df: DataFrame, key: str = "customerId") -> DataFrame:
    """The distinct non-NULL values of ``key``, as one column ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def orphan_rows(children: DataFrame, parents: DataFrame, key: str = "customerId") -> DataFrame:
    """Child rows whose key is NULL or equals no parent key exactly."""
    # Repeats don't matter here, and without a distinct the planner can split a hot key.
    kept = children.join(parents.select(key), on=key, how="left_anti")
    return kept.select(*children.columns)


def orphan_account_keys(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per non-NULL holder key that names no customer: row count and balance total.

    The accounts are aggregated per key first, so only one row per key meets
    the anti join.
    """
    per_key = (
        accounts.where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(
            F.count(F.lit(1)).alias("numberAccounts"),
            checked_sum("balance", "totalBalance").alias("totalBalance"),
        )
    )
    return per_key.join(distinct_keys(customers), on="customerId", how="left_anti")


def keys_without_children(parents: DataFrame, children: DataFrame, key: str = "customerId") -> DataFrame:
    """Distinct non-NULL parent keys that no child row names exactly."""
    return distinct_keys(parents, key).join(distinct_keys(children, key), on=key, how="left_anti")


def repeated_keys(df: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Keys held by more than one row: ``n_rows`` and ``n_versions``.

    ``n_versions`` counts the distinct combinations of the ``version`` columns
    among the key's rows, compared exactly with NULL equal to NULL. Hardly any
    key is repeated, so the rows are shuffled by key first: aggregating them
    before would fill a task's memory with all keys of a file and save nothing.
    There are as many tasks as it takes for each to hold few keys.
    """
    tasks = 1 + df.count() // KEYS_PER_TASK
    by_key = df.where(F.col(key).isNotNull()).select(key, *version).repartition(tasks, key)
    per_version = by_key.groupBy(key, *version).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(key).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") > 1)


def near_miss_keys(customers: DataFrame, accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Keys that match no customer exactly but would after cleaning.

    The clean form drops edge blanks (space, tab, CR, LF) and upper-cases ASCII
    letters. ``matched_id`` is the smallest customer key with the same clean
    form; ``sources`` lists the tables that hold the key, in name order.
    """
    tagged = (
        customers.select("customerId", F.lit("customer_data").alias("source"))
        .unionByName(accounts.select("customerId", F.lit("account_data").alias("source")))
        .unionByName(addresses.select("customerId", F.lit("address_data").alias("source")))
        .where(F.col("customerId").isNotNull())
    )
    tables = ["account_data", "address_data", "customer_data"]
    held = tagged.groupBy("customerId").agg(*(F.max(F.col("source") == t).alias(t) for t in tables))
    names = F.array(*(F.when(F.col(t), F.lit(t)) for t in tables))
    per_key = held.select("customerId", F.filter(names, lambda x: x.isNotNull()).alias("sources"))
    exact = distinct_keys(customers)
    candidates = per_key.join(exact, on="customerId", how="left_anti")
    clean_customers = exact.groupBy(normal_key(F.col("customerId")).alias("_clean")).agg(
        F.min("customerId").alias("matched_id")
    )
    return (
        candidates.withColumn("_clean", normal_key(F.col("customerId")))
        .join(clean_customers, on="_clean", how="inner")
        .select("customerId", "matched_id", "sources")
    )


def summary_violations(summary: DataFrame) -> DataFrame:
    """One row per summary row and broken law: ``customerId`` and ``law``.

    Laws: ``count`` (array size equals ``numberAccounts``), ``total`` (nested
    non-NULL balances sum to ``totalBalance``), ``key`` (every element carries
    the row's key; a NULL-key row has ``[]``), ``order`` (elements ordered by
    ``accountId`` then ``balance``, NULLs first) and ``empty`` (the array is
    never NULL). Checked row by row with array functions; no shuffle.
    """
    accounts = F.col("accounts")
    present = accounts.isNotNull()
    nested_total = F.aggregate(
        accounts,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, x: (acc + F.coalesce(x["balance"], F.lit(0))).cast("decimal(38,0)"),
    )
    sort_view = F.transform(
        accounts, lambda x: F.struct(x["accountId"].alias("a"), x["balance"].alias("b"))
    )
    foreign = F.exists(accounts, lambda x: ~x["customerId"].eqNullSafe(F.col("customerId")))
    checks = [
        ("count", present & (F.size(accounts) != F.col("numberAccounts"))),
        ("total", present & (nested_total != F.col("totalBalance"))),
        (
            "key",
            present & ((F.col("customerId").isNull() & (F.size(accounts) > 0)) | foreign),
        ),
        ("order", present & (sort_view != F.sort_array(sort_view))),
        ("empty", ~present),
    ]
    laws = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return summary.select(
        "customerId", F.explode(F.filter(laws, lambda x: x.isNotNull())).alias("law")
    )


# Key normal form in DuckDB SQL: trim space, tab, CR and LF, upper-case ASCII letters.
_BLANKS_SQL = "' ' || chr(9) || chr(13) || chr(10)"
_UPPER_SQL = "translate(trim({k}, " + _BLANKS_SQL + "), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

# Reference result in DuckDB SQL: account rows no customer owns.
ORPHAN_ACCOUNTS_SQL = """
SELECT customerId, accountId, balance FROM account_data a
WHERE customerId IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_data c WHERE c.customerId = a.customerId)
"""

# Reference result in DuckDB SQL: address rows no customer owns.
ORPHAN_ADDRESSES_SQL = """
SELECT addressId, customerId, address FROM address_data a
WHERE customerId IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_data c WHERE c.customerId = a.customerId)
"""

# Reference result in DuckDB SQL: per orphan holder key, rows and balance total.
ORPHAN_ACCOUNT_KEYS_SQL = """
SELECT customerId, count(*) AS numberAccounts, CAST(sum(balance) AS BIGINT) AS totalBalance
FROM account_data a
WHERE customerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_data c WHERE c.customerId = a.customerId)
GROUP BY customerId
"""

# Reference result in DuckDB SQL: customer keys without account rows.
CUSTOMERS_WITHOUT_ACCOUNTS_SQL = """
SELECT DISTINCT customerId FROM customer_data c
WHERE customerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_data a WHERE a.customerId = c.customerId)
"""

# Reference result in DuckDB SQL: customer keys without address rows.
CUSTOMERS_WITHOUT_ADDRESSES_SQL = """
SELECT DISTINCT customerId FROM customer_data c
WHERE customerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM address_data a WHERE a.customerId = c.customerId)
"""


def _repeated_sql(table: str, key: str, version: str) -> str:
    return f"""
SELECT {key}, count(*) AS n_rows, count(DISTINCT ROW({version})) AS n_versions
FROM {table}
WHERE {key} IS NOT NULL
GROUP BY {key}
HAVING count(*) > 1
"""


# Reference result in DuckDB SQL: customer keys on several rows.
DUPLICATE_CUSTOMER_KEYS_SQL = _repeated_sql("customer_data", "customerId", "forename, surname")
# Reference result in DuckDB SQL: account keys on several rows.
DUPLICATE_ACCOUNT_IDS_SQL = _repeated_sql("account_data", "accountId", "customerId, balance")
# Reference result in DuckDB SQL: address keys on several rows.
DUPLICATE_ADDRESS_IDS_SQL = _repeated_sql("address_data", "addressId", "customerId, address")

# Reference result in DuckDB SQL: keys that match a customer only after cleaning.
NEAR_MISS_KEYS_SQL = f"""
WITH tagged AS (
    SELECT customerId, 'customer_data' AS source FROM customer_data
    UNION ALL SELECT customerId, 'account_data' FROM account_data
    UNION ALL SELECT customerId, 'address_data' FROM address_data
),
per_key AS (
    SELECT customerId, list_sort(list(DISTINCT source)) AS sources
    FROM tagged WHERE customerId IS NOT NULL GROUP BY customerId
),
clean AS (
    SELECT {_UPPER_SQL.format(k="customerId")} AS clean, min(customerId) AS matched_id
    FROM customer_data WHERE customerId IS NOT NULL GROUP BY 1
)
SELECT p.customerId, c.matched_id, p.sources
FROM per_key p
JOIN clean c ON {_UPPER_SQL.format(k="p.customerId")} = c.clean
WHERE NOT EXISTS (SELECT 1 FROM customer_data x WHERE x.customerId = p.customerId)
"""


def summary_violations_sql(summary_sql: str) -> str:
    """DuckDB SQL listing the broken laws of the summary that ``summary_sql`` builds."""
    out_of_order = (
        "len(list_filter(range(1, len(accounts)), lambda i: "
        "(accounts[i].accountId IS NOT NULL AND accounts[i + 1].accountId IS NULL) "
        "OR accounts[i].accountId > accounts[i + 1].accountId "
        "OR (accounts[i].accountId IS NOT DISTINCT FROM accounts[i + 1].accountId AND "
        "((accounts[i].balance IS NOT NULL AND accounts[i + 1].balance IS NULL) "
        "OR accounts[i].balance > accounts[i + 1].balance)))) > 0"
    )
    return f"""
WITH s AS ({summary_sql})
SELECT customerId, 'count' AS law FROM s
WHERE accounts IS NOT NULL AND len(accounts) <> numberAccounts
UNION ALL
SELECT customerId, 'total' FROM s
WHERE accounts IS NOT NULL
  AND coalesce(list_sum(list_transform(accounts, lambda x: coalesce(x.balance, 0))), 0) <> totalBalance
UNION ALL
SELECT customerId, 'key' FROM s
WHERE accounts IS NOT NULL
  AND ((customerId IS NULL AND len(accounts) > 0)
       OR len(list_filter(accounts, lambda x: x.customerId IS DISTINCT FROM customerId)) > 0)
UNION ALL
SELECT customerId, 'order' FROM s WHERE accounts IS NOT NULL AND {out_of_order}
UNION ALL
SELECT customerId, 'empty' FROM s WHERE accounts IS NULL
"""
