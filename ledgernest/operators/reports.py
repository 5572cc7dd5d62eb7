"""Business reports over customers, accounts and addresses.

Each report pre-aggregates the account table per holder key before any join,
so the largest table is shuffled once as partial aggregates and a holder key
that owns a third of all rows costs one row per map task. Top-k reports use
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed
by a merge of k rows per partition; only the k result rows are ranked
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgernest.functions.addresses import with_parsed_address
from ledgernest.functions.aggregates import checked_sum
from ledgernest.operators.address_parsing import PARSED_ADDRESSES_SQL
from ledgernest.operators.quality import distinct_keys

# Deciles reported by the balance quantile report.
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def holder_totals(accounts: DataFrame) -> DataFrame:
    """Per non-NULL holder key: ``n_accounts`` (rows) and ``balance_total``."""
    return (
        accounts.where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            checked_sum("balance", "balance_total").alias("balance_total"),
        )
    )


def valid_customer_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Valid address rows of known customers: ``customerId, city, country``."""
    parsed = with_parsed_address(addresses.where(F.col("customerId").isNotNull()))
    valid = parsed.where(F.col("valid")).select("customerId", "city", "country")
    return valid.join(customers.select("customerId"), on="customerId", how="left_semi")


def customer_totals(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct customer keys with ``numberAccounts`` and ``totalBalance``, 0 if none."""
    joined = distinct_keys(customers).join(holder_totals(accounts), on="customerId", how="left")
    return joined.select(
        "customerId",
        F.coalesce("n_accounts", F.lit(0)).alias("numberAccounts"),
        F.coalesce("balance_total", F.lit(0)).alias("totalBalance"),
    )


def balance_by_country(customers: DataFrame, accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per country of customers' valid addresses: customers, accounts, total balance.

    A customer counts once per country it has a valid address in; its accounts
    and balances count in each of those countries.
    """
    residents = valid_customer_addresses(customers, addresses).select("customerId", "country").distinct()
    joined = residents.join(holder_totals(accounts), on="customerId", how="left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("n_accounts"), F.lit(0)).alias("accounts"),
        F.coalesce(checked_sum("balance_total", "total_balance"), F.lit(0)).alias("total_balance"),
    )


def customers_per_city(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per (country, city) of valid known addresses: address rows and distinct customers."""
    valid = valid_customer_addresses(customers, addresses)
    return valid.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("addresses"), F.count_distinct("customerId").alias("customers")
    )


def approx_customers_per_country(customers: DataFrame, addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: an estimate of the distinct known customers with a valid address there.

    A HyperLogLog++ sketch per country is merged across tasks, so the count
    never needs the set of customer keys in one place.
    """
    valid = valid_customer_addresses(customers, addresses)
    return valid.groupBy("country").agg(
        F.approx_count_distinct("customerId", rsd).cast("double").alias("approx_customers")
    )


def top_customers_by_balance(customers: DataFrame, accounts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total balance, ties by smaller key."""
    order = [F.col("totalBalance").desc(), F.col("customerId").asc()]
    top = customer_totals(customers, accounts).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customerId",
        "totalBalance",
        "numberAccounts",
    )


def accounts_per_customer_histogram(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many customer rows have 0, 1, 2, ... accounts (repeated rows count each time)."""
    counts = customers.select("customerId").join(
        holder_totals(accounts).select("customerId", "n_accounts"), on="customerId", how="left"
    )
    return counts.groupBy(F.coalesce("n_accounts", F.lit(0)).alias("numberAccounts")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def heaviest_keys(accounts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` holder keys with the most rows and their share of all rows."""
    order = [F.col("n_accounts").desc(), F.col("customerId").asc()]
    top = holder_totals(accounts).orderBy(*order).limit(k)
    all_rows = accounts.select(F.count(F.lit(1))).scalar()
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customerId",
        "n_accounts",
        (F.col("n_accounts") / all_rows).alias("share"),
    )


def largest_documents(customers: DataFrame, accounts: DataFrame, addresses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer keys whose documents would hold the most nested elements.

    Counts only, pre-aggregated per key on the map side, so it can run before
    publishing to find the keys whose single document row would be largest
    (the one part of the nesting that cannot be spread over tasks). Ties go to
    the smaller key.
    """
    n_addresses = (
        addresses.where(F.col("customerId").isNotNull())
        .groupBy("customerId")
        .agg(F.count(F.lit(1)).alias("n_addresses"))
    )
    counts = (
        distinct_keys(customers)
        .join(holder_totals(accounts).select("customerId", "n_accounts"), on="customerId", how="left")
        .join(n_addresses, on="customerId", how="left")
        .select(
            "customerId",
            F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
            F.coalesce("n_addresses", F.lit(0)).alias("n_addresses"),
        )
        .withColumn("n_elements", F.col("n_accounts") + F.col("n_addresses"))
    )
    order = [F.col("n_elements").desc(), F.col("customerId").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customerId",
        "n_accounts",
        "n_addresses",
        "n_elements",
    )


def balance_quantiles_approx(accounts: DataFrame, quantiles=DECILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-NULL balances, one row per ``q``.

    Spark's mergeable quantile summaries keep the rank error below
    ``1 / accuracy`` of the row count, and every answer is a stored balance.
    """
    values = F.percentile_approx("balance", list(quantiles), accuracy)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    row = accounts.where(F.col("balance").isNotNull()).agg(values.alias("v"))
    return row.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("balance"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.balance").alias("balance")
    )


def _with_parsed(body: str) -> str:
    return body.replace("{parsed}", f"({PARSED_ADDRESSES_SQL})")


_HOLDER_TOTALS_SQL = """
SELECT customerId, count(*) AS n, sum(balance) AS total
FROM account_data WHERE customerId IS NOT NULL GROUP BY customerId
"""

# Reference result in DuckDB SQL: customers, accounts and balance per country.
BALANCE_BY_COUNTRY_SQL = _with_parsed(f"""
WITH residents AS (
    SELECT DISTINCT p.customerId, p.parts[4] AS country
    FROM {{parsed}} p
    WHERE p.reason IS NULL
      AND EXISTS (SELECT 1 FROM customer_data c WHERE c.customerId = p.customerId)
)
SELECT r.country, count(*) AS customers,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS accounts,
       CAST(coalesce(sum(a.total), 0) AS BIGINT) AS total_balance
FROM residents r LEFT JOIN ({_HOLDER_TOTALS_SQL}) a ON r.customerId = a.customerId
GROUP BY r.country
""")

# Reference result in DuckDB SQL: address rows and customers per city.
CUSTOMERS_PER_CITY_SQL = _with_parsed("""
SELECT p.parts[4] AS country, p.parts[3] AS city,
       count(*) AS addresses, count(DISTINCT p.customerId) AS customers
FROM {parsed} p
WHERE p.reason IS NULL
  AND EXISTS (SELECT 1 FROM customer_data c WHERE c.customerId = p.customerId)
GROUP BY 1, 2
""")

# Reference result in DuckDB SQL: the hundred customers with the largest balance.
TOP_CUSTOMERS_BY_BALANCE_SQL = f"""
WITH totals AS (
    SELECT c.customerId, coalesce(a.total, 0) AS totalBalance, coalesce(a.n, 0) AS numberAccounts
    FROM (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL) c
    LEFT JOIN ({_HOLDER_TOTALS_SQL}) a ON c.customerId = a.customerId
)
SELECT CAST(row_number() OVER (ORDER BY totalBalance DESC, customerId ASC) AS INTEGER) AS rank,
       customerId, CAST(totalBalance AS BIGINT) AS totalBalance,
       CAST(numberAccounts AS BIGINT) AS numberAccounts
FROM totals
ORDER BY rank
LIMIT 100
"""

# Reference result in DuckDB SQL: customer rows per number of accounts.
ACCOUNTS_PER_CUSTOMER_HISTOGRAM_SQL = f"""
SELECT coalesce(a.n, 0) AS numberAccounts, count(*) AS customers
FROM customer_data c LEFT JOIN ({_HOLDER_TOTALS_SQL}) a ON c.customerId = a.customerId
GROUP BY 1
"""

# Reference result in DuckDB SQL: the twenty holder keys with the most rows.
HEAVIEST_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, customerId ASC) AS INTEGER) AS rank,
       customerId, n AS n_accounts, n / (SELECT count(*) FROM account_data) AS share
FROM ({_HOLDER_TOTALS_SQL})
ORDER BY rank
LIMIT 20
"""

# Reference result in DuckDB SQL: the twenty customers with the largest documents.
LARGEST_DOCUMENTS_SQL = f"""
WITH counts AS (
    SELECT c.customerId, coalesce(a.n, 0) AS n_accounts, coalesce(d.n, 0) AS n_addresses
    FROM (SELECT DISTINCT customerId FROM customer_data WHERE customerId IS NOT NULL) c
    LEFT JOIN ({_HOLDER_TOTALS_SQL}) a ON c.customerId = a.customerId
    LEFT JOIN (SELECT customerId, count(*) AS n FROM address_data
               WHERE customerId IS NOT NULL GROUP BY customerId) d ON c.customerId = d.customerId
)
SELECT CAST(row_number() OVER (ORDER BY n_accounts + n_addresses DESC, customerId ASC) AS INTEGER) AS rank,
       customerId, n_accounts, n_addresses, n_accounts + n_addresses AS n_elements
FROM counts
ORDER BY rank
LIMIT 20
"""
