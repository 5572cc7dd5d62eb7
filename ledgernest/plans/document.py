"""The customer document: a stored summary plus nested parsed addresses.

Plan: parse every address row with built-in expressions, group the parsed
rows by customer key into ordered arrays in one aggregation, and attach them
to the summary rows with one exact left join. The statistics are dropped
unless asked for. In strict mode the whole address table is checked first
and any malformed row fails the job before anything is produced; in lenient
mode malformed rows are nested with NULL parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgernest import schemas
from ledgernest.functions.addresses import with_parsed_address
from ledgernest.operators.address_parsing import PARSE_ADDRESSES_SQL, assert_addresses_valid
from ledgernest.operators.nesting import ADDRESS_FIELDS, attach_children, collect_children
from ledgernest.operators.stats import STAT_COLUMNS
from ledgernest.plans.summary import ACCOUNT_SUMMARY_SQL
from ledgernest.sources.tables import POSITION_COLS

DOCUMENT_BASE = ["customerId", "forename", "surname", "accounts"]


def parsed_address_rows(addresses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed address rows (the six address fields) plus the raw columns ``keep``."""
    addresses = schemas.conform(addresses, schemas.RAW_ADDRESS)
    return with_parsed_address(addresses).select(*ADDRESS_FIELDS, *(keep or []))


def address_arrays(addresses: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per customer key: ``address``, the ordered parsed addresses.

    By default elements are ordered by all their fields (``addressId`` first),
    NULLs first. With ``order`` (such as stored position columns, which the
    address rows must then carry) they follow that order instead. Malformed
    rows are kept with NULL parts.
    """
    parsed = parsed_address_rows(addresses, order)
    return collect_children(parsed, "customerId", "address", ADDRESS_FIELDS, order or ())


def customer_document(
    summary: DataFrame,
    addresses: DataFrame,
    strict: bool = True,
    keep_stats: bool = False,
    address_order: list[str] | None = None,
) -> DataFrame:
    """Summary rows with ``address``, the array of the customer's parsed addresses.

    ``summary`` is an account summary (normally read back from its stored
    Parquet). Addresses match by exact key equality; repeats are kept; a
    customer without addresses gets ``[]``. With ``strict`` a malformed
    address anywhere in ``addresses`` raises
    :class:`~ledgernest.operators.address_parsing.InvalidAddresses` before any
    job builds the document. ``keep_stats`` keeps the three statistics.
    """
    if strict:
        assert_addresses_valid(addresses)
    summary = schemas.conform(summary, schemas.ACCOUNT_SUMMARY)
    base = summary.select(*DOCUMENT_BASE, *(STAT_COLUMNS if keep_stats else []))
    nested = address_arrays(addresses, address_order)
    return attach_children(base, nested, "customerId", "address", schemas.ADDRESS)


def customer_document_file_order(summary: DataFrame, addresses: DataFrame) -> DataFrame:
    """Lenient document whose address arrays follow the stored row order.

    ``addresses`` must carry the stored position columns; the summary's
    account arrays are taken as they are (build them in file order with
    :func:`ledgernest.plans.summary.account_summary_file_order`).
    """
    return customer_document(summary, addresses, strict=False, address_order=POSITION_COLS)


# Reference parsed-address arrays per customer key in DuckDB SQL.
ADDRESS_ARRAYS_SQL = f"""
SELECT customerId,
       list(struct_pack(addressId := addressId, customerId := customerId,
                        streetNumber := streetNumber, street := street,
                        city := city, country := country)
            ORDER BY addressId ASC NULLS FIRST, customerId ASC NULLS FIRST,
                     streetNumber ASC NULLS FIRST, street ASC NULLS FIRST,
                     city ASC NULLS FIRST, country ASC NULLS FIRST) AS address
FROM ({PARSE_ADDRESSES_SQL})
WHERE customerId IS NOT NULL
GROUP BY customerId
"""

# Reference result in DuckDB SQL: every customer row with its parsed addresses.
ATTACH_ADDRESSES_SQL = f"""
SELECT c.customerId, c.forename, c.surname, coalesce(p.address, []) AS address
FROM customer_data c
LEFT JOIN ({ADDRESS_ARRAYS_SQL}) p ON c.customerId = p.customerId
"""


def _document_sql(columns: str) -> str:
    return f"""
WITH summary AS ({ACCOUNT_SUMMARY_SQL}),
per_key AS ({ADDRESS_ARRAYS_SQL})
SELECT {columns}, coalesce(p.address, []) AS address
FROM summary s
LEFT JOIN per_key p ON s.customerId = p.customerId
"""


# Reference result in DuckDB SQL: the lenient customer document.
CUSTOMER_DOCUMENT_LENIENT_SQL = _document_sql("s.customerId, s.forename, s.surname, s.accounts")

# Reference result in DuckDB SQL: the lenient document with the summary's statistics.
CUSTOMER_DOCUMENT_WITH_STATS_SQL = _document_sql(
    "s.customerId, s.forename, s.surname, s.accounts, "
    "s.numberAccounts, s.totalBalance, s.averageBalance"
)
