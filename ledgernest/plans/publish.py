"""Publishing: store the account summary, then the customer document built from it.

The document is always built from the summary *as stored*: the summary is
written, read back from Parquet and only then nested with the addresses, so
the two outputs agree and the document job never recomputes the summary
from the raw account rows.

Each output folder is replaced with Spark's overwrite commit, so running the
job again on the same inputs gives the same outputs, and a rerun after a stop
between two writes leaves every folder from that rerun alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgernest import schemas
from ledgernest.operators.address_parsing import assert_addresses_valid, invalid_addresses
from ledgernest.plans.document import customer_document
from ledgernest.plans.summary import account_summary
from ledgernest.sources.parquet_io import overwrite_parquet, read_parquet


@dataclass(frozen=True)
class PublishFolders:
    """Where a publishing run stores its outputs."""

    summary: str
    document: str
    invalid_addresses: str | None = None


def store_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write an account summary to ``path`` and return it as read back."""
    overwrite_parquet(summary, path)
    return read_parquet(summary.sparkSession, path, schemas.ACCOUNT_SUMMARY)


def publish_documents(
    customers: DataFrame,
    accounts: DataFrame,
    addresses: DataFrame,
    folders: PublishFolders,
    strict: bool = True,
    keep_stats: bool = False,
) -> DataFrame:
    """Build and store the summary, then the document from the stored summary.

    Strict: every address row is checked before the first write, and a
    malformed one raises without touching any folder. Lenient: malformed
    addresses are nested with NULL parts and, when ``folders`` names an
    ``invalid_addresses`` folder, also stored there as they arrived. Returns the stored document, read back.
    """
    spark = customers.sparkSession
    if strict:
        assert_addresses_valid(addresses)
    stored = store_summary(account_summary(customers, accounts), folders.summary)
    document = customer_document(stored, addresses, strict=False, keep_stats=keep_stats)
    overwrite_parquet(document, folders.document)
    if folders.invalid_addresses is not None:
        quarantined = invalid_addresses(addresses).select("addressId", "customerId", "address")
        overwrite_parquet(quarantined, folders.invalid_addresses)
    return read_parquet(spark, folders.document)
