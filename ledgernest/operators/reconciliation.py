"""Auditing stored documents against the tables they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgernest.operators.quality import orphan_rows

BALANCE = "decimal(38,0)"


def _stored_elements(documents: DataFrame, array: str, balance: Column) -> DataFrame:
    """One row: the elements of ``array`` over one document per customer, their balance, and whether copies agree."""
    elements = documents.select(
        "customerId", F.size(array).alias("n"), balance.alias("balance"), F.sha2(F.to_json(array), 256).alias("digest")
    )
    per_key = elements.groupBy("customerId").agg(
        F.max("n").alias("n"), F.max("balance").alias("balance"), (F.min("digest") == F.max("digest")).alias("agree")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_published"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast(BALANCE).alias("balance_published"),
        F.coalesce(F.min("agree"), F.lit(True)).alias("agree"),
    )


def _source_rows(rows: DataFrame, balance: Column, name: str) -> DataFrame:
    total = F.coalesce(F.sum(balance), F.lit(0)).cast(BALANCE)
    return rows.agg(F.count("*").alias(f"rows_{name}"), total.alias(f"balance_{name}"))


def reconcile_documents(documents: DataFrame, customers: DataFrame, accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Whether stored documents and orphans together hold every account and address row and every unit of balance.

    One row per source with the rows and balances that came in, were orphaned
    and were published; addresses have no balance. ``documents`` must be the
    stored ones: they are counted, not built again. Of documents that repeat a
    customer one counts, and if their arrays differ, the source isn't ``reconciled``.
    """
    held = F.aggregate(
        "accounts", F.lit(0).cast(BALANCE), lambda total, x: (total + F.coalesce(x["balance"], F.lit(0))).cast(BALANCE)
    )
    none = F.lit(0).cast(BALANCE)
    sources = [
        ("account_data", accounts, F.col("balance").cast("decimal(19,0)"), "accounts", held),
        ("address_data", addresses, none, "address", none),
    ]
    reports = []
    for name, rows, balance, array, stored in sources:
        # Three single rows with different columns become one.
        parts = _source_rows(rows, balance, "in")
        for part in (_source_rows(orphan_rows(rows, customers), balance, "orphaned"), _stored_elements(documents, array, stored)):
            parts = parts.unionByName(part, allowMissingColumns=True)
        audit = parts.agg(*(F.max(column).alias(column) for column in parts.columns))
        whole = F.col("rows_in") == F.col("rows_orphaned") + F.col("rows_published")
        whole &= F.col("balance_in") == F.col("balance_orphaned") + F.col("balance_published")
        shown = [F.col(c) if array == "accounts" else F.lit(None).cast(BALANCE).alias(c) for c in ("balance_in", "balance_orphaned", "balance_published")]
        reports.append(
            audit.select(F.lit(name).alias("source"), "rows_in", "rows_orphaned", "rows_published", *shown, (whole & F.col("agree")).alias("reconciled"))
        )
    return reports[0].unionByName(reports[1])
