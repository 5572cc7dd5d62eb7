"""Aggregate expressions with the exactness the outputs promise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checked_sum(column: Column | str, what: str = "sum") -> Column:
    """Exact 64-bit sum of the non-NULL values; NULL when there are none.

    A sum that leaves the signed 64-bit range raises an error instead of
    wrapping, whatever the rows' order and the session's ANSI setting. It stays a declarative
    aggregate, so Spark still pre-aggregates it on the map side.
    """
    column = F.col(column) if isinstance(column, str) else column
    # Decimal partial sums have room to spare, so only the total itself can be too large.
    return within_64_bits(F.sum(column.cast("decimal(19,0)")), what)


def within_64_bits(total: Column, what: str) -> Column:
    """A decimal ``total`` as ``bigint``; one that doesn't fit raises an error."""
    fits = total.between(F.lit(-(2**63)), F.lit(2**63 - 1))
    return F.when(fits | total.isNull(), total.cast("bigint")).otherwise(
        F.raise_error(F.lit(f"{what} exceeds the 64-bit range")).cast("bigint")
    )


def mean_of(total: Column, n_values: Column) -> Column:
    """``total / n_values`` as a double; NULL when there are no values.

    Dividing the exact total once gives a correctly rounded mean, unlike a
    running floating-point sum.
    """
    return F.when(n_values > 0, total.cast(T.DoubleType()) / n_values)
