"""Folds and bounded samples that depend only on a row's key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 30


def fold(key: str, folds: int) -> Column:
    """The row's fold, 0 to ``folds`` - 1, from the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def chance(key: str) -> Column:
    """A number from 0 to 1 that is spread evenly over keys and always the same for one key."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SPREAD)) / SPREAD


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, spread over all of them; all, if there are no more."""
    return rows.where(chance(key) < most / max(most, rows.count()))
