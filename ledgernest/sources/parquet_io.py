"""Parquet output: overwriting writes and nested read-back.

Writes go through Spark's file commit protocol: task attempts write to
attempt folders and only committed tasks are moved into place, so a lost
executor or a retried task never leaves partial or duplicate files. ``overwrite``
replaces the whole folder, so a second, smaller write leaves only its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgernest import schemas


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as unpartitioned Parquet to ``path``, replacing its contents.

    Zstandard, as nested rows repeat much that Spark's default codec leaves in.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table back, nested arrays included.

    With ``schema`` the stored table is bound to it by name (see
    :func:`ledgernest.schemas.conform`), so ``bigint`` statistics stay
    ``bigint`` and arrays of structs keep their field order and elements.
    """
    df = spark.read.parquet(path)
    return schemas.conform(df, schema) if schema is not None else df
