"""Exact positions of rows within their group, however large a group is.

A window function numbers a group in one task. Here the rows are dealt out by
ranges of group and order, so a large group spreads over many tasks, and a
small table of where each group starts in each range turns the place in a
range into the place in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgernest.sources.workspace import run_folder

_RANGE, _ROW, _TIE = "_range", "_row", "_tie"


def with_positions(
    spark: SparkSession, rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """``rows`` plus ``name``, the place from 0 of each row in its ``group``, sorted by ``order`` (NULLs first).

    Group columns must not be NULL. Rows that are equal in ``order`` get
    different positions, in any order.
    """
    keys = [*group, *order]
    # The tie number lets even a mass of equal rows spread over several ranges.
    ranges = rows.withColumn(_TIE, F.monotonically_increasing_id()).repartitionByRange(*keys, _TIE)
    placed = ranges.sortWithinPartitions(*keys, _TIE).drop(_TIE)
    folder = run_folder(spark, "positions")
    # Stored, so that a repeated task can't deal rows to other ranges.
    placed.withColumns({_RANGE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}).write.parquet(folder)
    stored = spark.read.parquet(folder)

    parts = stored.groupBy(*group, _RANGE).agg(F.min(_ROW).alias("_first"), F.count("*").alias("_n"))
    earlier = W.partitionBy(*group).orderBy(_RANGE).rowsBetween(W.unboundedPreceding, -1)
    starts = parts.select(*group, _RANGE, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    joined = stored.join(starts, [*group, _RANGE])
    return joined.select(*rows.columns, (F.col("_start") + F.col(_ROW)).alias(name))
