"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.sources.workspace import run_folder


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours link to its smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours link to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return moved.union(smallest.select("a", "least")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (two columns of numbers) but the smallest of each component.

    ``component`` is the smallest node reachable. Each step is written to the
    shared folder, so a lost executor costs one step. No links give no rows.
    """
    root = run_folder(spark, "components")
    a, b = links.columns
    ordered = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    ordered.write.parquet(f"{root}/0")
    before, step = None, 0
    while True:
        now = spark.read.parquet(f"{root}/{step}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        _small_star(_large_star(now)).write.parquet(f"{root}/{step}")
