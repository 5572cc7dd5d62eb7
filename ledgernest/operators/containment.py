"""Substring key matching as an equi-join.

In substring mode a child row belongs to every parent whose key it
*contains* (case-sensitive; the empty key is contained in every non-NULL key;
NULL matches nothing). Written as ``join(..., child.contains(parent))`` Spark
can only plan a nested loop over parents x children. Instead:

1. take the distinct parent keys and list how they begin, with the lengths of
   those that begin so (a small table, as only the first letters count);
2. for every distinct child key, look up what stands at each position in that
   list, and only where a parent key may begin take the substrings of its
   lengths -- only of keys, not rows, and before any shuffle (a repeated
   substring is kept at its first position);
3. equi-join the substrings to the parent keys, giving all
   ``(parent key, child key)`` pairs;
4. join the pairs of different keys back to the child rows on the child key. The
   only side that can have many rows of one key is that of the child rows, which
   adaptive execution (``spark.sql.adaptive.skewJoin.enabled``, on by default)
   splits by size. Where keys are equal, a row belongs to its own key as it is.

Every step is a hash join or aggregation, so the work grows with the number of
distinct keys times the key length, never with parents x children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgernest.operators.joins import broadcast_if_small
from ledgernest.operators.nesting import collect_children
from ledgernest.operators.quality import distinct_keys
from ledgernest.sources.workspace import run_folder

PARENT_KEY = "parent_key"
CHILD_KEY = "child_key"
# How many first letters of a parent key decide where it may stand in a child key.
OPENING = 4


def _distinct_substrings(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """``(child_key, parent_key)``: each distinct substring of a key that begins like a parent key of its length.

    Plain generators and a substring projection: one row per start position, of
    which few remain. A substring is kept only at its first occurrence in the
    key, so no shuffle is needed to de-duplicate.
    """
    child, i, n = F.col(CHILD_KEY), F.col("_i"), F.col("_n")
    begin = F.substring(PARENT_KEY, 1, OPENING).alias("_opening")
    openings = parent_keys.groupBy(begin).agg(F.collect_set(F.length(PARENT_KEY)).alias("_lengths"))
    # Keys shorter than an opening are openings themselves.
    present = sorted(r["n"] for r in openings.select(F.length("_opening").alias("n")).distinct().collect())
    sizes = F.array(*(F.lit(size) for size in present)).cast("array<int>")
    starts = child_keys.select(CHILD_KEY, F.explode(F.sequence(F.lit(1), F.greatest(F.length(child), F.lit(1)))).alias("_i"))
    sized = starts.select("*", F.explode(sizes).alias("_n")).where(i + n - 1 <= F.length(child))
    opened = sized.select(CHILD_KEY, "_i", F.substring(child, i, n).alias("_opening")).join(broadcast_if_small(openings), "_opening")
    found = opened.select(CHILD_KEY, "_i", F.explode("_lengths").alias("_n")).where(i + n - 1 <= F.length(child))
    subs = found.select(CHILD_KEY, "_i", F.substring(child, i, n).alias(PARENT_KEY))
    return subs.where(F.position(F.col(PARENT_KEY), child) == i).select(CHILD_KEY, PARENT_KEY)


def containment_pairs(parents: DataFrame, children: DataFrame, key: str = "customerId", equal: bool = True) -> DataFrame:
    """All ``(parent_key, child_key)`` with the child key containing the parent key, those of ``equal`` keys only if asked for.

    Both inputs only need the column ``key``; repeats and NULLs are ignored.
    """
    parent_keys = distinct_keys(parents, key).select(F.col(key).alias(PARENT_KEY))
    child_keys = distinct_keys(children, key).select(F.col(key).alias(CHILD_KEY))
    parents_side = broadcast_if_small(parent_keys)
    subs = _distinct_substrings(child_keys, parent_keys)
    if not equal:
        subs = subs.where(F.col(PARENT_KEY) != F.col(CHILD_KEY))
    return subs.join(parents_side, on=PARENT_KEY, how="inner").select(PARENT_KEY, CHILD_KEY)


def leaked_rows(parents: DataFrame, children: DataFrame, key: str = "customerId") -> DataFrame:
    """Child rows that contains-matching adds beyond equality, once per parent key, with ``parent_key`` added.

    The pairs of different keys are stored, as they are mostly few enough to be broadcast.
    """
    spark = children.sparkSession
    stored = run_folder(spark, "containment") + "/pairs"
    containment_pairs(parents, children, key, equal=False).write.parquet(stored)
    pairs = broadcast_if_small(spark.read.parquet(stored))
    met = children.join(pairs, children[key] == pairs[CHILD_KEY], "inner")
    return met.select(*(children[c] for c in children.columns), PARENT_KEY)


def nest_contains(
    parents: DataFrame,
    children: DataFrame,
    name: str,
    fields: Sequence[str],
    order: Sequence[str],
    key: str = "customerId",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per key with children: ``key``, the ordered array ``name`` and the aggregates ``extra``.

    ``extra`` covers the same rows; in those of the key itself ``parent_key`` equals ``key``.
    Keys that are no parent's are left in, with their own rows: joining the
    arrays to the parents drops them, without a join of the child rows before.
    """
    own = children.withColumn(PARENT_KEY, F.col(key))
    rows = own.unionByName(leaked_rows(parents, children, key))
    nested = collect_children(rows, PARENT_KEY, name, fields, order, extra)
    return nested.withColumnRenamed(PARENT_KEY, key)

