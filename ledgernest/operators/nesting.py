"""Nest child rows under their parent rows.

The nest join is split in two distributed steps:

1. :func:`collect_children` -- one grouped aggregation over the child table
   gives one row per key holding the ordered array of its child rows (plus any
   other per-key aggregates, computed in the same pass). The rows are shuffled
   by key first and aggregated once: a partial array holds every row it
   covers, so map-side pre-aggregation would shuffle the same bytes and only
   add a hash-map pass (and Spark's sort-based fallback) on the map side.
   Large tables are dealt to so many tasks that each sorts its rows in memory.
2. :func:`attach_children` -- one left equi-join of the parents to that
   per-key table. Each parent row meets at most one nested row, so nothing
   multiplies; parents without children get ``[]``, never NULL.

Keys compare exactly and NULL keys match nothing. Repeated parent rows each
get the full array; repeated child rows stay repeated in it.

Scale note: one key's array is one value in one row, so it is built in one
task. The statistics of a key are pre-aggregated and never need the array;
see :mod:`ledgernest.operators.stats` for the array-free path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgernest.functions.arrays import empty_array, sorted_struct_list

ACCOUNT_FIELDS = ["customerId", "accountId", "balance"]
ACCOUNT_ORDER = ["accountId", "balance"]
ADDRESS_FIELDS = ["addressId", "customerId", "streetNumber", "street", "city", "country"]
# Rows that one task sorts and nests without spilling them to disk.
ROWS_PER_TASK = 500_000


def deal_by_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` shuffled by ``key``, a large table to tasks of about ``ROWS_PER_TASK`` rows.

    Adaptive execution sizes tasks by their compressed bytes. Rows take many times that in
    memory, and nesting sorts them more than once, so large tables would spill. One job counts the rows.
    """
    spark = rows.sparkSession
    tasks = rows.count() // ROWS_PER_TASK
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(key)
    # With fewer tasks than other shuffles have, a later join would shuffle the nested rows again.
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


def collect_children(
    children: DataFrame,
    key: str,
    name: str,
    fields: Sequence[str],
    order: Sequence[str] = (),
    extra: Sequence[Column] = (),
    keep_null_key: bool = False,
) -> DataFrame:
    """One row per distinct ``key``: ``name``, the ordered array of its rows.

    Elements are ``struct(*fields)`` ordered by ``order``, then the remaining
    fields, ascending with NULLs first. ``extra`` aggregates are computed in the
    same grouped pass. Rows with a NULL key are dropped unless
    ``keep_null_key``, since no parent can match them.
    """
    if not keep_null_key:
        children = children.where(F.col(key).isNotNull())
    by_key = deal_by_key(children, key)
    return by_key.groupBy(key).agg(sorted_struct_list(fields, order, constant=[key]).alias(name), *extra)


def attach_children(
    parents: DataFrame,
    nested: DataFrame,
    key: str,
    name: str,
    element: T.DataType,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parents with ``name`` added from ``nested`` by an exact left join on ``key``.

    ``carry`` lists further columns of ``nested`` to bring along (NULL where a
    parent has no children). Parent columns keep their order.
    """
    joined = parents.join(nested, on=key, how="left")
    arrays = F.coalesce(F.col(name), empty_array(element)).alias(name)
    return joined.select(*[F.col(c) for c in parents.columns], arrays, *carry)


def nest_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    fields: Sequence[str],
    order: Sequence[str],
    element: T.DataType,
) -> DataFrame:
    """Every parent row with the ordered array of its children, ``[]`` if none."""
    nested = collect_children(children, key, name, fields, order)
    return attach_children(parents, nested, key, name, element)
