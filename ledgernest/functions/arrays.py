"""Ordered arrays of structs built by one grouped aggregation.

``collect_list`` gives no order after a shuffle, so the elements are collected
as structs whose leading fields are the sort keys, sorted with ``sort_array``
(ascending, NULLs first, field by field) and then rebuilt in output field
order. No value is ever copied twice: the sort struct holds exactly the output
fields, permuted, plus any extra order-only keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sorted_struct_list(
    fields: Sequence[str], order: Sequence[str] = (), constant: Sequence[str] = ()
) -> Column:
    """Aggregate: the group's rows as an array of ``struct(*fields)``.

    Elements are ordered by ``order`` then by the remaining ``fields`` in their
    given order, every key ascending with NULLs first. ``order`` may name
    columns that are not in ``fields`` (a stored position, say); they steer the
    sort and are dropped from the elements. ``constant`` names fields that are
    equal within every group (the grouping key): their place in the sort does
    not matter, so when they are the only fields out of order the elements are
    sorted as they are, without rebuilding every element afterwards.
    """
    keys = list(order) + [f for f in fields if f not in order]

    def without_constant(names):
        return [n for n in names if n not in constant]

    if without_constant(keys) == without_constant(fields):
        return F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields])))
    packed = F.sort_array(F.collect_list(F.struct(*[F.col(k) for k in keys])))
    return F.transform(packed, lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def empty_array(element: T.DataType) -> Column:
    """A typed empty array literal."""
    return F.array().cast(T.ArrayType(element))
