"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest measured size of a side that is broadcast to every executor.
BROADCAST_MAX_BYTES = 32 << 20
# Bytes counted for a value that is neither text nor bytes, and for a row besides its values.
_FIXED_BYTES = 16


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its rows take at most about ``max_bytes``.

    One job measures them before the hint is given, so a side that grows with
    the data is never shipped whole to every executor; beyond the bound the
    planner keeps its shuffled join.
    """
    texts = [name for name, kind in df.dtypes if kind in ("string", "binary")]
    nested = [F.to_json(F.struct(name)) for name, kind in df.dtypes if "<" in kind]
    lengths = [F.coalesce(F.octet_length(value), F.lit(0)) for value in [*texts, *nested]]
    row = sum(lengths, F.lit(_FIXED_BYTES * (len(df.columns) + 1)).cast("bigint"))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def keys_to_match(keys: DataFrame) -> DataFrame:
    """Distinct ``keys`` for a semi or anti join with rows that hold arrays.

    Broadcast if small. Otherwise each task hashes its share of the keys, so the other side's rows are never sorted.
    """
    return broadcast_if_small(keys.hint("shuffle_hash"))
