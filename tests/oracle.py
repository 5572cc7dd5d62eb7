"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame, Row

RECORD_TABLES = ["customer_data", "account_data", "address_data", "csv_lines"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every record table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in RECORD_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def canon(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    return value


def canon_rows(rows) -> list:
    return sorted((canon(r) for r in rows), key=repr)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that ``df`` equals the SQL result as a multiset of rows; return the count."""
    names, expected = duckdb_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = canon_rows(df.collect())
    want = canon_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
