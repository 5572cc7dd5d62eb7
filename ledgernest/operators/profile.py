"""Column profiles of the record tables: rows, NULLs and distinct values.

The exact profile unpivots every column into ``(column_name, value)`` pairs
and counts them in two aggregation levels: the first collapses repeated
values on the map side, the second counts rows, NULLs and distinct values
per column. The approximate profile has the same shape with one HyperLogLog++
sketch per column instead of the first level, so no distinct value is ever
shuffled: cheap enough for the largest inputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.sources import tables


def _unpivot(df: DataFrame) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in df.columns
        ]
    )
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Exact ``n_rows``, ``n_null`` and ``n_distinct`` of every column of ``df``.

    Values compare byte for byte; numbers are compared through their exact
    text form, which is one-to-one for integers and strings.
    """
    per_value = _unpivot(df).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    return per_column.select(F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_null", "n_distinct")


def approx_column_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Exact ``n_rows`` and ``n_null``, estimated ``approx_distinct`` per column.

    One HyperLogLog++ sketch per column: the columns are unpivoted and grouped
    by name, so each aggregation buffer holds a single sketch (several sketches
    in one buffer make a very wide row that is slow to compile) and the map
    side merges sketches before the shuffle.
    """
    per_column = _unpivot(df).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("_non_null"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    )
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("_non_null")).alias("n_null"),
        "approx_distinct",
    )


def profile_tables(tables: Mapping[str, DataFrame], approximate: bool = False) -> DataFrame:
    """The column profile of every table in ``tables`` (name to DataFrame)."""
    build = approx_column_profile if approximate else column_profile
    parts = [build(df, name) for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def input_profile_sql(columns: Mapping[str, list[str]]) -> str:
    """Reference profile in DuckDB SQL for the given table and column names."""
    selects = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM {t}"
        for t, cols in columns.items()
        for c in cols
    ]
    return "\nUNION ALL\n".join(selects)


def record_table_columns() -> dict[str, list[str]]:
    """Column names of the three record tables, as their entity schemas give them."""
    return {
        tables.CUSTOMER_TABLE: schemas.CUSTOMER.fieldNames(),
        tables.ACCOUNT_TABLE: schemas.ACCOUNT.fieldNames(),
        tables.ADDRESS_TABLE: schemas.RAW_ADDRESS.fieldNames(),
    }


# Reference result in DuckDB SQL: the exact profile of the three record tables.
INPUT_PROFILE_SQL = input_profile_sql(record_table_columns())
