"""Row selections on keys: projecting keys and substring filters.

Both are narrow transformations: they run inside the scan's code-generated
stage, and a literal substring filter is pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_keys(df: DataFrame, key: str = "customerId") -> DataFrame:
    """The key of every row, unchanged: repeats and NULLs kept."""
    return df.select(key)


def filter_contains(df: DataFrame, literal: str, key: str = "customerId") -> DataFrame:
    """Rows whose ``key`` contains ``literal`` as a case-sensitive substring.

    NULL keys never match; an empty literal matches every non-NULL key.
    """
    return df.where(F.col(key).contains(literal))


# The literal used by the holder-key filter job: keys IND000000000120 to
# IND000000000129, and any key that embeds them.
HOLDER_KEY_LITERAL = "IND00000000012"

# Reference result in DuckDB SQL: every customer key.
PROJECT_KEYS_SQL = "SELECT customerId FROM customer_data"

# Reference result in DuckDB SQL: account rows whose key embeds the job's literal.
FILTER_CONTAINS_SQL = f"""
SELECT customerId, accountId, balance FROM account_data
WHERE contains(customerId, '{HOLDER_KEY_LITERAL}')
"""
