"""Reading the record tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). The readers bind each table to its entity
schema by column name, so a stored ``int`` balance is widened and a missing
column is reported before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.operators.joins import broadcast_if_small

CUSTOMER_TABLE = "customer_data"
ACCOUNT_TABLE = "account_data"
ADDRESS_TABLE = "address_data"
CSV_LINES_TABLE = "csv_lines"

# Hidden columns that carry a row's stored position (file, then row index).
FILE_NAME_COL = "_file_name"
FILE_PATH_COL = "_file_path"
FILE_ORDER_COL = "_file_order"
ROW_INDEX_COL = "_row_index"
# Sort keys of stored order: the file's rank among the table's files, then the row's index in it.
POSITION_COLS = [FILE_ORDER_COL, ROW_INDEX_COL]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw Parquet table ``name`` of ``folder``, as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, CUSTOMER_TABLE), schemas.CUSTOMER)


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, ACCOUNT_TABLE), schemas.ACCOUNT)


def read_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return schemas.conform(read_table(spark, folder, ADDRESS_TABLE), schemas.RAW_ADDRESS)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_LINES_TABLE)


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add the stored position of each row: file name, file path, row index.

    ``df`` must be a file scan as returned by ``spark.read``; the position comes
    from the Parquet reader's ``_metadata`` column, so it is exact and needs no
    shuffle or single-task numbering. :func:`rank_files` turns the file columns
    into a compact rank; ordering by rank and row index gives files in
    ascending name order and rows in stored order within each file.
    """
    return df.select(
        "*",
        F.col("_metadata.file_name").alias(FILE_NAME_COL),
        F.col("_metadata.file_path").alias(FILE_PATH_COL),
        F.col("_metadata.row_index").alias(ROW_INDEX_COL),
    )


def rank_files(df: DataFrame) -> DataFrame:
    """Replace a row's file name and path by the file's rank, ``_file_order``.

    Files are ranked by name, then path, over the table's distinct files -- a
    table of one row per file, broadcast behind a size check -- so sort keys
    inside nested arrays are an int and a long instead of two long strings.
    """
    files = df.select(FILE_NAME_COL, FILE_PATH_COL).distinct()
    # One row per file: ranking the whole file list in one task is bounded by the file count.
    order = Window.orderBy(FILE_NAME_COL, FILE_PATH_COL)
    ranked = files.select("*", F.row_number().over(order).alias(FILE_ORDER_COL))
    ranked = broadcast_if_small(ranked)
    joined = df.join(ranked, on=[FILE_NAME_COL, FILE_PATH_COL], how="inner")
    return joined.drop(FILE_NAME_COL, FILE_PATH_COL)


def read_customers_with_position(spark: SparkSession, folder: str) -> DataFrame:
    raw = with_stored_position(read_table(spark, folder, CUSTOMER_TABLE))
    return rank_files(schemas.conform(raw, schemas.CUSTOMER))


def read_accounts_with_position(spark: SparkSession, folder: str) -> DataFrame:
    raw = with_stored_position(read_table(spark, folder, ACCOUNT_TABLE))
    return rank_files(schemas.conform(raw, schemas.ACCOUNT))


def read_addresses_with_position(spark: SparkSession, folder: str) -> DataFrame:
    raw = with_stored_position(read_table(spark, folder, ADDRESS_TABLE))
    return rank_files(schemas.conform(raw, schemas.RAW_ADDRESS))
