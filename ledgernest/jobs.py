"""Job entry points: each reads the record tables of one folder and returns a result.

Every job takes a ``SparkSession`` and the folder that holds the tables
(``customer_data``, ``account_data``, ``address_data`` and ``csv_lines``, one
Parquet dataset each) and returns a lazy DataFrame over the whole tables.
Jobs that store intermediate or published tables put them under the
session's shared checkpoint folder (see :mod:`ledgernest.sources.workspace`):
intermediates in a folder of their own for every run, published outputs and
stream state in one fixed by the job and its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgernest import schemas
from ledgernest.operators import (
    address_parsing,
    address_repairs as repairs,
    households as groups,
    master,
    pieces,
    profile,
    quality,
    reconciliation,
    reports,
    screening,
    selection,
    stats,
)
from ledgernest.operators.nesting import attach_children
from ledgernest.plans import contains, csv_pipeline, document, publish, replay, summary
from ledgernest.sources import csv_lines, tables
from ledgernest.sources.parquet_io import read_parquet
from ledgernest.sources.workspace import job_folder, run_folder
from ledgernest.streaming import incremental


def _stored_summary(spark: SparkSession, folder: str, job: str, built: DataFrame) -> DataFrame:
    """Store a freshly built summary for ``job`` and read it back."""
    path = run_folder(spark, job) + "/summary"
    return publish.store_summary(built, path)


# --- account summary and its parts -------------------------------------------------


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its nested accounts and zero-filled statistics."""
    return summary.account_summary(
        tables.read_customers(spark, folder), tables.read_accounts(spark, folder)
    )


def account_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and average balance per holder key, orphans and NULL included."""
    return stats.account_stats(tables.read_accounts(spark, folder))


def left_join_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its zero-filled statistics, without nesting."""
    accounts = tables.read_accounts(spark, folder)
    return stats.left_join_stats(tables.read_customers(spark, folder), stats.account_stats(accounts))


def attach_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its ordered accounts, without statistics."""
    return summary.attach_accounts(
        tables.read_customers(spark, folder), tables.read_accounts(spark, folder)
    )


def collect_children(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered account array per holder key, orphan and NULL keys included."""
    return summary.account_arrays(tables.read_accounts(spark, folder))


def account_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's accounts in numbered pieces of bounded size, for holders too large for one row."""
    return pieces.account_pieces(spark, tables.read_customers(spark, folder), tables.read_accounts(spark, folder))


def fill_numeric_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows with NULL balances replaced by 0."""
    return stats.fill_numeric_nulls(tables.read_accounts(spark, folder))


def project_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The key of every customer row, repeats and NULLs kept."""
    return tables.read_customers(spark, folder).select("customerId")


# --- addresses ----------------------------------------------------------------------


def parse_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every address row split into its parts, with a validity flag."""
    return address_parsing.parse_addresses(tables.read_addresses(spark, folder))


def invalid_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows that break the address format, with the reason."""
    return address_parsing.invalid_addresses(tables.read_addresses(spark, folder))


def address_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed address rows with the text that cleaning turns them into, where that helps."""
    return repairs.address_repairs(tables.read_addresses(spark, folder))


def attach_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its parsed addresses, malformed ones with NULL parts."""
    customers = tables.read_customers(spark, folder)
    nested = document.address_arrays(tables.read_addresses(spark, folder))
    return attach_children(customers, nested, "customerId", "address", schemas.ADDRESS)


# --- customer document -----------------------------------------------------------


def customer_document(spark: SparkSession, folder: str) -> DataFrame:
    """Document from the stored summary; a malformed address fails the job."""
    addresses = tables.read_addresses(spark, folder)
    address_parsing.assert_addresses_valid(addresses)
    stored = _stored_summary(spark, folder, "customer_document", account_summary(spark, folder))
    return document.customer_document(stored, addresses, strict=False)


def customer_document_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Document from the stored summary; malformed addresses nested with NULL parts."""
    stored = _stored_summary(
        spark, folder, "customer_document_lenient", account_summary(spark, folder)
    )
    return document.customer_document(stored, tables.read_addresses(spark, folder), strict=False)


def customer_document_with_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient document that keeps the summary's three statistics."""
    stored = _stored_summary(
        spark, folder, "customer_document_with_stats", account_summary(spark, folder)
    )
    return document.customer_document(
        stored, tables.read_addresses(spark, folder), strict=False, keep_stats=True
    )


def _publish_folders(spark: SparkSession, folder: str, job: str, strict: bool = False) -> publish.PublishFolders:
    root = job_folder(spark, job, folder)
    return publish.PublishFolders(
        summary=f"{root}/summary",
        document=f"{root}/document",
        invalid_addresses=None if strict else f"{root}/invalid_addresses",
    )


def _publish(spark: SparkSession, folder: str, job: str, strict: bool) -> DataFrame:
    folders = _publish_folders(spark, folder, job, strict)
    return publish.publish_documents(
        tables.read_customers(spark, folder),
        tables.read_accounts(spark, folder),
        tables.read_addresses(spark, folder),
        folders,
        strict=strict,
    )


def publish_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store summary and document; any malformed address fails before the first write."""
    return _publish(spark, folder, "publish_documents", strict=True)


def publish_documents_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Store summary, lenient document and the malformed addresses."""
    return _publish(spark, folder, "publish_documents_lenient", strict=False)


def replay_published_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Repair what ``publish_documents_lenient`` quarantined, in the documents it stored."""
    folders = _publish_folders(spark, folder, "publish_documents_lenient")
    staging = job_folder(spark, "replay_published_addresses", folder)
    return replay.replay_quarantined_addresses(spark, folders, tables.read_addresses(spark, folder), staging)


def reconcile_published_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the documents that ``publish_documents_lenient`` stored account for every row of the tables."""
    folders = _publish_folders(spark, folder, "publish_documents_lenient")
    return reconciliation.reconcile_documents(
        read_parquet(spark, folders.document),
        tables.read_customers(spark, folder),
        tables.read_accounts(spark, folder),
        tables.read_addresses(spark, folder),
    )


def parquet_scan_nested_from(spark: SparkSession, path: str) -> DataFrame:
    """A stored account summary read back with its entity types."""
    return read_parquet(spark, path, schemas.ACCOUNT_SUMMARY)


# --- selections ----------------------------------------------------------------------


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows whose holder key embeds the literal IND00000000012."""
    return selection.filter_contains(tables.read_accounts(spark, folder), selection.HOLDER_KEY_LITERAL)


# --- data checks ---------------------------------------------------------------------


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows that no customer row owns."""
    return quality.orphan_rows(tables.read_accounts(spark, folder), tables.read_customers(spark, folder))


def orphan_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows that no customer row owns."""
    return quality.orphan_rows(tables.read_addresses(spark, folder), tables.read_customers(spark, folder))


def orphan_account_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder key naming no customer: its rows and balance total."""
    return quality.orphan_account_keys(
        tables.read_accounts(spark, folder), tables.read_customers(spark, folder)
    )


def customers_without_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys that own no account row."""
    return quality.keys_without_children(
        tables.read_customers(spark, folder), tables.read_accounts(spark, folder)
    )


def customers_without_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys that have no address row."""
    return quality.keys_without_children(
        tables.read_customers(spark, folder), tables.read_addresses(spark, folder)
    )


def duplicate_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys on several rows, with the number of distinct name versions."""
    return quality.repeated_keys(tables.read_customers(spark, folder), "customerId", ["forename", "surname"])


def duplicate_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Account keys on several rows, with the number of distinct versions."""
    return quality.repeated_keys(tables.read_accounts(spark, folder), "accountId", ["customerId", "balance"])


def duplicate_address_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Address keys on several rows, with the number of distinct versions."""
    return quality.repeated_keys(tables.read_addresses(spark, folder), "addressId", ["customerId", "address"])


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per real customer, with accounts counted once and in their latest version."""
    return master.customer_master(
        tables.read_customers_with_position(spark, folder), tables.read_accounts_with_position(spark, folder)
    )


def households(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with its household: all who share an address, directly or through others."""
    return groups.households(
        spark,
        tables.read_customers(spark, folder),
        tables.read_accounts(spark, folder),
        tables.read_addresses(spark, folder),
    )


def screen_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the CSV drop who probably exist already under another key, by their names."""
    new = csv_lines.csv_records(tables.read_csv_lines(spark, folder), "customers")
    return screening.screen_new_customers(new, tables.read_customers(spark, folder))


def near_miss_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that match a customer only after trimming blanks and ignoring case."""
    return quality.near_miss_keys(
        tables.read_customers(spark, folder),
        tables.read_accounts(spark, folder),
        tables.read_addresses(spark, folder),
    )


def summary_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken law of the account summary built from the folder's tables."""
    return quality.summary_violations(account_summary(spark, folder))


# --- reports and profiles ------------------------------------------------------------


def balance_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, accounts and total balance per country of valid addresses."""
    return reports.balance_by_country(
        tables.read_customers(spark, folder),
        tables.read_accounts(spark, folder),
        tables.read_addresses(spark, folder),
    )


def customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Valid known address rows and distinct customers per city and country."""
    return reports.customers_per_city(tables.read_customers(spark, folder), tables.read_addresses(spark, folder))


def approx_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known customers with a valid address per country."""
    return reports.approx_customers_per_country(
        tables.read_customers(spark, folder), tables.read_addresses(spark, folder)
    )


def top_customers_by_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the largest total balance."""
    return reports.top_customers_by_balance(tables.read_customers(spark, folder), tables.read_accounts(spark, folder))


def accounts_per_customer_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows per number of accounts."""
    return reports.accounts_per_customer_histogram(
        tables.read_customers(spark, folder), tables.read_accounts(spark, folder)
    )


def heaviest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty holder keys with the most account rows and their share."""
    return reports.heaviest_keys(tables.read_accounts(spark, folder))


def largest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customer keys whose documents would hold the most nested elements."""
    return reports.largest_documents(
        tables.read_customers(spark, folder),
        tables.read_accounts(spark, folder),
        tables.read_addresses(spark, folder),
    )


def balance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of all non-NULL balances."""
    return reports.balance_quantiles_approx(tables.read_accounts(spark, folder))


def _record_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        tables.CUSTOMER_TABLE: tables.read_customers(spark, folder),
        tables.ACCOUNT_TABLE: tables.read_accounts(spark, folder),
        tables.ADDRESS_TABLE: tables.read_addresses(spark, folder),
    }


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows, NULLs and distinct values of every record-table column."""
    return profile.profile_tables(_record_tables(spark, folder))


def approx_input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile with estimated distinct counts, one pass per table."""
    return profile.profile_tables(_record_tables(spark, folder), approximate=True)


# --- the CSV drop ----------------------------------------------------------------------


def _csv_folders(spark: SparkSession, folder: str, job: str) -> csv_pipeline.CsvFolders:
    # Users look for the rejected lines in the job's own folder; only this run's result reads the parsed ones.
    rejected = job_folder(spark, job, folder) + "/rejected_lines"
    return csv_pipeline.CsvFolders(parsed=run_folder(spark, job) + "/parsed_lines", rejected=rejected)


def _csv_scan(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    lines = tables.read_csv_lines(spark, folder)
    stored = csv_pipeline.stage_csv_lines(lines, [kind], _csv_folders(spark, folder, f"csv_scan_{kind}"))
    return csv_lines.records_of_kind(stored, kind)


def csv_scan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer CSV lines bound by header name; rejected lines are quarantined."""
    return _csv_scan(spark, folder, "customers")


def csv_scan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account CSV lines with a strict bigint balance; rejected lines are quarantined."""
    return _csv_scan(spark, folder, "accounts")


def csv_scan_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address CSV lines with the raw address text; rejected lines are quarantined."""
    return _csv_scan(spark, folder, "addresses")


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected CSV data line of the three kinds, with the reason."""
    return csv_lines.rejected_lines(tables.read_csv_lines(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file: whether its header has every required column of its kind."""
    return csv_lines.header_report(tables.read_csv_lines(spark, folder))


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file and column, the type that value-based inference would give."""
    return csv_lines.infer_column_types(tables.read_csv_lines(spark, folder))


def account_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Account summary built from the accepted customer and account CSV lines."""
    csv_folders = _csv_folders(spark, folder, "account_summary_csv")
    return csv_pipeline.account_summary_from_csv(tables.read_csv_lines(spark, folder), csv_folders)


def publish_documents_csv(spark: SparkSession, folder: str) -> DataFrame:
    """From the CSV drop: quarantine bad lines, then publish leniently."""
    root = job_folder(spark, "publish_documents_csv", folder)
    folders = publish.PublishFolders(
        summary=f"{root}/summary", document=f"{root}/document", invalid_addresses=f"{root}/invalid_addresses"
    )
    csv_folders = _csv_folders(spark, folder, "publish_documents_csv")
    return csv_pipeline.publish_documents_from_csv(tables.read_csv_lines(spark, folder), csv_folders, folders)


# --- substring key matching and stored-order arrays ------------------------------------


def nest_join_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct customer key, every account whose key contains it."""
    return contains.contained_account_arrays(tables.read_customers(spark, folder), tables.read_accounts(spark, folder))


def account_summary_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Account summary with substring-matched arrays and exact statistics."""
    return contains.account_summary_contains(tables.read_customers(spark, folder), tables.read_accounts(spark, folder))


def customer_document_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient document from the stored substring-mode summary, addresses matched by substring."""
    stored = _stored_summary(spark, folder, "customer_document_contains", account_summary_contains(spark, folder))
    return contains.customer_document_contains(stored, tables.read_addresses(spark, folder))


def contains_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows substring matching gives to a customer whose key is not theirs."""
    return contains.contains_leakage(tables.read_customers(spark, folder), tables.read_accounts(spark, folder))


def account_summary_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Account summary whose arrays follow the stored order of the account rows."""
    return summary.account_summary_file_order(
        tables.read_customers(spark, folder), tables.read_accounts_with_position(spark, folder)
    )


def customer_document_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient document from the stored file-order summary; addresses in stored order."""
    stored = _stored_summary(
        spark, folder, "customer_document_file_order", account_summary_file_order(spark, folder)
    )
    return document.customer_document_file_order(stored, tables.read_addresses_with_position(spark, folder))


# --- streams ---------------------------------------------------------------------------


# Layout version of the streaming state; a new layout starts from fresh state folders.
STREAM_STATE_VERSION = "v4"


def _stream_folders(spark: SparkSession, folder: str, job: str, quarantine: bool = False):
    root = job_folder(spark, f"{job}/{STREAM_STATE_VERSION}", folder)
    return incremental.StreamFolders(
        checkpoint=f"{root}/checkpoint",
        output=f"{root}/output",
        quarantine=f"{root}/quarantine" if quarantine else None,
    )


def _table_stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    # A pattern that only the exact name meets, because a stream takes a single file only by pattern.
    path = tables.table_path(folder, table)
    # The stream takes its schema as given and would fill a missing column with NULL, so the stored one is checked.
    schemas.conform(spark.read.parquet(path), schema)
    return incremental.read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def account_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per holder key kept current over the account rows as a stream."""
    folders = _stream_folders(spark, folder, "account_stats_stream")
    stream = _table_stream(spark, folder, tables.ACCOUNT_TABLE, schemas.ACCOUNT)
    incremental.start_account_stats(stream, folders).awaitTermination()
    return incremental.current_account_stats(spark, folders)


def account_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The account summary kept current over the account rows as a stream."""
    folders = _stream_folders(spark, folder, "account_summary_stream")
    stream = _table_stream(spark, folder, tables.ACCOUNT_TABLE, schemas.ACCOUNT)
    incremental.start_account_summary(stream, folders).awaitTermination()
    return incremental.current_account_summary(tables.read_customers(spark, folder), folders)


def address_validation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed valid addresses of the address rows as a stream; invalid ones quarantined."""
    folders = _stream_folders(spark, folder, "address_validation_stream", quarantine=True)
    stream = _table_stream(spark, folder, tables.ADDRESS_TABLE, schemas.RAW_ADDRESS)
    incremental.start_address_validation(stream, folders).awaitTermination()
    return incremental.read_batches(spark, folders.output, schemas.ADDRESS)


def customer_document_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The lenient document kept current over the address rows as a stream."""
    folders = _stream_folders(spark, folder, "customer_document_stream")
    stored = _stored_summary(spark, folder, "customer_document_stream", account_summary(spark, folder))
    stream = _table_stream(spark, folder, tables.ADDRESS_TABLE, schemas.RAW_ADDRESS)
    incremental.start_customer_document(stream, folders).awaitTermination()
    return incremental.current_customer_document(stored, folders)

