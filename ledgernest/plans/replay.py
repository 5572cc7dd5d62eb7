"""Putting quarantined addresses back into the published documents once they can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.functions.addresses import with_parsed_address
from ledgernest.operators.address_repairs import repair_addresses
from ledgernest.operators.nesting import ADDRESS_FIELDS
from ledgernest.plans.publish import PublishFolders
from ledgernest.sources.parquet_io import read_parquet
from ledgernest.sources.replacement import finish_replacement, replace_together


def _with_repairs(documents: DataFrame, repaired: DataFrame) -> DataFrame:
    """``documents`` whose empty address elements are filled where ``repaired`` has a text for them."""
    text = repaired.withColumn("address", F.coalesce("repaired", "address"))
    element = F.struct(*ADDRESS_FIELDS)
    # All quarantined rows of a customer: what can't be repaired comes out empty again.
    own = with_parsed_address(text).groupBy("customerId").agg(
        F.collect_list(element).alias("_quarantined"), F.max(F.col("valid")).alias("_repairable")
    )
    own = own.where("_repairable AND customerId IS NOT NULL").drop("_repairable")
    met = documents.join(own, "customerId", "left")
    filled = F.filter("address", lambda x: x["streetNumber"].isNotNull())
    address = F.when(F.col("_quarantined").isNull(), F.col("address")).otherwise(
        F.sort_array(F.concat(filled, F.col("_quarantined")))
    )
    return met.select(*[address.alias(c) if c == "address" else F.col(c) for c in documents.columns])


def replay_quarantined_addresses(
    spark: SparkSession, folders: PublishFolders, addresses: DataFrame, staging: str
) -> DataFrame:
    """Repair the quarantined addresses in the stored documents and take them out of the quarantine.

    ``folders`` are those of a lenient publishing run, ``addresses`` the rows
    that show how countries are usually spelt. Afterwards both folders are as
    if the run had met the repaired texts. ``staging`` is a folder of this job;
    a run that was stopped at any point is completed by the next one with the
    same ``staging``. Returns the documents as stored.
    """
    finish_replacement(spark, staging)
    quarantine = read_parquet(spark, folders.invalid_addresses, schemas.RAW_ADDRESS)
    documents = read_parquet(spark, folders.document)
    repaired = repair_addresses(quarantine, addresses)
    if not repaired.where("repaired IS NOT NULL").isEmpty():
        left = repaired.where("repaired IS NULL").drop("repaired")
        tables = {folders.document: _with_repairs(documents, repaired), folders.invalid_addresses: left}
        replace_together(spark, tables, staging)
    return read_parquet(spark, folders.document)
