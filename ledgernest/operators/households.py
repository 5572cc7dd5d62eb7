"""Households: customers who share an address, directly or through a chain of others.

Customers and addresses form a graph that shrinks in rounds. In each round every
node joins the neighbour with the smallest hash, and the joined nodes go on as
one. A new hash each time makes the number of nodes fall by a constant factor on
average, so a chain of a million customers takes some twenty rounds. An address
that very many customers share is never expanded into pairs: it takes part
with its smallest hash only, and its customers are mostly one node after the
first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest import schemas
from ledgernest.functions.addresses import with_parsed_address
from ledgernest.functions.aggregates import within_64_bits
from ledgernest.functions.keys import normal_key
from ledgernest.operators.address_parsing import PARSE_ADDRESSES_SQL
from ledgernest.sources.parquet_io import overwrite_parquet
from ledgernest.sources.workspace import run_folder

PLACE_PARTS = ("street", "city", "country")


def customer_places(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """``node, place``: each known customer at each valid address, written alike; one with an empty part is no place."""
    parsed = with_parsed_address(schemas.conform(addresses, schemas.RAW_ADDRESS)).where("valid AND customerId IS NOT NULL")
    parts = [normal_key(F.col(part)).alias(part) for part in PLACE_PARTS]
    named = parsed.select("customerId", "streetNumber", *parts).where(" AND ".join(f"{part} != ''" for part in PLACE_PARTS))
    known = named.join(customers, "customerId", "left_semi")
    return known.select(F.col("customerId").alias("node"), F.struct("streetNumber", *PLACE_PARTS).alias("place")).distinct()


def _shared(members: DataFrame) -> DataFrame:
    """The rows of ``members`` whose place has several nodes."""
    places = members.groupBy("place").agg(F.min("node").alias("_first"), F.max("node").alias("_last"))
    return members.join(places.where("_first != _last").select("place"), "place", "left_semi").select("node", "place")


def linked_groups(spark: SparkSession, members: DataFrame) -> DataFrame:
    """``node, label`` for every node that shares a place; nodes linked by any chain of places have one label.

    ``members`` has the columns ``node`` and ``place``, each pair once. Every
    round is written to the shared folder, so a lost executor costs one round.
    """
    root = run_folder(spark, "linked_groups")
    overwrite_parquet(_shared(members), f"{root}/members-0")
    left = spark.read.parquet(f"{root}/members-0")
    overwrite_parquet(left.select("node", F.col("node").alias("label")).distinct(), f"{root}/labels-0")
    labels, number = spark.read.parquet(f"{root}/labels-0"), 0
    while not left.isEmpty():
        number += 1
        first = F.min(F.struct(F.xxhash64("node", F.lit(number)).alias("order"), "node")).alias("first")
        nearest = left.join(left.groupBy("place").agg(first), "place").groupBy("node").agg(F.min("first")["node"].alias("next"))
        overwrite_parquet(nearest, f"{root}/moves-{number}")
        moves = spark.read.parquet(f"{root}/moves-{number}")
        moved = left.join(moves, "node").select(F.col("next").alias("node"), "place").distinct()
        overwrite_parquet(_shared(moved), f"{root}/members-{number}")
        relabelled = labels.join(moves.withColumnRenamed("node", "label"), "label", "left")
        overwrite_parquet(relabelled.select("node", F.coalesce("next", "label").alias("label")), f"{root}/labels-{number}")
        left, labels = (spark.read.parquet(f"{root}/{name}-{number}") for name in ("members", "labels"))
    return labels


def households(spark: SparkSession, customers: DataFrame, accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per distinct customer key: its household, the number of members and their total balance.

    A household is named after its smallest key. Two addresses are the same when
    they differ only in ASCII case and blanks around a part. Malformed addresses
    and those of unknown customers link nobody. Rows without a key are left out;
    a total beyond 64 bits is an error.
    """
    known = schemas.conform(customers, schemas.CUSTOMER).where("customerId IS NOT NULL").select("customerId").distinct()
    labels = linked_groups(spark, customer_places(known, addresses)).withColumnRenamed("node", "customerId")
    held = schemas.conform(accounts, schemas.ACCOUNT).groupBy("customerId").agg(F.sum(F.col("balance").cast("decimal(19,0)")).alias("held"))
    people = known.join(labels, "customerId", "left").join(held, "customerId", "left")
    people = people.select("customerId", F.coalesce("label", "customerId").alias("label"), "held")
    groups = people.groupBy("label").agg(
        F.min("customerId").alias("household"), F.count("*").alias("members"), F.sum("held").alias("total")
    )
    total = F.coalesce(within_64_bits(F.col("total"), "totalBalance"), F.lit(0)).alias("totalBalance")
    return people.join(groups, "label").select("customerId", "household", "members", total)


_PLACE_SQL = ", ".join(
    rf"translate(trim({part}, e' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS {part}" for part in PLACE_PARTS
)

# Reference result in DuckDB SQL: everyone whom a customer reaches by shared addresses.
HOUSEHOLDS_SQL = f"""
WITH RECURSIVE people AS (SELECT DISTINCT customerId AS c FROM customer_data WHERE customerId IS NOT NULL),
places AS (
    SELECT DISTINCT customerId AS c, streetNumber, {_PLACE_SQL} FROM ({PARSE_ADDRESSES_SQL})
    WHERE valid AND customerId IN (SELECT c FROM people)
),
links AS (
    SELECT DISTINCT a.c AS a, b.c AS b FROM places a JOIN places b USING (streetNumber, street, city, country)
    WHERE a.c != b.c AND street != '' AND city != '' AND country != ''
),
reached AS (SELECT c AS a, c AS b FROM people UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
held AS (SELECT customerId AS c, sum(balance) AS total FROM account_data GROUP BY 1)
SELECT a AS customerId, min(b) AS household, count(*) AS members, CAST(coalesce(sum(total), 0) AS BIGINT) AS totalBalance
FROM reached LEFT JOIN held ON held.c = b GROUP BY a
"""
