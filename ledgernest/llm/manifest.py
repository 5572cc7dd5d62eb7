"""A hash tree over a dataset's rows, and a proof for every row that it belongs to the dataset.

Each source of rows is a tree of its own, and the trees' roots are the leaves
of the tree that gives the dataset's root. An inner node is the digest of up to
``ARITY`` consecutive nodes below it. Digests are SHA-256, hashed as lowercase
hex text and stored as bytes.

Proofs are made for partitions of thousands of consecutive leaves at once. A
partition works out which nodes outside it its proofs need, without repeats,
fetches those once, derives the nodes inside it from its own leaves and cuts
every leaf's proof from the two.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgernest.operators.joins import broadcast_if_small
from ledgernest.operators.positions import with_positions
from ledgernest.sources.workspace import run_folder

ARITY = 16
# Levels that a partition derives from its own leaves, of which it has ARITY**INNER.
INNER = 3

PROOFS = "leaf binary, subroot binary, root binary, proof_sha256 binary, folded_root binary"
TOP = ""


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values: ``-`` for a null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return digest(F.concat(*fields))


def _depth(count: Column) -> Column:
    """Levels above a tree's leaves: how often ``count`` nodes come together until one is left."""
    return F.size(F.filter(F.array(*[F.lit(ARITY**k) for k in range(15)]), lambda power: power < count)).alias("depth")


def _parents(nodes: DataFrame, level: int, *carry: str) -> DataFrame:
    """The nodes at ``level`` from those below it; a node that is alone in its tree already stays as it is."""
    run = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
    joined = nodes.groupBy("tree", "depth", *carry, F.floor(F.col("position") / ARITY).alias("position")).agg(run.alias("run"))
    text = F.array_join(F.transform("run", lambda x: F.lower(F.hex(x))), "")
    node = F.when(F.col("depth") >= level, digest(text)).otherwise(F.col("run")[0])
    return joined.select("tree", "depth", *carry, "position", node.alias("digest"))


def _climb(spark: SparkSession, nodes: DataFrame, level: int, folder: str) -> DataFrame:
    """All nodes from ``level``, where ``nodes`` are, up to the roots: tree, depth, level, position, digest."""
    highest = nodes.agg(F.max("depth")).first()[0] or 0
    paths = []
    for at in range(level, max(highest, level) + 1):
        nodes = nodes if at == level else _parents(nodes, at)
        # Each level is a sixteenth of the one below it; stored, so that it is made once.
        nodes.write.parquet(f"{folder}/{at}")
        nodes = spark.read.parquet(f"{folder}/{at}")
        paths.append(nodes.withColumn("level", F.lit(at)))
    above = paths[0]
    for nodes in paths[1:]:
        above = above.unionByName(nodes)
    return above


def _missing(partitions: DataFrame, level: int, depth: str, position: str, tree: Column) -> DataFrame:
    """The coordinates of the nodes that share a run with an ancestor of each partition, from ``level`` up.

    ``position`` is the place of the partition's own node at ``level``.
    """
    levels = F.when(F.col(depth) > level, F.sequence(F.lit(level), F.col(depth) - 1))
    own = F.floor(F.col(position) / F.pow(F.lit(float(ARITY)), F.col("level") - level)).cast("long")
    each = partitions.select("partition", tree.alias("tree"), position, F.explode(levels).alias("level"))
    first = F.col("own") - F.col("own") % ARITY
    siblings = F.explode(F.sequence(first, first + ARITY - 1)).alias("position")
    spread = each.withColumn("own", own).select("partition", "tree", "level", "own", siblings)
    return spread.where("position != own").select("partition", "tree", "level", "position")


def _folded(node: str, place: int, runs: list[list[str]]) -> str:
    """The root from a node's digest, its place and its siblings, level by level."""
    for siblings in runs:
        at = place % ARITY
        node = sha256("".join([*siblings[:at], node, *siblings[at:]]).encode()).hexdigest()
        place //= ARITY
    return node


def _prove(leaves: pa.Table, outside: pa.Table, partition_levels: int) -> pa.Table:
    """The proofs of one partition's leaves, with the nodes fetched from ``outside`` it."""
    leaves = leaves.sort_by("position")
    context = outside.to_pylist()[0]
    inner = min(partition_levels, context["depth"])
    own = [x.hex() for x in leaves["digest"].to_pylist()]
    levels = [own]
    for _ in range(inner):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])

    fetched: dict = {}
    for node in sorted(context["nodes"], key=lambda x: (x["top"], x["level"], x["position"])):
        fetched.setdefault((node["top"], node["level"]), []).append(node["digest"].hex())
    in_tree = [fetched.get((False, level), []) for level in range(partition_levels, context["depth"])]
    above = [fetched.get((True, level), []) for level in range(context["top_depth"])]
    shared = "".join(x for run in [*in_tree, *above] for x in run)
    block = leaves["position"][0].as_py() // ARITY**partition_levels
    subroot = _folded(levels[-1][0], block, in_tree)
    root = _folded(subroot, context["top_position"], above)

    proofs, folded = [], []
    for i, received in enumerate(leaves["received"].to_pylist()):
        place, runs = i, []
        for level in levels[:inner]:
            start = place - place % ARITY
            runs.append(level[start:place] + level[place + 1 : start + ARITY])
            place //= ARITY
        proofs.append(sha256(("".join(x for run in runs for x in run) + shared).encode()).digest())
        node = _folded(received.hex() if received else own[i], i, runs)
        folded.append(bytes.fromhex(_folded(_folded(node, block, in_tree), context["top_position"], above)))
    same = [pa.array([bytes.fromhex(x)] * len(own), pa.binary()) for x in (subroot, root)]
    columns = [leaves["doc_id"], leaves["digest"], *same, pa.array(proofs, pa.binary()), pa.array(folded, pa.binary())]
    return pa.Table.from_arrays(columns, ["doc_id", *(x.split()[0] for x in PROOFS.split(", "))])


def manifest_proofs(spark: SparkSession, leaves: DataFrame, inner: int = INNER) -> DataFrame:
    """Every leaf's proof, and the root that follows from what was received in its place.

    ``leaves`` has ``doc_id``, ``source`` (which tree the row belongs to),
    ``leaf`` (see :func:`leaf_digest`) and ``received``, the leaf made from the
    row as it arrived, null if it isn't in question. Leaves stand by doc_id,
    then digest, nulls first; sources by their UTF-8 bytes, null first.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``,
    ``proof_sha256`` (the digest of the leaf's siblings up to the root) and
    ``folded_root``, which is ``root`` exactly when the row arrived unchanged.
    Partitions hold the leaves below one node ``inner`` levels up.
    No leaves give no rows.
    """
    folder = run_folder(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "received")
    placed = with_positions(spark, rows, ["tree"], ["doc_id", "digest"])
    depths = broadcast_if_small(placed.groupBy("tree").agg(_depth(F.count("*"))))
    block = F.floor(F.col("position") / ARITY**inner).alias("block")

    # Once a partition's leaves are together, its inner levels need no further shuffle.
    nodes = placed.select("tree", "position", "digest", block).join(depths, "tree").repartition("tree", "block")
    for level in range(1, inner + 1):
        nodes = _parents(nodes, level, "block")
    trees = _climb(spark, nodes.drop("block"), inner, f"{folder}/trees")
    subroots = trees.where(F.col("level") == F.greatest("depth", F.lit(inner))).select(F.lit(TOP).alias("top"), "tree", "digest")
    ordered = with_positions(spark, subroots, ["top"], ["tree"])
    top_depth = spark.range(1).select(_depth(F.lit(ordered.count()))).first()[0]
    tops = ordered.select(F.col("top").alias("tree"), F.lit(top_depth).alias("depth"), "position", "digest")
    upper = _climb(spark, tops, 0, f"{folder}/top")

    own = ordered.select("tree", F.col("position").alias("top_position"))
    partitions = trees.where(F.col("level") == inner).select("tree", "depth", F.col("position").alias("block")).join(own, "tree")
    partitions = partitions.withColumns({"partition": F.struct("tree", "block"), "top_depth": F.lit(top_depth)})
    wanted = _missing(partitions, inner, "depth", "block", F.col("tree")).unionByName(
        _missing(partitions, 0, "top_depth", "top_position", F.lit(TOP))
    )
    there = trees.unionByName(upper).select("tree", "level", "position", "digest")
    node = F.struct((F.col("tree") == TOP).alias("top"), "level", "position", "digest")
    fetched = wanted.join(there, ["tree", "level", "position"]).groupBy("partition").agg(F.collect_list(node).alias("nodes"))
    none = F.array().cast(fetched.schema["nodes"].dataType)
    outside = partitions.join(fetched, "partition", "left").select(
        "tree", "block", "depth", "top_position", "top_depth", F.coalesce("nodes", none).alias("nodes")
    )
    kind = leaves.schema["doc_id"].dataType.simpleString()

    def prove(own: pa.Table, others: pa.Table) -> pa.Table:
        return _prove(own, others, inner)

    grouped = placed.select("*", block).groupBy("tree", "block")
    return grouped.cogroup(outside.groupBy("tree", "block")).applyInArrow(prove, f"doc_id {kind}, {PROOFS}")
