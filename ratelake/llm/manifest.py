"""Merkle manifest of a documents table: one root digest for all rows, and a proof for each.

Every row is a leaf. Within a part (a language), leaves stand in the order of
their ids, and every ``FANOUT`` consecutive nodes become one parent until one
node is left; the nodes of all parts, in the order of their names, become the
root in the same way. A parent is built as one row whose slot columns hold its
children: all slots concatenated give its digest, all but one the siblings of
that one. A row with its proof shows on its own whether it belongs to the root.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import per_document
from ratelake.session import materialize

FANOUT = 8
STEPS = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """Hex SHA-256 of the values' UTF-8 bytes, one after the other."""
    return F.sha2(F.concat(*values), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its byte count, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place`` (from 0) and ``width`` (number of nodes) within their ``part``.

    Rows are sorted across all tasks, and only row counts per task and part
    meet in one place, so a part may hold most of the table.
    """
    stored = materialize(nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_at")
    )
    counts = stored.groupBy("part", "_task").agg(F.count("_at").alias("rows"), F.min("_at").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("part").orderBy("_task")) - F.col("rows")
    width = F.sum("rows").over(Window.partitionBy("part"))
    starts = materialize(
        counts.select(F.col("part").alias("_part"), F.col("_task").alias("_in"), (before - F.col("first")).alias("_shift"),
                      width.alias("width"))
    )
    same = F.col("part").eqNullSafe(F.col("_part")) & (F.col("_task") == F.col("_in"))
    return stored.join(per_document(starts), same).withColumn("place", F.col("_at") + F.col("_shift")).drop(
        "_part", "_in", "_task", "_at", "_shift"
    )


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent, with its children (column ``node``) in slot columns; a part's last node passes up as it is."""
    slots = [F.any_value(F.when(F.col("place") % FANOUT == k, F.col("node")), True).alias(f"slot{k}") for k in range(FANOUT)]
    key = F.floor(F.col("place") / FANOUT).alias("place")
    rows = nodes.groupBy("part", key, "width").agg(*slots)
    joined = digest(*[F.coalesce(f"slot{k}.digest", F.lit("")) for k in range(FANOUT)])
    return materialize(rows.withColumn("digest", F.when(F.col("width") > 1, joined).otherwise(F.col("slot0.digest"))))


def _children(parents: DataFrame) -> DataFrame:
    """One row per child: part, place, its node, and its proof, which its parent's continues."""

    def siblings(slots: range) -> Column:
        return F.concat(F.lit(""), *[F.coalesce(f"slot{k}.digest", F.lit("")) for k in slots])

    def proof(k: int) -> Column:
        step = F.array(F.struct(siblings(range(k)).alias("left"), siblings(range(k + 1, FANOUT)).alias("right")))
        return F.when(F.col("width") > 1, F.concat(step, "proof")).otherwise(F.col("proof"))

    slots = [
        F.struct((F.col("place") * FANOUT + k).alias("place"), F.col(f"slot{k}").alias("node"), proof(k).alias("proof"))
        for k in range(FANOUT)
    ]
    return parents.select("part", "top", F.inline(F.array(*slots))).where("node is not null")


def _tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents over numbered ``nodes``, and the one node left of each part."""
    widest = nodes.agg(F.max("width")).first()[0] or 0
    levels = [_parents(nodes)]
    while (widest := -(-widest // FANOUT)) > 1:
        width = F.ceil(F.col("width") / FANOUT).alias("width")
        levels.append(_parents(levels[-1].select("part", "place", width, F.struct("digest").alias("node"))))
    return levels, levels[-1].select("part", "digest")


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with their proofs, from ``tops``: part, top (any value to hand down) and the proof of its last node."""
    known = tops.select("part", F.lit(0).cast("long").alias("place"), "top", "proof")
    for parents in reversed(levels):
        above = known.select(F.col("part").alias("_part"), F.col("place").alias("_place"), "top", "proof")
        same = F.col("part").eqNullSafe(F.col("_part")) & (F.col("place") == F.col("_place"))
        known = _children(parents.join(above, same))
    return known


def prove_rows(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the digests of their part and of the whole table, and their proofs.

    ``leaves`` has the columns part, id, digest, and any others, which are kept.
    Adds subroot, root and proof (in place of columns of these names): per level,
    upwards, the siblings' digests to the left and right of the row's own node. A null part is a part of its own
    and comes first. Rows that share an id, or have none (they come first), are
    ordered by digest. An empty table gives no rows.
    """
    # Sorting reads its input twice, so the digests are stored before.
    kept = F.struct(*[name for name in leaves.columns if name not in ("subroot", "root", "proof")])
    stored = materialize(leaves.select("part", "id", "digest", kept.alias("node")))
    levels, subroots = _tree(_numbered(stored, "id", "digest"))
    parts = subroots.select(F.lit(0).alias("part"), F.col("part").alias("name"), F.struct("digest", F.col("part").alias("name")).alias("node"))
    upper, roots = _tree(_numbered(parts, "name"))
    tops = _proofs(upper, roots.select("part", F.col("digest").alias("top"), F.array().cast(STEPS).alias("proof")))
    tops = tops.select(F.col("node.name").alias("part"), F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    return _proofs(levels, materialize(tops)).select("node.*", "top.*", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to with its proof; it is the table's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def documents_manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof digest of every document, and whether the manifest notices changed letters.

    A third of the documents is checked with its text in lower case, so those
    that hold capitals must fail.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = leaf_digest(*columns, F.col("text"))
    rows = docs.select(
        F.col("lang").alias("part"),
        F.col("doc_id").alias("id"),
        leaf.alias("digest"),
        F.when(changed, leaf_digest(*columns, ascii_lower(F.col("text")))).alias("changed"),
    )
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    proved = prove_rows(rows).withColumn("folded_root", folded_root(F.coalesce("changed", "digest"), F.col("proof")))
    return proved.select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
