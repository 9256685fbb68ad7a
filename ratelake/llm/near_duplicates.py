"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Fingerprints that differ in at most ``radius`` of their 64 bits link their
documents. The bits are cut into ``radius + 2`` blocks; two linked fingerprints
agree in at least two whole blocks, so they meet in the shard of that pair of
blocks and of the bits there. Each shard holds its fingerprints in a BK-tree:
a child hangs on its parent by their integer distance, and a search follows
only the edges within the radius. A shard over ``SHARD_ROWS`` fingerprints is
split into several trees, each of which is sent all fingerprints of the shard
as queries. Tasks return a spanning forest of the links they find, never all
pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.components import connected_components
from ratelake.llm.words import shingle_hashes, utf8
from ratelake.session import bound_text_batches, materialize

BITS = 64
# Most fingerprints in one tree: half a megabyte with its links.
SHARD_ROWS = 16_384
# Rows that one call of the search handles together, and the (query, node) pairs it holds at once.
BIN_ROWS = 131_072
PAIRS_AT_ONCE = 4_000_000
# A hot shard is one row of two numbers; so many of them take a few megabytes.
HOT_BROADCAST_ROWS = 100_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if it is set in over half of the shingle hashes; no words give 0."""
    hashes = shingle_hashes(utf8(text).lower().split(), shingle_words)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


class BkForest:
    """BK-trees over many shards at once, as sorted arrays.

    ``values[i]`` belongs to the tree of ``shards[i]``. Levels are built
    together: the first value of each group becomes a node, and the others go
    on to the group of their distance to it.
    """

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        self.values = values
        rest, group = np.arange(len(values)), shards.astype(np.int64)
        edges, nodes = [], []
        self.shards = self.roots = np.zeros(0, np.int64)
        while len(rest):
            order = np.argsort(group, kind="stable")
            rest, group = rest[order], group[order]
            first = np.concatenate(([True], group[1:] != group[:-1]))
            heads = rest[first]
            if nodes:
                edges.append(group[first])
            else:
                self.shards, self.roots = group[first], heads
            nodes.append(heads)
            parent = heads[np.cumsum(first) - 1][~first]
            rest = rest[~first]
            group = parent * (BITS + 1) + np.bitwise_count(values[rest] ^ values[parent])
        edge = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        node = np.concatenate(nodes[1:]) if edges else edge
        order = np.argsort(edge)
        self.edge, self.node = edge[order], node[order]

    def search(self, shards: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per tree level, the positions of queries and of tree values within ``radius`` of each other."""
        at = np.searchsorted(self.shards, shards)
        known = at < len(self.shards)
        known[known] = self.shards[at[known]] == shards[known]
        query, node = np.flatnonzero(known), self.roots[at[known]]
        while len(query):
            apart = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            lo = np.searchsorted(self.edge, node * (BITS + 1) + np.maximum(apart - radius, 0))
            hi = np.searchsorted(self.edge, node * (BITS + 1) + np.minimum(apart + radius, BITS), "right")
            many = hi - lo
            start = np.repeat(lo - (np.cumsum(many) - many), many)
            node, query = self.node[start + np.arange(len(start))], np.repeat(query, many)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label among them, in place."""
    while True:
        x, y = labels[a], labels[b]
        if not (apart := x != y).any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (jumped := labels[labels] != labels).any():
            labels[jumped] = labels[labels[jumped]]


def linked_values(shards: np.ndarray, values: np.ndarray, member: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between values of the same shard, as (value, smallest linked value)."""
    distinct, place = np.unique(values, return_inverse=True)
    labels = np.arange(len(distinct))
    forest, owner = BkForest(shards[member], values[member]), place[member]
    tree_rows = np.bincount(np.searchsorted(forest.shards, shards[member]), minlength=len(forest.shards) + 1)
    load = np.cumsum(tree_rows[np.searchsorted(forest.shards, shards)])
    cuts = np.searchsorted(load, np.arange(0, load[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE), "right") if len(load) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        for query, node in forest.search(shards[a:b], values[a:b], radius):
            _merge(labels, place[a:b][query], owner[node])
    moved = labels != np.arange(len(distinct))
    return distinct[moved], distinct[labels[moved]]


def _shards(prints: DataFrame, radius: int) -> DataFrame:
    """Rows (shard, fp): each fingerprint under every pair of its blocks, told apart by the pair and its bits."""
    count = radius + 2
    edges = [BITS * i // count for i in range(count + 1)]
    block = [f"(shiftrightunsigned(fp, {a}) & {(1 << (b - a)) - 1}L)" for a, b in zip(edges, edges[1:], strict=False)]
    keys = [f"xxhash64({n}, {block[i]}, {block[j]})" for n, (i, j) in enumerate(combinations(range(count), 2))]
    return prints.select(F.expr(f"explode(array({', '.join(keys)}))").alias("shard"), "fp")


def similar_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) between the distinct fingerprints ``fp`` (long), enough to connect all within ``radius`` bits."""
    sharded = _shards(prints, radius)
    hot = materialize(sharded.groupBy("shard").count().where(F.col("count") > SHARD_ROWS))
    many = hot.count()
    trees = F.coalesce(F.ceil(F.col("count") / SHARD_ROWS), F.lit(1)).cast("int")
    spread = sharded.join(F.broadcast(hot) if many <= HOT_BROADCAST_ROWS else hot, "shard", "left").select(
        "shard", "fp", trees.alias("trees")
    ).select("shard", "fp", "trees", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
    bins = max(1, prints.count() * (radius + 2) * (radius + 1) // 2 // BIN_ROWS)
    rows = spread.select(
        F.xxhash64("shard", "tree").alias("shard"),
        "fp",
        (F.pmod(F.xxhash64("fp"), "trees") == F.col("tree")).alias("member"),
    ).withColumn("bin", F.pmod(F.xxhash64("shard"), F.lit(bins)))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        u, v = linked_values(
            rows["shard"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), rows["member"].to_numpy(), radius
        )
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    return rows.groupBy("bin").applyInPandas(links, "u long, v long")


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, fp) of the documents, and (fp, root, component_id) of their distinct fingerprints."""

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [simhash(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": pd.Series(prints, dtype="int64")})

    rows = materialize(
        bound_text_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInPandas(fingerprints, "doc_id long, fp long")
    )
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_fingerprints(prints.select("fp"), radius))
    placed = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    placed = materialize(placed)
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows, placed.join(least, "root").select("fp", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id among all documents reachable over
    links of at most ``radius`` differing bits, itself included. Texts that are
    null, empty or without words have fingerprint zero and link like any other.
    A row without a doc_id takes part and gets its group's id, or null if no
    row of the group has one. Repeated rows stay repeated. Other columns are
    not read.
    """
    rows, classes = _grouped(docs, shingle_words, radius)
    return rows.join(classes, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents, one per group of near-duplicates: the one with the smallest doc_id.

    All columns stay. Rows that repeat a doc_id count as one document, of which
    one row stays; so does one row of a group in which no row has a doc_id.
    """
    rows, classes = _grouped(docs, shingle_words, radius)
    kept = rows.join(classes, "fp").where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    named = docs.join(kept, docs["doc_id"].cast("long") == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id"])
    nameless = classes.where("component_id is null").select(F.col("fp").alias("_fp"), F.col("root").alias("_root"))
    if nameless.isEmpty():
        return named

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    alone = docs.where(F.col("doc_id").isNull()).withColumn("_fp", fingerprint("text")).join(nameless, "_fp")
    return named.unionByName(alone.dropDuplicates(["_root"]).select(*docs.columns))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
