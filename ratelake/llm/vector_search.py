"""Exact top-k search by inner product over sorted lists, without random access.

Every vector component has a list of all rows, sorted by their value there. A
query reads its lists in stretches, each from the end that scores highest for
it. A row's score so far is what the entries read have shown. For the lists
where the row has not come up, its lower bound takes the list's worst value and
its upper bound the last value read. Rows whose upper bound is below the k-th
best lower bound are out. Reading goes on for the others alone and stops when
both bounds of each are equal: that is its score. No row is ever looked up.

Lists with few high values stop early. Where values are spread evenly, the
scores of the last rows in question show only near the end of the lists.

Rows and queries are split into blocks of bounded size; every block of rows
answers every block of queries, and the best k of each are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.session import materialize

BLOCK_ROWS = 8_192
BLOCK_QUERIES = 8_192
# The first stretch read of every list, and the longest, as parts of its length.
FIRST_STRETCH, LONGEST_STRETCH = 1 / 64, 1 / 8


def sorted_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per component, the places of all rows by rising value there, and those values."""
    columns = np.ascontiguousarray(vectors.T)
    places = np.argsort(columns, axis=1, kind="stable")
    return places, np.take_along_axis(columns, places, axis=1)


def best_rows(places: np.ndarray, values: np.ndarray, query: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(row places, scores, entries read): every row that can be among the k best of ``query``.

    ``others`` tells the rows that take part. Ties for the last place all come back.
    """
    size = places.shape[1]
    # Components that are zero in the query add nothing, so their lists stay unread.
    rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    weights = np.concatenate([query[rising], query[falling]])
    worst = weights * np.concatenate([values[rising, -1], values[falling, 0]])
    low = np.full(size, worst.sum(), dtype=values.dtype)
    hidden = np.ones((len(weights), size), dtype=bool)
    in_question, rows = others, np.flatnonzero(others)
    if not len(weights):
        return rows, low[rows], 0
    longest = max(1, int(size * LONGEST_STRETCH))
    start, length = 0, max(1, int(size * FIRST_STRETCH))
    while True:
        end = min(size, start + length)
        came_up = np.concatenate([places[rising, start:end], places[falling, size - end : size - start]])
        gains = np.concatenate([values[rising, start:end], values[falling, size - end : size - start]])
        gains = gains * weights[:, None] - worst[:, None]
        lists = np.arange(len(weights))[:, None]
        if len(rows) < size / 8:
            lists, at = np.nonzero(in_question[came_up])
            came_up, gains = came_up[lists, at], gains[lists, at]
        hidden[lists, came_up] = False
        np.add.at(low, came_up.ravel(), gains.ravel())
        last_read = weights * np.concatenate([values[rising, end - 1], values[falling, size - end]])
        lower = low[rows]
        bar = np.partition(lower, -k)[-k] if len(rows) > k else lower.min(initial=0)
        # While a row that came up nowhere could still qualify, hardly any other is out.
        if end == size or last_read.sum() < bar or len(rows) <= k or (last_read == worst).all():
            upper = lower + (last_read - worst) @ hidden[:, rows].astype(values.dtype)
            can_qualify = upper >= bar
            rows, lower, upper = rows[can_qualify], lower[can_qualify], upper[can_qualify]
            in_question = np.zeros(size, dtype=bool)
            in_question[rows] = True
            if (lower == upper).all():
                return rows, lower, end * len(weights)
        start, length = end, min(2 * length, longest)


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k rows of highest integer inner product for each query.

    Both tables have vec_id (long) and vector (array of whole numbers). Ties go
    to the smaller vec_id. Rows that share the query's vec_id take no part in
    its answer, nor do vectors of another length, and rows without a vec_id or
    vector take no part at all. A query with fewer than k others gets them all.
    """
    rows = rows.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    row_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1

    def spread(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.select(
            F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.expr(f"explode(sequence(0L, {other_blocks - 1}L))").alias(other), "vec_id", "vector",
        )

    def answer(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(rows) and len(queries):
            vectors, asked = np.stack(rows["vector"]), np.stack(queries["vector"])
            ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0)) * vectors.shape[1]
            # Sums below 2**53 are exact as floats; Python's integers take over beyond.
            kind = np.float64 if largest < 2**53 else object
            vectors, asked = vectors.astype(kind), asked.astype(kind)
            places, values = sorted_lists(vectors)
            for query_id, query in zip(query_ids, asked, strict=True):
                near, scores, _ = best_rows(places, values, query, ids != query_id, k)
                order = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][order], "score": scores[order].astype("int64")}))
        return pd.concat(found)

    blocks = ["length", "row_block", "query_block"]
    left = spread(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*blocks)
    right = spread(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*blocks)
    found = left.cogroup(right).applyInPandas(answer, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector, each component times ``scale`` rounded down; without vectors that are null or hold null, NaN or infinity."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return embeddings.where(finite).select(
        F.col("vec_id").cast("long"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("vector")
    )


def top_k_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    rows = materialize(whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
    return top_k(rows, rows.where("vec_id % 50 = 0"), 5)
