"""Packs documents into fixed-length token sequences that each hold the target mixture of sources.

Every source is a queue of tokens, and each sequence takes from all queues by
their shares. What a queue is owed in fractions of a token is carried over the
whole run of sequences: the tokens that are left over are dealt one by one,
spread evenly, until every queue is used up. Which sequence a token goes to follows from its
place in its queue alone, by whole-number arithmetic. So tasks cut their own
documents, and no tokens move between them. Only the last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, lru_cache
from math import gcd
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.tokens import encode, encoding, id_type
from ratelake.operators.joins import per_document
from ratelake.session import bound_text_batches, materialize

END_ID = 1
# Ids that leave a task together.
IDS_AT_ONCE = 2_000_000


class Stretch(NamedTuple):
    """What a queue gives to a run of sequences; all queues in it end together."""

    start: int  # the queue's tokens before
    tokens: int
    first: int  # the first sequence
    sequences: int
    offset: int  # tokens that each sequence gets from the queues before, apart from those dealt singly
    dealt: int  # tokens dealt singly by the queues before


STRETCH_SCHEMA = "start long, tokens long, first long, sequences long, offset long, dealt long"


def _floor_sum(n: int, m: int, a: int, b: int) -> int:
    """The sum of (a * i + b) // m for i below n."""
    total = 0
    while n:
        total += n * (n - 1) // 2 * (a // m) + n * (b // m)
        a, b = a % m, b % m
        last = a * n + b
        n, b, m, a = last // m, last % m, a, m
        if not m:
            break
    return total


@cache
def _stride(sequences: int) -> tuple[int, int]:
    """A step that visits all sequences once, far from its last few visits each time, and its inverse."""
    step = int(sequences * 0.618)
    while gcd(step, sequences) != 1:
        step += 1
    return step, pow(step, -1, sequences)


def _dealt_before(sequence: int, count: int, sequences: int) -> int:
    """How many of the first ``count`` single tokens go to sequences before ``sequence``; number i goes to i steps."""
    step, _ = _stride(sequences)
    return _steps_summed(count, sequences) - _floor_sum(count, sequences, step, sequences - sequence)


@lru_cache(10_000)
def _steps_summed(count: int, sequences: int) -> int:
    return _floor_sum(count, sequences, _stride(sequences)[0], sequences)


def _holder(stretch: Stretch, place: int) -> tuple[int, int]:
    """The sequence that holds a place of a stretch, and the queue's tokens in earlier ones."""
    sequences, (each, extra) = stretch.sequences, divmod(stretch.tokens, stretch.sequences)

    def before(sequence: int) -> int:
        if not extra:
            return sequence * each
        single = _dealt_before(sequence, stretch.dealt + extra, sequences) - _dealt_before(sequence, stretch.dealt, sequences)
        return sequence * each + single

    # Single tokens are spread so evenly that the place almost tells the sequence.
    low, width = place * sequences // stretch.tokens, 1
    while (held := before(low)) > place:
        low, width = max(0, low - width), 2 * width
    high, width = low + 1, 1
    while high < sequences and (above := before(high)) <= place:
        low, held, high, width = high, above, min(sequences, high + width), 2 * width
    while high - low > 1:
        middle = (low + high) // 2
        if (found := before(middle)) <= place:
            low, held = middle, found
        else:
            high = middle
    return low, held


def cuts(stretch: Stretch, at: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequences, offsets, lengths) of the pieces of ``count`` tokens from place ``at`` of a stretch."""
    sequences, (each, extra) = stretch.sequences, divmod(stretch.tokens, stretch.sequences)
    step, back = _stride(sequences)
    low, held = _holder(stretch, at)
    wanted = count + at - held
    span = wanted * sequences // stretch.tokens + 2
    while True:
        if each or span <= extra:
            found = np.arange(low, min(low + span, sequences))
        else:
            # Few tokens over many sequences: look at the tokens instead.
            found = np.sort((stretch.dealt % sequences * step + np.arange(extra) * step) % sequences)
            found = found[found >= low][:wanted]
        # The number of the first single token that goes to each sequence; others follow after every round.
        turn = (low * back % sequences + (found - low) * back) % sequences
        others = np.maximum(0, -((turn - stretch.dealt) // sequences))
        sizes = each - others + np.maximum(0, -((turn - stretch.dealt - extra) // sequences))
        upto = np.cumsum(sizes)
        if upto[-1] >= wanted:
            break
        span *= 2
    last = int(np.searchsorted(upto, wanted)) + 1
    found, offsets, sizes = found[:last], stretch.offset + others[:last], sizes[:last]
    sizes[-1] -= upto[last - 1] - wanted
    offsets[0] += at - held
    sizes[0] -= at - held
    if not each:
        found, offsets, sizes = found[sizes > 0], offsets[sizes > 0], sizes[sizes > 0]
    return stretch.first + found, offsets, sizes


def weighted_amounts(tokens: list[int], weights: list[float], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(sequences, tokens of each queue) for each run of sequences, until what is left fills none.

    A run ends when a queue can't give its share any more; the others then share the room.
    """
    left, weights = np.array(tokens, np.int64), np.array(weights, float)
    while left.sum() >= length:
        share = np.where(left > 0, weights, 0.0)
        share /= share.sum()
        able = left > 0
        runs = max(1, int((left[able] / (share[able] * length)).min()))
        room = runs * length
        given = np.minimum(left, np.floor(share * room).astype(np.int64))
        while gap := room - int(given.sum()):
            able = np.flatnonzero(given < left)
            wanted = np.floor(gap * share[able] / share[able].sum()).astype(np.int64)
            if not wanted.any():
                wanted[np.argsort(-share[able], kind="stable")[:gap]] = 1
            given[able] = np.minimum(left[able], given[able] + wanted)
        yield runs, given
        left -= given


def _stretches(queues: DataFrame, first: int, sequences: Column, start: Column, tokens: Column) -> DataFrame:
    """A row per queue for a run of sequences in which all give ``tokens`` of theirs."""
    before = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    each, extra = F.floor(tokens / sequences), tokens % sequences
    return queues.where(sequences > 0).select(
        "source", start.alias("start"), tokens.alias("tokens"), F.lit(first).alias("first"), sequences.alias("sequences"),
        F.coalesce(F.sum(each).over(before), F.lit(0)).alias("offset"), F.coalesce(F.sum(extra).over(before), F.lit(0)).alias("dealt"),
    )


def schedule(totals: DataFrame, length: int, weights: dict[str, float] | None = None) -> DataFrame:
    """Rows (source, stretches) that place every token of queues given as rows (source, tokens)."""
    spark, first, rows = totals.sparkSession, 0, []
    named = {name: weight for name, weight in (weights or {}).items() if weight > 0}
    held = dict(totals.where(F.col("source").isin(list(named))).collect()) if named else {}
    given = dict.fromkeys(held, 0)
    for sequences, amounts in weighted_amounts(list(held.values()), [named[name] for name in held], length):
        offset = dealt = 0
        for name, tokens in zip(held, amounts.tolist()):
            if tokens:
                rows.append((name, given[name], tokens, first, sequences, offset, dealt))
                given[name] += tokens
                offset, dealt = offset + tokens // sequences, dealt + tokens % sequences
        first += sequences
    # All other queues, and what is left of these, come after and end together; what does not fill a sequence goes to a last one.
    used = F.coalesce(F.create_map(*[F.lit(x) for pair in given.items() for x in pair])[F.col("source")], F.lit(0)) if given else F.lit(0)
    rest = totals.select("source", (F.col("tokens") - used).alias("tokens"), used.cast("long").alias("used"))
    total = rest.agg(F.sum("tokens")).first()[0] or 0
    full, over = divmod(total, length)
    upto = F.sum("tokens").over(Window.orderBy("source"))
    last = F.expr(f"upto * {over} div {max(total, 1)} - (upto - tokens) * {over} div {max(total, 1)}")
    queues = rest.withColumn("upto", upto).select("source", "tokens", "used", last.alias("last"))
    most = F.col("tokens") - F.col("last")
    stretches = _stretches(queues, first, F.lit(full), F.col("used"), most).union(
        _stretches(queues, first + full, F.lit(1), F.col("used") + most, F.col("last"))
    ).union(spark.createDataFrame(rows, f"source string, {STRETCH_SCHEMA}"))
    stretch = F.struct(*Stretch._fields)
    return stretches.where("tokens > 0").groupBy("source").agg(F.sort_array(F.collect_list(stretch)).alias("stretches"))


def pack(
    docs: DataFrame, ranks_file: str, length: int = 2048, weights: dict[str, float] | None = None
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: doc_id, start (the document's ids before it), length, ids (unsigned
    32-bit little-endian), doc_tokens, sequence_id, offset. Every document ends
    with id 1; null and empty texts hold only that. ``weights`` gives sources
    their target shares, and sources without one come after them; without it each has its share of all tokens, so that
    all queues end together. A null source is a source of its own. Rows without
    a doc_id and repeated rows are packed like others; other columns are not
    read. ``ranks_file`` must exist at the same path on every executor.
    """
    texts = bound_text_batches(docs).select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text"))

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = encoding(ranks_file)
        kind = id_type(vocabulary)
        task, reached = TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for doc_id, source, text in batch.itertuples(index=False):
                source = None if pd.isna(source) else source
                ids = encode(vocabulary, text) + [END_ID]
                at = reached.get(source, 0)
                rows.append((doc_id, task, source, at, len(ids), np.array(ids, kind).tobytes()))
                reached[source] = at + len(ids)
            yield pd.DataFrame(rows, columns=["doc_id", "task", "source", "at", "count", "ids"]).astype({"doc_id": "Int64"})

    stored = materialize(
        texts.select("doc_id", "source", "text").mapInPandas(
            tokenize, "doc_id long, task int, source string, at long, count long, ids binary"
        )
    )
    sizes = materialize(stored.groupBy("source", "task").agg(F.sum("count").alias("count")))
    before = F.sum("count").over(Window.partitionBy("source").orderBy("task")) - F.col("count")
    plan = schedule(sizes.groupBy("source").agg(F.sum("count").alias("tokens")), length, weights)
    starts = sizes.select("source", "task", before.alias("before")).join(
        plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).select("_source", F.col("task").alias("_task"), "before", "stretches")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = id_type(encoding(ranks_file))
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, at, count, ids, stretches in batch.itertuples(index=False):
                ids, start = np.frombuffer(ids, kind).astype("<u4"), 0
                for stretch in (Stretch(**fields) for fields in stretches):
                    place = at + start - stretch.start
                    if start < count and place < stretch.tokens:
                        for sequence, offset, size in zip(*map(np.ndarray.tolist, cuts(stretch, place, min(count - start, stretch.tokens - place)))):
                            rows.append((doc_id, start, size, ids[start : start + size].tobytes(), count, sequence, offset))
                            start += size
                held += count
                if held >= IDS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("task") == F.col("_task"))
    return (
        stored.join(per_document(materialize(starts)), same)
        .select("doc_id", (F.col("at") + F.col("before")).alias("at"), "count", "ids", "stretches")
        .mapInPandas(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )


def pack_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
