"""Scores texts by context-tree weighting over bytes, beside a smoothed word-frequency score.

Each byte is eight binary decisions, a walk down a tree of 255 nodes. Every node
keeps, for every context of up to ``DEPTH`` preceding bytes, how often either
branch followed. Context-tree weighting mixes the Krichevsky-Trofimov estimates
of all depths: a context's weight is the chance that its own counts explain the
data better than those of its longer contexts. Spark adds up the counts and the
evidence depth by depth. A byte 0xFF, which no text holds, stands before and
after each text, so that texts of all lengths share one distribution.

Contexts of a few bytes forget the start of a long word. So each word, with the
byte that ends it, is predicted by two models at once: spelled byte by byte, or
taken whole by its frequency. Their probabilities are mixed with fixed weights,
so the score stays the probability of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.words import utf8
from ratelake.session import materialize

DEPTH = 4
EDGE = 0xFF
# A space is in no word, so its hash can stand for the end of a text.
END = b" "
# The bytes that end a word: white space, and the end of the text.
STOPS = (*range(0x09, 0x0E), 0x20, EDGE)
# Weight of the spelled words in that mixture.
SPELLED = 0.8
# Rows of two numbers that are sent to all tasks at once: word counts, and scores of bytes in their contexts.
WORD_ROWS = 1_000_000
GRAM_ROWS = 4_000_000
# Nodes of the context tree that one task holds.
NODE_ROWS = 1_000_000
# Bytes of text that a task handles together.
BYTES_AT_ONCE = 2_000_000


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of about ``BYTES_AT_ONCE``, each with the place of its first text."""
    first, size = 0, 0
    for place, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE:
            yield first, texts[first : place + 1]
            first, size = place + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end of the texts: its context, the latest byte first, with the byte itself last; and where each text ends."""
    edge = bytes([EDGE]) * DEPTH
    data = np.frombuffer(edge + edge.join(texts) + edge[:1], np.uint8).astype(np.int64)
    gram = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        gram |= data[DEPTH - back : len(data) - back] << (8 * (DEPTH + 1 - back))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    wanted = np.ones(len(gram), bool)
    for between in range(1, DEPTH):
        wanted[(starts + sizes + between)[:-1]] = False
    return gram[wanted], np.cumsum(sizes + 1)


def word_hashes(text: bytes) -> np.ndarray:
    words = [*text.split(), END]
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _counted(values: np.ndarray, kind: int, learn: bool) -> pd.DataFrame:
    found, counts = np.unique(values, return_counts=True)
    return pd.DataFrame({"kind": kind, "key": found, "n": counts * learn, "seen": counts})


def count_corpus(docs: DataFrame) -> DataFrame:
    """Rows (kind, key, n, seen): how often each word (kind 0, by hash) and each byte in its context (kind 1) occurs.

    ``n`` counts the documents to learn from, ``seen`` also those with ``held_out``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for held, rows in batch.groupby("held_out"):
                for _, texts in chunks([utf8(text).lower() for text in rows["text"]]):
                    if not held:
                        yield _counted(np.concatenate([word_hashes(text) for text in texts]), 0, True)
                    yield _counted(grams(texts)[0], 1, not held)

    return (
        docs.select("text", "held_out").mapInPandas(count, "kind int, key long, n long, seen long")
        .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    )


def _log_gamma(x: str) -> str:
    """ln gamma by Stirling's series, moved up by eight so that it holds for small values."""
    product = " * ".join(f"({x} + {i})" for i in range(8))
    y = f"({x} + 8)"
    return f"(({y} - 0.5) * ln({y}) - {y} + 0.9189385332046727 + 1 / (12 * {y}) - 1 / (360 * pow({y}, 3)) - ln({product}))"


def context_tree(byte_counts: DataFrame) -> DataFrame:
    """Rows (depth, cell, odds): the log odds of a 1 at each node, mixed over the depths up to that context's.

    A ``cell`` is a context with a node of its tree in the last byte. From the
    longest contexts up, ``seen`` is the evidence of all counts below a
    context, either from its own estimate or from its longer contexts. On the
    way back down the estimates are mixed by their share in that evidence.
    """
    branches = ", ".join(f"struct({1 << b} | shiftright(key & 255, {8 - b}) as node, shiftright(key, {7 - b}) & 1 as bit)" for b in range(8))
    shorter = F.expr("shiftleft(shiftright(cell, 16), 8) | cell & 255")
    level = (
        byte_counts.select("key", "n", F.expr(f"explode(array({branches}))").alias("step"))
        .select(F.expr("shiftleft(shiftright(key, 8), 8) | step.node").alias("cell"), F.col("step.bit").alias("bit"), "n")
        .groupBy("cell").agg(F.sum(F.expr("n * (1 - bit)")).alias("zeros"), F.sum(F.expr("n * bit")).alias("ones"))
        .withColumn("below", F.lit(None).cast("double"))
    )
    own = f"{_log_gamma('(zeros + 0.5D)')} + {_log_gamma('(ones + 0.5D)')} - {_log_gamma('(zeros + ones + 1D)')} - ln(pi())"
    weight = "case when below is null then 1D else 1 / (1 + exp(least(below - own, 700D))) end"
    seen = "case when below is null then own else greatest(own, below) + ln(1 + exp(-abs(own - below))) - ln(2D) end"
    levels = []
    for _ in range(DEPTH, -1, -1):
        level = level.withColumn("own", F.expr(own))
        level = materialize(level.select("cell", "zeros", "ones", F.expr(weight).alias("weight"), F.expr(seen).alias("seen")))
        levels.append(level)
        level = level.groupBy(shorter.alias("cell")).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("seen").alias("below"))
    # Both branches are summed: taking one from 1 would round a rare branch to nothing.
    estimates = [F.expr(f"({branch} + 0.5D) / (zeros + ones + 1D)").alias(branch) for branch in ("zeros", "ones")]
    mixed, parts = None, []
    for depth, level in enumerate(reversed(levels)):
        level = level.select("cell", "weight", *estimates)
        if mixed is None:
            level = level.withColumns({"zeros_so_far": F.lit(0.0), "ones_so_far": F.lit(0.0), "left": F.lit(1.0)})
        else:
            level = level.withColumn("shorter", shorter).join(mixed, "shorter")
        odds = F.expr("ln((ones_so_far + left * ones) / (zeros_so_far + left * zeros))")
        parts.append(level.select(F.lit(depth).alias("depth"), "cell", odds.alias("odds")))
        mixed = level.select(
            F.col("cell").alias("shorter"),
            F.expr("zeros_so_far + left * weight * zeros").alias("zeros_so_far"),
            F.expr("ones_so_far + left * weight * ones").alias("ones_so_far"),
            F.expr("left * (1 - weight)").alias("left"),
        )
    return reduce(DataFrame.union, parts)


def node_key(depth: int, context: np.ndarray, node: np.ndarray) -> np.ndarray:
    return (np.int64(depth) << 56) | (context << 8) | node


def gram_scores(found: np.ndarray, keys: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """log10 of the chance of each gram's last byte, from the longest known context at each of its eight nodes."""
    total = np.zeros(len(found))
    context, byte = found >> 8, found & 255
    for step in range(8):
        node, bit = (1 << step) | (byte >> (8 - step)), (byte >> (7 - step)) & 1
        log_odds, open_ = np.zeros(len(found)), np.arange(len(found))
        for depth in range(DEPTH, -1, -1):
            wanted = node_key(depth, context[open_] >> (8 * (DEPTH - depth)), node[open_])
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted if len(keys) else np.zeros(len(open_), bool)
            log_odds[open_[known]] = odds[at[known]]
            open_ = open_[~known]
            if not len(open_):
                break
        total -= np.logaddexp(0, np.where(bit == 1, -log_odds, log_odds))
    return total / np.log(10)


def score_grams(found: DataFrame, tree: DataFrame, node_rows: int = NODE_ROWS) -> DataFrame:
    """Rows (gram, score, seen): the log10 chance of each byte in its context.

    Contexts are dealt over groups by their two latest bytes; the nodes of shorter contexts go to every group.
    """
    # A byte in its context adds one node of the longest contexts at least, and a few more at most.
    parts = -(-2 * found.count() // node_rows) or 1
    latest = f"cast(pmod(hash(shiftright(cell, cast(8 * (depth - 1) as int))), {parts}) as int)"
    nodes = tree.select(
        F.expr("shiftleft(cast(depth as long), 56) | cell").alias("key"), "odds",
        F.explode(F.expr(f"case when depth < 2 then sequence(0, {parts - 1}) else array({latest}) end")).alias("part"),
    )
    dealt = found.withColumn("part", F.expr(f"cast(pmod(hash(shiftright(gram, {8 * (DEPTH - 1)})), {parts}) as int)"))

    def score(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("key")
        scores = gram_scores(wanted["gram"].to_numpy(), held["key"].to_numpy(), held["odds"].to_numpy())
        return pd.DataFrame({"gram": wanted["gram"], "score": scores, "seen": wanted["seen"]})

    return dealt.groupBy("part").cogroup(nodes.groupBy("part")).applyInPandas(score, "gram long, score double, seen long")


def _sorted_columns(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two columns of a bounded table as arrays, in the order of the first."""
    keys, values = (column.to_numpy() for column in table.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def _look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted key: whether the sorted ``keys`` hold it, and its value or 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = keys[at] == wanted
    return hit, np.where(hit, values[at], 0.0)


def _frequent(table: DataFrame, count: str, most: int) -> int:
    """The smallest power of two that at most ``most`` rows reach in ``count``; 1 if all rows fit."""
    sizes = table.groupBy(F.floor(F.log2(count)).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 1 << 62
    for row in sizes:
        total += row["count"]
        if total > most:
            return least
        least = 1 << row["power"]
    return 1


def _stop_logs(found: DataFrame) -> np.ndarray:
    """For each byte, the log10 share of words that it ends."""
    stops = ", ".join(map(str, STOPS))
    ends = found.where(f"gram & 255 in ({stops}) and shiftright(gram, 8 * {DEPTH}) & 255 not in ({stops})")
    counts = np.zeros(256)
    counts[list(STOPS)] = 0.5
    for row in ends.groupBy(F.expr("gram & 255").alias("stop")).agg(F.sum("n").alias("n")).collect():
        counts[row["stop"]] += row["n"]
    with np.errstate(divide="ignore"):
        return np.log10(counts / counts.sum())


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from the training data, by a checksum of its id; never without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def score_texts(docs: DataFrame, word_rows: int = WORD_ROWS, gram_rows: int = GRAM_ROWS) -> DataFrame:
    """One row per document: its log10 probability under both models, learned from all but the held-out documents.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte (code length of the text and its end). A-Z count as
    a-z. Null and empty texts hold only the end. Rows without a doc_id are
    training data; repeated rows count and are scored each time. Other columns
    are not read.

    Counts cover the whole corpus. The most frequent words and bytes in context
    go to every task as bounded tables of ``word_rows`` and ``gram_rows``; words
    that need a rarer one are finished by joins.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("held_out", held_out())
    counts = materialize(count_corpus(docs))
    words = counts.where("kind = 0")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    found = counts.where("kind = 1").select(F.col("key").alias("gram"), "n", "seen")
    tree = context_tree(found.where("n > 0").select(F.col("gram").alias("key"), "n"))
    scores = materialize(score_grams(found, tree))
    least_word, least_gram = _frequent(words, "n", word_rows), _frequent(scores, "seen", gram_rows)
    end = int(word_hashes(b"")[0])
    common = words.where((F.col("n") >= least_word) | (F.col("key") == end)).select("key", F.log10(F.col("n") + 1))
    context = docs.sparkSession.sparkContext
    word_table = context.broadcast(_sorted_columns(common))
    gram_table = context.broadcast(_sorted_columns(scores.where(F.col("seen") >= least_gram).select("gram", F.col("score").cast("float"))))
    stop_logs, none = _stop_logs(found), float(np.log10(train_tokens + distinct + 1))
    is_stop = np.isin(np.arange(256), STOPS)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in chunks([utf8(text).lower() for text in batch["text"]]):
                seen, ends = grams(texts)
                place, distinct_grams = pd.factorize(seen)
                known, logs = _look_up(distinct_grams, *gram_table.value)
                # Each stop closes a word, which is empty after another stop.
                stops = np.flatnonzero(is_stop[seen & 255])
                starts = np.concatenate(([0], stops[:-1] + 1))
                spelled = np.add.reduceat(logs[place], starts)
                texts_from = np.concatenate(([0], np.searchsorted(stops, ends[:-1])))
                keys = [word_hashes(text) for text in texts]
                sizes = np.fromiter(map(len, keys), np.int64, len(keys))
                tokens = np.concatenate(keys)
                hit, word_logs = _look_up(tokens, *word_table.value)
                tokens_from = np.cumsum(sizes) - sizes
                inner = np.ones(len(tokens), bool)
                inner[tokens_from + sizes - 1] = False
                full = np.flatnonzero(stops > starts)
                key, in_table, whole = np.full(len(stops), end), np.ones(len(stops), bool), np.full(len(stops), -np.inf)
                key[full], in_table[full] = tokens[inner], hit[inner]
                stop_log = stop_logs[seen[stops] & 255]
                whole[full] = np.where(hit[inner], word_logs[inner] - none + stop_log[full], -np.inf)
                mixed = np.logaddexp(spelled * np.log(10) + np.log(SPELLED), whole * np.log(10) + np.log(1 - SPELLED)) / np.log(10)
                rare_gram = np.flatnonzero(~known[place])
                rare = ~in_table if least_word > 1 else np.zeros(len(stops), bool)
                rare[np.searchsorted(stops, rare_gram)] = True
                mixed[rare] = 0
                frame = pd.DataFrame({"n_tokens": sizes, "n_known": np.add.reduceat(hit.astype(np.int64), tokens_from)})
                frame["logs"], frame["score"] = np.add.reduceat(word_logs, tokens_from), np.add.reduceat(mixed, texts_from)
                frame["doc_id"] = batch["doc_id"].iloc[first : first + len(texts)].astype("Int64").to_numpy()
                frame["bytes"], frame["row"] = np.diff(ends, prepend=0), row + np.arange(len(texts))
                row += len(texts)
                places = np.flatnonzero(rare)
                cuts, gram_cuts = np.searchsorted(places, texts_from[1:]), np.searchsorted(rare_gram, ends[:-1])
                for name, values in {
                    "place": places, "key": key[places], "in_table": in_table[places], "spelled": spelled[places],
                    "whole": np.maximum(whole[places], -1e300), "stop_log": stop_log[places],
                }.items():
                    frame[name] = np.split(values, cuts)
                frame["gram_place"] = np.split(np.searchsorted(stops, rare_gram), gram_cuts)
                frame["gram"] = np.split(seen[rare_gram], gram_cuts)
                yield frame

    scored = materialize(docs.mapInPandas(
        score,
        "n_tokens long, n_known long, logs double, score double, doc_id long, bytes long, row long, place array<long>, key array<long>, "
        "in_table array<boolean>, spelled array<double>, whole array<double>, stop_log array<double>, gram_place array<long>, gram array<long>",
    ))
    rare_grams = (
        scored.select("row", F.explode(F.arrays_zip("gram_place", "gram")).alias("g")).select("row", F.col("g.gram_place").alias("place"), "g.gram")
        .join(scores.where(F.col("seen") < least_gram).select("gram", "score"), "gram")
        .groupBy("row", "place").agg(F.sum("score").alias("more"))
    )
    rare_words = words.where((F.col("n") < least_word) & (F.col("key") != end)).select("key", F.log10(F.col("n") + 1).alias("log"))
    finished = (
        scored.select("row", F.explode(F.arrays_zip("place", "key", "in_table", "spelled", "whole", "stop_log")).alias("w")).select("row", "w.*")
        .join(rare_grams, ["row", "place"], "left").join(rare_words, "key", "left")
        .withColumn("a", F.col("spelled") + F.coalesce("more", F.lit(0.0)) + float(np.log10(SPELLED)))
        .withColumn("b", F.coalesce(F.col("log") - none + F.col("stop_log"), "whole") + float(np.log10(1 - SPELLED)))
        .groupBy("row").agg(
            F.count("log").alias("rare_known"), F.coalesce(F.sum("log"), F.lit(0.0)).alias("rare_logs"),
            F.sum(F.expr("greatest(a, b) + log10(1 + pow(10D, -abs(a - b)))")).alias("rest"),
        )
    )
    total = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return scored.join(finished, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * none).alias("base_score"),
        total.alias("score"), (-total * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )


def score_texts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-frequency and context-tree scores of every document."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
