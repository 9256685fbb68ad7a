"""Finds phrases whose words occur together far more often than by chance.

Every place in a text starts a suffix, cut off after three words or where its
piece of text ends. Suffixes are shared out by their first word, so that the
ones below a word meet in one task, which builds their subtree: a leaf for
each suffix, and above it a node for each shorter phrase, whose count is the
total of the leaves below. Words too frequent for one subtree are split up by
their second and third word; the partial totals are added up afterwards.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.words import utf8
from ratelake.operators.joins import per_document
from ratelake.session import materialize

DEPTH = 3
# Suffixes that one subtree may hold; a few dozen megabytes.
SUBTREE_SUFFIXES = 500_000
# Words of texts that a task reads before it hands on what it counted.
HELD = 1_000_000
# What ends a piece of text, all read as one mark that no word can hold, and A-Z, which are read in lower case.
_BREAKS = ".,;:!?\n\x0b\x0c\r"
_MARK = b"."
_PLAIN = bytes.maketrans((string.ascii_uppercase + _BREAKS).encode(), string.ascii_lowercase.encode() + _MARK * len(_BREAKS))


def words_and_marks(text: str | None) -> list[bytes]:
    """The words of a text, with a mark after each piece."""
    return utf8(text).translate(_PLAIN).replace(_MARK, b" . ").split() + [_MARK]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words and marks) of many texts at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = words_and_marks(text)
            held[lang] += words
            size += len(words)
            if size >= HELD:
                yield from held.items()
                held, size = defaultdict(list), 0
    yield from held.items()


def _sorted_leaves(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``suffixes`` (word numbers) in ascending order, with their counts added up."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes = suffixes[order]
    starts = _node_starts(suffixes, DEPTH)
    return suffixes[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _node_starts(leaves: np.ndarray, depth: int) -> np.ndarray:
    """Where the leaves of each node begin: they share their first ``depth`` words."""
    changed = np.ones(len(leaves), bool)
    changed[1:] = (leaves[1:, :depth] != leaves[:-1, :depth]).any(axis=1)
    return np.flatnonzero(changed)


def word_totals(texts: DataFrame, most: int) -> DataFrame:
    """Per lang: n, the number of words, and the words that occur more than ``most`` times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _read(batches):
            counts = Counter(words)
            del counts[_MARK]
            yield pd.DataFrame({"lang": lang, "word": list(counts), "count": list(counts.values())})

    words = texts.mapInPandas(count, "lang string, word binary, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))
    return words.groupBy("lang").agg(F.sum("count").alias("n"), F.collect_list(F.when(F.col("count") > most, F.col("word"))).alias("frequent"))


def phrase_counts(texts: DataFrame, totals: dict[str, tuple[int, set[bytes]]], least: int, most: int) -> DataFrame:
    """Rows (lang, phrase, count) of all phrases of up to three words that occur at least ``least`` times."""

    def share_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _read(batches):
            if lang not in totals:
                continue
            n, frequent = totals[lang]
            numbers = {_MARK: 0}
            ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
            ids = np.concatenate((ids, np.zeros(DEPTH - 1, np.int64)))
            suffixes = np.stack([ids[k : k + len(words)] for k in range(DEPTH)], axis=1)[ids[: len(words)] > 0]
            suffixes[suffixes[:, 1] == 0, 2] = 0
            suffixes, counts = _sorted_leaves(suffixes, np.ones(len(suffixes), np.int64))

            # A suffix goes by its first word; if that is frequent, also by the second, and if both are, by all three.
            names = list(numbers)
            place = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
            often = np.fromiter((name in frequent for name in names), bool, len(names))
            first, second, third = suffixes.T
            split = often[first].astype(np.int64)
            tree = (place[first] + split * 31 * place[second] + split * often[second] * 961 * place[third]) % (1 + 2 * n // most)
            order = np.argsort(tree, kind="stable")
            starts = np.flatnonzero(np.diff(tree[order], prepend=-1))
            rows = []
            for part in np.split(order, starts[1:]):
                used, local = np.unique(suffixes[part], return_inverse=True)
                parts = [b"\n".join([names[i] for i in used.tolist()]), local.astype("<u4").tobytes(), counts[part].astype("<i8").tobytes()]
                rows.append((lang, int(tree[part[0]]), *[zstandard.compress(x, 1) for x in parts]))
            yield pd.DataFrame(rows, columns=["lang", "subtree", "words", "suffixes", "counts"])

    def read_subtree(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        lang, frequent = key[0], totals[key[0]][1]
        numbers, suffixes, counts = {_MARK: 0}, [], []
        for row in parts[["words", "suffixes", "counts"]].itertuples(index=False):
            words, local, count = map(zstandard.decompress, row)
            ids = np.array([numbers.setdefault(word, len(numbers)) for word in words.split(b"\n")], np.int64)
            suffixes.append(ids[np.frombuffer(local, "<u4")].reshape(-1, DEPTH))
            counts.append(np.frombuffer(count, "<i8"))
        leaves, counts = _sorted_leaves(np.concatenate(suffixes), np.concatenate(counts))
        names = list(numbers)
        often = np.fromiter((name in frequent for name in names), bool, len(names))
        found = []
        for depth in range(1, DEPTH + 1):
            starts = _node_starts(leaves, depth)
            nodes, total = leaves[starts, :depth], np.add.reduceat(counts, starts)
            # Below frequent words other subtrees may hold more of the same node.
            kept = (nodes[:, -1] > 0) & ((total >= least) | (often[nodes].all(axis=1) & (depth < DEPTH)))
            phrases = [b" ".join([names[i] for i in node]).decode() for node in nodes[kept].tolist()]
            found += [(lang, phrase, count) for phrase, count in zip(phrases, total[kept].tolist(), strict=True)]
        return pd.DataFrame(found, columns=["lang", "phrase", "count"])

    shared = texts.mapInPandas(share_out, "lang string, subtree long, words binary, suffixes binary, counts binary")
    nodes = shared.groupBy("lang", "subtree").applyInPandas(read_subtree, "lang string, phrase string, count long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts below 10^16."""
    whole = "cast({} as decimal(16, 0))".format
    return F.expr(f"(1000000 * ({whole(a)} * {whole(a)})) div ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, subtree_suffixes: int = SUBTREE_SUFFIXES) -> DataFrame:
    """Each lang's ``top`` phrases of two or three words by how strongly the words attract each other.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts, cut where they attract each other least), n (words of the lang) and
    score, a * a / (l * r) in millionths. Phrases occur at least ``least``
    times; those that stand inside a longer one at least half of the time are
    left out. Phrases don't reach over punctuation or line breaks. Null texts
    count as empty, a null lang as ``und``; repeated rows count again. Other
    columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals = word_totals(texts, subtree_suffixes).collect()
    by_lang = {row["lang"]: (row["n"], set(map(bytes, row["frequent"]))) for row in totals}
    counts = materialize(phrase_counts(texts, by_lang, least, subtree_suffixes))

    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cut = "transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as first, array_join(slice(words, k + 1, size(words)), ' ') as rest))"
    parts = phrases.select("lang", "phrase", F.col("count").alias("a"), F.inline(F.expr(cut)))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    weakest = (
        parts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase").agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "a", "l", "r")).alias("cut"))
        .select("lang", "phrase", "cut.*")
    )
    inner = "array(array_join(slice(words, 1, 2), ' '), array_join(slice(words, 2, 2), ' '))"
    longer = phrases.where(F.size("words") == DEPTH).select("lang", F.explode(F.expr(inner)).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    words = docs.sparkSession.createDataFrame([(lang, n) for lang, (n, _) in by_lang.items()], "lang string, n long")
    best = own.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(per_document(words), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
