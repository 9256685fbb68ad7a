"""Quality rules over whole texts, checked in the order that rejects most for the least work.

Everything here is built-in column functions. Rules sit in one conditional
expression, so a text that one rule rejects never reaches the next. Their order
comes from a sample: each rule's running time and share of rejected texts.
The order changes the cost only, never the verdict.
"""

from __future__ import annotations

from time import perf_counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.session import materialize

SPACE = r"[ \\t-\\r]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rule name -> condition that rejects a text, over the columns text and words and the counts of `text_counts`.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "3 * length(regexp_replace(text, '\\\\P{Lu}+', '')) > length(text)",
    "few_letters": "5 * size(filter(words, w -> w rlike '\\\\p{L}')) < 4 * n_words",
    "stutter": "5 * size(filter(words, (w, i) -> i > 0 and w = element_at(words, greatest(i, 1)))) > n_words",
}
# Texts that the order of the rules is estimated on.
SAMPLE_ROWS = 1000


def _pairs(hashes: str, apart: int, count: str) -> str:
    """``count`` hashes, each of an element of ``hashes`` and the one ``apart`` places later."""
    count = f"greatest({count}, 0)"
    return f"zip_with(slice({hashes}, 1, {count}), slice({hashes}, {apart + 1}, {count}), (a, b) -> xxhash64(a, b))"


def repeated_words(runs: str) -> str:
    """How many words lie in runs of eight words that occur at least twice, given the array of all runs' hashes.

    Only texts in which some hash repeats go on to sort the hashes with their
    places. The places of repeated ones are then merged, each covering the
    eight words from it or those up to the next.
    """
    ordered = f"sort_array(transform({runs}, (h, i) -> struct(h, i)))"
    places = (
        "sort_array(transform(filter(ordered, (x, k) -> "
        "k > 0 and x.h = element_at(ordered, greatest(k, 1)).h "
        "or k + 1 < size(ordered) and x.h = element_at(ordered, least(k + 2, size(ordered))).h), x -> x.i))"
    )
    covered = (
        f"aggregate(places, struct(0L as n, -{WINDOW} as last), (acc, p) -> "
        f"struct(acc.n + least({WINDOW}, p - acc.last) as n, p as last)).n"
    )
    # An array of one element gives its value a name, so that the lambda does not compute it again for every element.
    covered = f"transform(array({places}), places -> {covered})[0]"
    covered = f"transform(array({ordered}), ordered -> {covered})[0]"
    return f"case when size(array_distinct({runs})) < size({runs}) then {covered} else 0L end"


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, text, words and the counts that the rules use; a null text counts as empty.

    The hash of eight words is built from those of two halves, and theirs
    likewise, which takes three hashes for each word instead of eight.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select(
        "*",
        F.expr(f"array_remove(split(text, '{SPACE}+'), '')").alias("words"),
        F.expr(r"filter(split(text, '\n'), l -> l rlike '[^ \\t-\\r]')").alias("lines"),
    )
    counted = split.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_pairs("words", 1, "size(words) - 1")).alias("runs"),
    )
    for apart in (2, 4):
        counted = counted.withColumn("runs", F.expr(_pairs("runs", apart, f"size(runs) - {apart}")))
    return counted.withColumn("n_repeat_words", F.expr(repeated_words("runs"))).drop("runs")


def rule_order(counted: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules by rejected texts per second on the rows given, highest first."""
    counted = materialize(counted)
    rank = {}
    for name, condition in rules.items():
        began = perf_counter()
        rejected = counted.agg(F.count_if(F.expr(condition))).first()[0]
        rank[name] = rejected / (perf_counter() - began)
    return sorted(rules, key=lambda name: -rank[name])


def apply_quality_rules(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    base_failed: fewer than 20 words, or over 30% of them in repeated runs of
    eight. kept: neither that nor any of ``rules``. Null and empty texts fail.
    Rows without a doc_id and repeated rows each give their own row; other
    columns are not read.
    """
    rules = RULES if rules is None else rules
    counted = text_counts(docs)
    order = rule_order(text_counts(docs.limit(SAMPLE_ROWS)), rules)
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    verdict = F.when(failed, False)
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), False)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), verdict.otherwise(True).alias("kept"),
    )


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
