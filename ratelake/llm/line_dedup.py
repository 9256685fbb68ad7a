"""Removes passages that repeat within or across documents, by windows of three lines.

A line ends at a line break or a sentence mark, and inside sentences after
every word of four or seven letters. Where the next ten words have none, every
word ends a line. The choice depends on the next words only, so a passage is cut alike wherever it
stands, and any 50 words in common hold three whole lines. Every three
consecutive lines are hashed. Where a hash occurs again, later in the order of
doc_id and place, its lines go; overlapping and adjoining windows merge, so a
long repeated passage goes as one. The first occurrence of every line stays.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.session import materialize

WINDOW = 3
# A line has at most so many words. Whether a word ends one depends on it and the SPAN - 1 words after it, and three whole
# lines lie between four ends: 4 * SPAN + SPAN - 1 words in common are enough.
SPAN = 10
# Lines keep their end and the white space after it, so that joining them gives back the text.
# White space is listed, as Java tests plain lists of characters much faster than classes within classes.
SPACE = r" \\t\\x0B\\f\\r"
WORD, BLANK = rf"[^.!?\\n{SPACE}]", f"[{SPACE}]"
# Texts are long and read twice, so a word's characters are looked at once or twice only. A word inside a line has not four or
# seven letters, and another word follows it. Classes repeat greedily, which Java reads faster than possessively; nothing that
# may follow them begins with a character of theirs, so both match the same.
INNER_WORD = rf"{WORD}{WORD}?+{WORD}?+(?:{WORD}{WORD}{WORD}?+(?:{WORD}{WORD}+)?+)?+{BLANK}+(?={WORD})"
SENTENCE_END = rf"{WORD}*{BLANK}*(?:[.!?\\n][.!?\\n{SPACE}]*|\\z)"
LINES = (
    rf"regexp_extract_all(text, '(?!\\z){BLANK}*+(?:(?:{INNER_WORD}){{0,{SPAN - 1}}}+"
    rf"(?:{WORD}{WORD}{WORD}{WORD}(?:{WORD}{WORD}{WORD})?+{BLANK}+|{SENTENCE_END})|{WORD}+{BLANK}+)', 0)"
)
# Stretches shorter than this, such as initials, may repeat by chance and stay.
LEAST_CHARS = 50
# So do phrases: a stretch holds three ends of sentences or lines, or as many words as any 50 words in common leave between
# the first and the last equal end.
LEAST_WORDS = 20
NO_ID = "9223372036854775807L"
# The most frequent windows of a sample of documents; which ones are found changes only how they are compared.
SAMPLE, FREQUENT = 0.01, 10_000
# The stretches to remove are sent to all executors up to this size; beyond it, they and the texts are shuffled.
BROADCAST_BYTES = 64 << 20

# Stretches of lines that go, as (from, to) over the sorted places of windows that overlap or adjoin.
STRETCHES = f"""
zip_with(
  filter(gone, (p, k) -> coalesce(p > get(gone, k - 1) + {WINDOW}, true)),
  filter(gone, (p, k) -> coalesce(get(gone, k + 1) > p + {WINDOW}, true)),
  (a, b) -> struct(a as start, b + {WINDOW} as stop))
"""


def _text_left(least_chars: int, least_words: int) -> str:
    """The text between the stretches that go: from the end of one to the start of the next."""
    # Reading stops at the last end or word that is asked for; stretches can be long.
    long_enough = rf"""
    x -> exists(array(array_join(slice(_text_lines, x.start + 1, x.stop - x.start), '')), t -> length(t) >= {least_chars}
      and (t rlike '^(?:[^.!?\\n]*+[.!?\\n][.!?\\s]*+){{{WINDOW}}}+' or t rlike '^(?:\\s*+\\S++){{{least_words}}}+'))
    """
    return f"""
    transform(array(filter(_text_gone, {long_enough})), gone ->
      array_join(transform(sequence(0, size(gone)), k -> transform(array(coalesce(get(gone, k - 1).stop, 0)), start ->
        array_join(slice(_text_lines, start + 1, coalesce(get(gone, k).start, size(_text_lines)) - start), ''))[0]), ''))[0]
    """


def _line_hashes(docs: DataFrame) -> DataFrame:
    """Rows (doc, copy, row, runs): the order keys of a document, a digest of its text, and the hashes of its windows."""
    hashes = docs.select(
        F.expr(f"coalesce(cast(doc_id as long), {NO_ID})").alias("doc"),
        F.xxhash64("text").alias("copy"),
        F.monotonically_increasing_id().alias("row"),
        F.expr(f"transform({LINES}, line -> xxhash64(trim(trailing ' \\n' from line)))").alias("lines"),
    )
    count = f"greatest(size(lines) - {WINDOW - 1}, 0)"
    pairs = f"zip_with(slice(lines, 1, {count}), slice(lines, 2, {count}), (a, b) -> xxhash64(a, b))"
    runs = f"zip_with({pairs}, slice(lines, 3, {count}), (a, b) -> xxhash64(a, b))"
    # Short texts leave after this; a filter here would cut every text into lines twice.
    return hashes.select("doc", "copy", "row", F.expr(f"transform(array(lines), lines -> {runs})[0]").alias("runs"))


def _early_places(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (run, at): places of the windows that are frequent in a sample, among them the first of each.

    A window first occurs where the sample first has it or before, so later places are passed over, however many there are.
    """
    at = F.struct("doc", "row", "place")
    sampled = texts.sample(SAMPLE, 1).select("doc", "row", F.posexplode("runs").alias("place", "run"))
    frequent = materialize(
        sampled.groupBy("run").agg(F.count("*").alias("count"), F.min(at).alias("seen")).where("count > 1")
        .orderBy(F.desc("count"), "run").limit(FREQUENT).select("run", "seen")
    )
    return windows.join(F.broadcast(frequent), "run").where(at <= F.col("seen")).select("run", at.alias("at"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Rows (doc, copy, gone): the stretches of lines to remove from each text that has any."""
    texts = materialize(_line_hashes(docs))
    windows = texts.select("doc", "row", F.posexplode("runs").alias("place", "run"))
    first = F.broadcast(materialize(_early_places(texts, windows).groupBy("run").agg(F.min("at").alias("first"))))
    at = F.struct("doc", "row", "place")
    # Frequent windows know by their first occurrence whether they go, so they need not meet; all others do.
    known = windows.join(first, "run", "left").select("*", (at > F.col("first")).alias("late")).drop("first")
    # The number comes first, as it sorts rows fastest.
    meeting = Window.partitionBy(F.when(F.isnull("late"), F.col("run")).otherwise(F.col("row")), "late")
    turn = F.row_number().over(meeting.orderBy("doc", "row", "place"))
    later = known.withColumn("turn", turn).where(F.coalesce("late", F.col("turn") > 1))

    gone = later.groupBy("row").agg(F.sort_array(F.collect_list("place")).alias("gone"))
    # Rows that repeat a whole row take its stretches, so that such rows stay alike.
    rows = texts.groupBy("doc", "copy").agg(F.min("row").alias("row"))
    return rows.join(gone, "row").select("doc", "copy", F.expr(STRETCHES).alias("gone"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents, with all columns, without the lines of windows that occurred before.

    No row goes; a text that only repeats others becomes empty. Null and empty
    texts, and those of fewer than three lines, stay as they are; so do repeated
    stretches of fewer than ``least_chars`` characters, and those that hold
    neither three ends of sentences nor ``least_words`` words. With both at 0,
    every repeated window goes. Documents without a doc_id come last. Rows with the same
    doc_id and text are changed alike, as if there were one.
    """
    gone = materialize(repeated_stretches(docs.select("doc_id", "text")).select(
        F.struct("doc", "copy").alias("_text_key"), F.col("gone").alias("_text_gone")
    ))
    room = gone.agg(F.sum(16 * F.size("_text_gone") + 64)).first()[0] or 0
    keyed = docs.withColumn(
        "_text_key", F.expr(f"struct(coalesce(cast(doc_id as long), {NO_ID}) as doc, xxhash64(text) as copy)")
    ).join(F.broadcast(gone) if room <= BROADCAST_BYTES else gone, "_text_key", "left")
    lines = keyed.withColumn("_text_lines", F.expr(f"case when _text_gone is not null then {LINES} end"))
    text = F.expr(f"case when _text_gone is null then text else {_text_left(least_chars, least_words)} end")
    return lines.withColumn("text", text).select(*docs.columns)


def drop_repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many characters went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", F.length("text").alias("chars"))
    return drop_repeated_lines(docs).select("doc_id", "text", (F.col("chars") - F.length("text")).alias("removed_chars"))
