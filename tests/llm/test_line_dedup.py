"""Repeated passages against a plain search for repeated windows, over made-up texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ratelake.llm import line_dedup
from ratelake.llm.line_dedup import drop_repeated_lines


def _lines(text):
    """Pieces of text up to a line end, as the module describes them; the texts here hold only letters, blanks, marks and breaks."""
    parts, out = re.findall(r"[^\s.!?]+[ \t]*|[.!?\n][.!?\s]*|^[ \t]+", text), []
    line, words = "", 0

    def is_end(k):
        return bool(re.fullmatch(r"[.!?\n][.!?\s]*", parts[k]))

    k = 0
    while k < len(parts):
        start = k
        ends = None
        for j in range(k, min(k + line_dedup.SPAN, len(parts))):
            if is_end(j):
                ends = j
                break
            word = parts[j].strip()
            if j + 1 < len(parts) and is_end(j + 1):
                ends = j + 1
                break
            if j + 1 == len(parts) or len(word) in (4, 7) and parts[j] != word:
                ends = j
                break
        ends = start if ends is None else ends
        out.append("".join(parts[start : ends + 1]))
        k = ends + 1
    return out


def _expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = _lines(text)
        keys = [line.rstrip(" \n") for line in lines]
        gone = set()
        for place in range(len(lines) - 2):
            window = tuple(keys[place : place + 3])
            if window in seen:
                gone |= {place, place + 1, place + 2}
            seen.add(window)
        out[doc_id] = "".join(line for k, line in enumerate(lines) if k not in gone)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 3, 4, 5, 5, 6, 7, 8])))
    passage = lambda: "".join(word() + rng.choice([" ", " ", " ", " ", ". ", "! ", "\n"]) for _ in range(rng.randint(3, 60)))
    shared = [passage() for _ in range(12)]
    texts = ["".join(rng.choice([passage(), passage(), rng.choice(shared), shared[0]]) for _ in range(rng.randint(1, 6))) for _ in range(300)]
    return list(enumerate(texts + [texts[4], passage() * 3, "one", "same line\n" * 9, "".join(passage() for _ in range(3000))]))


@pytest.mark.parametrize("sample", [0.01, 1.0])
def test_without_minimum_every_repeated_window_goes(spark, rows, monkeypatch, sample):
    monkeypatch.setattr(line_dedup, "SAMPLE", sample)
    left = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 0, 0)
    got = {row.doc_id: row.text for row in left.collect()}
    expected = _expected(rows)
    assert {i: text for i, text in got.items() if text != expected[i]} == {}


def test_repeated_rows_and_rows_without_an_id(spark):
    text = "The first line of a passage. The second line of it. The third line ends here. "
    rows = [(1, text + "End."), (1, text + "End."), (None, text + "Other."), (None, text), (2, None), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert [row.text for row in drop_repeated_lines(docs).orderBy("doc_id", "text").collect()] == [
        None, "", "Other.", text + "End.", text + "End.", None, ""
    ]


def test_large_results_are_joined_by_shuffle(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    small = {tuple(row) for row in drop_repeated_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
    assert {tuple(row) for row in drop_repeated_lines(docs).collect()} == small


def test_many_copies_are_not_all_searched_for_the_first(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SAMPLE", 0.1)
    rows = [(i, "The first line of a passage. The second line of it. The third line ends here. ") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    texts = line_dedup.materialize(line_dedup._line_hashes(docs))
    windows = texts.select("doc", "row", F.posexplode("runs").alias("place", "run"))
    found = line_dedup._early_places(texts, windows).groupBy("run").agg(F.min("at.doc").alias("first"), F.count("*").alias("n")).collect()
    assert found and all(row["first"] == 0 and row["n"] < 500 for row in found)


def test_cutting_lines_reads_words_about_once(spark):
    rng = random.Random(3)
    text = " ".join("x" * rng.randint(1, 9) + rng.choice([""] * 5 + ["."]) for _ in range(200_000))
    regex = spark._jvm.java.util.regex.Pattern
    patterns = {"lines": line_dedup.LINES.split("'")[1], "words": f"{line_dedup.WORD}*{line_dedup.BLANK}*[.]*"}
    least = dict.fromkeys(patterns, float("inf"))
    for _ in range(15):
        for name, pattern in patterns.items():
            matcher = regex.compile(pattern.replace("\\\\", "\\")).matcher(text)
            start = time.perf_counter()
            assert matcher.replaceAll("") == ""
            least[name] = min(least[name], time.perf_counter() - start)
    assert least["lines"] < 2.6 * least["words"]
