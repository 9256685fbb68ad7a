"""Phrases and their scores against plain counting over made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ratelake.llm.collocations import _score, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a int, n string, rank int"


def _expected(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            inside = any(
                100 * b >= 50 * a and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                for longer, b in frequent.items() if len(longer) > len(phrase)
            )
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up word sequences: some words often follow each other, some are very frequent; odd characters among them."""
    rng = random.Random(5)
    words = ["the"] * 8 + "New York City hall of fame état ÉTAT zürich\x1cx a b c d e f g h".split(" ")
    ends = [" ", " ", " ", " ", " ", "\t", "  ", ", ", ". ", "\n", "\r", "\x0b"]

    def text(size):
        return "".join(rng.choice(["New York City", "hall of", *words]) + rng.choice(ends) for _ in range(size))

    out = [(i, text(rng.randint(0, 60)), rng.choice(["en", "en", "de", "und", None])) for i in range(150)]
    out += [(900, None, "en"), (901, "", "fr"), (902, "x y z " * 40_000, "en"), (903, "very very very very", "en"), (None, "no id", "en")]
    return [(*row, "clash", 1, "clash", 2) for row in out + out[:20]]


@pytest.mark.parametrize("subtree_suffixes", [500_000, 300])
@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_plain_counting(spark, rows, subtree_suffixes, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = collocations(docs, top, subtree_suffixes=subtree_suffixes)
    assert [f"{c} {t}" for c, t in got.dtypes] == [
        "lang string", "rank bigint", "phrase string", "a bigint", "l bigint", "r bigint", "n bigint", "score bigint"
    ]
    assert sorted(map(tuple, got.collect())) == _expected(rows, top, 10)


def test_scores_of_large_counts_are_exact(spark):
    cases = [(9_999_999_999_999_967, 9_999_999_999_999_991, 9_999_999_999_999_973), (3, 9, 1), (10**15 + 7, 10**15 + 9, 3 * 10**15 + 1)]
    got = spark.createDataFrame(cases, "a long, l long, r long").select("a", "l", "r", _score("a", "l", "r").alias("score"))
    assert [row.score for row in got.collect()] == [1_000_000 * a * a // (left * right) for a, left, right in cases]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
