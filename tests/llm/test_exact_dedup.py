"""Exact duplicates against a plain grouping, and the filters behind them against a counter."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm import quotient_filter
from ratelake.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, row string, last int, print string, text_sha256 string"
PRINTS = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9).map(lambda k: k << 60), max_size=60)


@settings(deadline=None, max_examples=60)
@given(st.lists(PRINTS, min_size=1, max_size=4), st.sampled_from([0, 1, 5]))
def test_merged_filters_hold_every_count(parts, block_bits):
    by_block = defaultdict(list)
    for part in parts:
        for row in quotient_filter.build(np.array(part, np.uint64), block_bits) if part else []:
            by_block[row[0]].append(row)
    found = {}
    for rows in by_block.values():
        prints, counts = quotient_filter.decode(block_bits, quotient_filter.merge(block_bits, rows))
        assert (np.diff(prints.astype(object)) > 0).all()
        found |= dict(zip(prints.tolist(), counts.tolist(), strict=True))
    assert found == Counter(value for part in parts for value in part)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies in other case, a very common one, empty and null ones, and rows that share an id or have none."""
    texts = [f"Text number {i % 70}" if i % 2 else f"TEXT Number {i % 70}" for i in range(200)]
    texts += ["", None, "É", "é", "Alone", "Very long. " * 200_000, "very long. " * 200_000] + ["Common"] * 90
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(7, texts[7]), (None, "alone"), (None, "no id"), (None, "no id"), (None, "one row")]
    return [(*row, "clash", 1, "clash", "clash") for row in rows]


@pytest.mark.parametrize("bits", [64, 3])
def test_groups_match_a_plain_grouping(spark, rows, bits):
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(6), bits).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append(doc_id)
    expected = [
        (doc_id, max((i for i in ids if i is not None), default=None), len(ids), digest) for digest, ids in groups.items() for doc_id in ids
    ]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(expected)
    kept = [r for r in got if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
