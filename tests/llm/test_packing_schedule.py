"""How packing shares sequences among sources, for made-up queues."""

from collections import defaultdict

import numpy as np
import pytest

from ratelake.llm.packing import Stretch, cuts, schedule


def _placed(spark, tokens, length, weights=None, piece=None):
    """Tokens per sequence and source; checks on the way that every place of every sequence is filled once."""
    totals = spark.createDataFrame(list(tokens.items()), "source string, tokens long")
    filled, shares = defaultdict(set), defaultdict(lambda: defaultdict(int))
    for source, stretches in schedule(totals, length, weights).collect():
        placed = 0
        for stretch in (Stretch(*row) for row in stretches):
            assert stretch.start == placed
            at, last = 0, -1
            while at < stretch.tokens:
                count = min(piece or stretch.tokens, stretch.tokens - at)
                for sequence, offset, size in zip(*cuts(stretch, at, count)):
                    places = set(range(offset, offset + size))
                    assert size > 0 and not filled[sequence] & places and sequence >= last
                    filled[sequence] |= places
                    shares[sequence][source] += int(size)
                    last = sequence
                at += count
            placed += stretch.tokens
        assert placed == tokens[source]
    assert sorted(filled) == list(range(len(filled)))
    assert all(places == set(range(len(places))) for places in filled.values())
    assert [len(filled[k]) for k in range(len(filled) - 1)] == [length] * (len(filled) - 1)
    return shares


@pytest.mark.parametrize("piece", [None, 7])
def test_eighty_sources_share_every_sequence(spark, piece):
    tokens = {f"s{i}": 1000 + 37 * i for i in range(80)}
    shares = _placed(spark, tokens, 256, piece=piece)
    total = sum(tokens.values())
    for sequence in range(len(shares) - 1):
        for source, count in tokens.items():
            assert abs(shares[sequence][source] - 256 * count / total) < 2


def test_a_tiny_source_is_spread_over_all_sequences(spark):
    shares = _placed(spark, {"large": 400_000, "tiny": 30, None: 900}, 100)
    found = np.array([sequence for sequence, held in shares.items() if held["tiny"]])
    assert len(found) == 30
    assert np.diff(found).max() < 3 * len(shares) / 30 and found[0] < 3 * len(shares) / 30


def test_weights_hold_until_a_source_runs_out(spark):
    weights = {"a": 1.0, "b": 1.0, "c": 2.0, "rare": 0.002, "absent": 5.0, "off": 0.0}
    tokens = {"a": 50_000, "b": 30_000, "c": 400, "rare": 40, "rest": 5_000, None: 70, "off": 900}
    shares = _placed(spark, tokens, 100, weights)
    assert [shares[k]["c"] for k in range(7)] == [pytest.approx(50, abs=1)] * 7
    assert all(abs(shares[k]["a"] - 50) <= 1 for k in range(20, 500))
    first = min(k for k, held in shares.items() if held["rest"] or held["off"] or held[None])
    assert sum(shares[k][name] for k in range(first, len(shares)) for name in ("a", "b", "c", "rare")) < 100


def test_places_in_very_long_runs(spark):
    """A queue over five billion sequences: places far in are found at once and follow each other."""
    stretch = Stretch(0, 10**10 + 7, 0, 5 * 10**9 + 1, 3, 4_000_000_000)
    sequences, _, sizes = cuts(stretch, 9 * 10**9, 1000)
    following, _, _ = cuts(stretch, 9 * 10**9 + 1000, 10)
    assert sizes.sum() == 1000 and (np.diff(sequences) > 0).all() and following[0] in (sequences[-1], sequences[-1] + 1)
    sparse = Stretch(0, 1000, 0, 5 * 10**9 + 1, 3, 17)
    assert len(cuts(sparse, 500, 200)[0]) == 200
