"""Budgets down the tree against a plain recursion, for made-up supplies and weights."""

import random

import pytest

from ratelake.llm.mixing import leaf_budgets


def _capacity(leaves, weights, epochs, path):
    return sum(
        supply * epochs for leaf, supply in leaves.items()
        if leaf[: len(path)] == path and all(level.get(name, 1.0) > 0 for name, level in zip(leaf, weights, strict=True))
    )


def _expected(leaves, budget, weights, epochs, path=()):
    """The share of each leaf below ``path``: siblings get shares by weight; what one can't use goes to the others."""
    if len(path) == len(weights):
        return {path: budget}
    level = weights[len(path)]
    open_ = {(*path, leaf[len(path)]) for leaf in leaves if leaf[: len(path)] == path}
    shares = dict.fromkeys(open_, 0.0)
    open_ = {node for node in open_ if level.get(node[-1], 1.0) > 0}
    while open_:
        each = budget / sum(level.get(node[-1], 1.0) for node in open_)
        full = {node for node in open_ if _capacity(leaves, weights, epochs, node) <= each * level.get(node[-1], 1.0)}
        for node in full or open_:
            shares[node] = min(_capacity(leaves, weights, epochs, node), each * level.get(node[-1], 1.0))
        if not full:
            break
        budget -= sum(shares[node] for node in full)
        open_ -= full
    return {leaf: share for node in shares for leaf, share in _expected(leaves, shares[node], weights, epochs, node).items()}


@pytest.mark.parametrize("seed", range(6))
def test_shares_match_a_plain_recursion(spark, seed):
    rng = random.Random(seed)
    leaves = {(d, lang, s): rng.choice([1, 50, 400, 3000]) for d in "xyz" for lang in ("en", "de", None) for s in "pq" if rng.random() < 0.8}
    weights = [{"x": 3.0}, {"de": 0.0, "en": 2.0}, {"p": rng.choice([0.0, 0.5])}]
    budget = rng.choice([0.1, 0.6, 1.5]) * sum(leaves.values())
    supply = spark.createDataFrame([(list(leaf), tokens) for leaf, tokens in leaves.items()], "leaf array<string>, supply long")
    got = {tuple(row.leaf): row.share for row in leaf_budgets(supply, budget, weights, 2).collect()}
    expected = _expected(leaves, budget, weights, 2)
    assert got == {leaf: pytest.approx(share, abs=1e-6) for leaf, share in expected.items()}
