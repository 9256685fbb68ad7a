"""The sorted-list search against all scores, and how much of the lists it reads."""

import numpy as np
import pytest

from ratelake.llm.vector_search import best_rows, sorted_lists, top_k, whole_vectors


def _expected(vectors, query, others, k):
    scores = vectors @ query
    bar = sorted(scores[others], reverse=True)[:k][-1]
    return {(i, scores[i]) for i in np.flatnonzero(others) if scores[i] >= bar}


@pytest.mark.parametrize("kind", [np.float64, object])
@pytest.mark.parametrize("spread", [2, 300])
def test_every_row_that_can_be_among_the_best_comes_back(spread, kind):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (400, 7)).astype(kind)
    places, values = sorted_lists(vectors)
    for at in range(0, 400, 40):
        others = np.arange(400) != at
        rows, scores, _ = best_rows(places, values, vectors[at], others, 5)
        assert _expected(vectors, vectors[at], others, 5) <= set(zip(rows, scores, strict=True))
        assert all(score == vectors[row] @ vectors[at] for row, score in zip(rows, scores, strict=True))


def test_reading_stops_early_where_few_values_are_high():
    rng = np.random.default_rng(1)
    vectors = np.where(rng.random((5000, 20)) < 0.05, rng.integers(1, 200, (5000, 20)), 0).astype(float)
    places, values = sorted_lists(vectors)
    others = np.ones(5000, dtype=bool)
    query = np.arange(1.0, 21.0)
    rows, scores, read = best_rows(places, values, query, others, 5)
    assert _expected(vectors, query, others, 5) <= set(zip(rows, scores, strict=True))
    assert read < vectors.size / 5


def test_lists_of_components_that_the_query_lacks_stay_unread():
    vectors = np.arange(60.0).reshape(20, 3)
    places, values = sorted_lists(vectors)
    others = np.ones(20, dtype=bool)
    assert best_rows(places, values, np.zeros(3), others, 5)[2] == 0
    assert best_rows(places, values, np.array([0.0, 2.0, 0.0]), others, 5)[2] <= 20


def test_empty_tables_single_rows_and_clashing_columns(spark):
    schema = "vec_id long, embedding array<float>, rank int, score string, query_block string"
    frame = whole_vectors(spark.createDataFrame([], schema))
    assert top_k(frame, frame, 5).collect() == []
    rows = [(0, [1.0, 0.0], 9, "x", "y"), (0, [1.0, 0.0], 9, "x", "y"), (1, [0.0, 0.0], 9, "x", "y"), (2, [0.5, 1.0], 9, "x", "y")]
    frame = whole_vectors(spark.createDataFrame(rows, schema))
    got = sorted(map(tuple, top_k(frame, frame.where("vec_id = 0"), 5).collect()))
    assert got == [(0, 1, 2, 128 * 256), (0, 2, 1, 0)]
