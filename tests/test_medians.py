"""Exact medians by counts of equal values, against the standard library on small made-up groups."""

from __future__ import annotations

import random
from statistics import median

from pyspark.sql import functions as F

from ratelake.plans.prices import medians


def test_medians_equal_the_sorted_middle(spark):
    pick = random.Random(7)
    kinds = [
        lambda: round(pick.uniform(0, 2000), 2),
        lambda: float(pick.randint(-3, 3)),
        lambda: pick.choice([None, 0.0, 1e9, -0.5]),
        lambda: None,
        lambda: 12.5,
    ]
    groups = {}
    for name in range(100):
        groups[name if name else None] = [kinds[name % 5]() for _ in range(pick.randint(1, 40))]
    rows = [(name, value) for name, values in groups.items() for value in values]
    table = spark.createDataFrame(rows, "name int, value double")
    got = {r["name"]: (r["prices"], r["median"]) for r in medians(table, [F.col("name")], F.col("value")).select("group.*", "prices", "median").collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        known = [value for value in values if value is not None]
        count, middle = got[name]
        assert count == len(values)
        assert middle is None if not known else abs(middle - median(known)) < 1e-9
