"""Estimates against exact answers computed by DuckDB from the raw tables.

A percentile estimate must be a value of its group whose rank lies within 1%
of the group's size of the exact rank q*n (groups under 100 rows: exact up to
the neighbouring values). A distinct-count estimate must be within 5% (at
least one off for small counts); document counts are exact.
"""

from __future__ import annotations

import bisect
import os

import duckdb
import pytest

from ratelake.plans import prices, providers
from ratelake.plans.prices_sql import PRICED_CTES
from ratelake.plans.providers_sql import PROVIDER_CTES
from ratelake.plans.selection_sql import SELECTION_CTES


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _with(body: str) -> str:
    return f"WITH {SELECTION_CTES.strip()},\n{PRICED_CTES.strip()},\n{PROVIDER_CTES.strip()}\n{body}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_within_rank_tolerance(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    groups = {
        (code, kind): sorted(rates)
        for code, kind, rates in _duck(folder).sql(
            _with(
                "SELECT in_billing_code, in_np_negotiated_type, list(in_np_negotiated_rate) FROM priced GROUP BY ALL"
            )
        ).fetchall()
    }
    got = prices.price_percentiles_approx_query(spark, folder).collect()
    assert len(got) == len(groups)
    for row in got:
        values = groups[(row.billing_code, row.negotiated_type)]
        n = len(values)
        assert row.prices == n
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            assert lo < hi, f"{est} is not a value of the group"
            slack = max(0.01 * n, 1.0)
            # Ranks are 1-based; the value's ranks span lo+1 .. hi.
            assert lo + 1 - slack <= q * n <= hi + slack, (row, q, n, lo, hi)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_npis_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {
        code: (npis, docs)
        for code, npis, docs in _duck(folder).sql(
            _with("SELECT billing_code, count(DISTINCT npi), count(DISTINCT source_id) FROM pbp GROUP BY ALL")
        ).fetchall()
    }
    got = providers.distinct_npis_approx_query(spark, folder).collect()
    assert {r.billing_code for r in got} == set(exact)
    for row in got:
        npis, docs = exact[row.billing_code]
        assert row.documents == docs
        assert abs(row.npis_estimate - npis) <= max(0.05 * npis, 1), (row, npis)
