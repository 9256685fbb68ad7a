"""The Spark selection agrees with a line-by-line Python reading of the same rules."""

import os

import pyarrow.parquet as pq
import pytest

import brute
from ratelake.operators.selection import RateSelection
from ratelake.sources.tables import RateTables


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_selection_matches_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    codes = {r["billing_code"] for r in _rows(folder, "service_codes")}
    expected = brute.select(_rows(folder, "network_lines"), _rows(folder, "provider_lines"), codes)

    t = RateTables.load(spark, folder)
    sel = RateSelection(t.network_lines, t.provider_lines, t.service_codes)
    report = {tuple(r) for r in sel.validation_report.collect()}
    assert report == expected["report"]

    prices = sorted(
        (
            r.source_id, r.shard, r.line_no, r.rate_index, r.price_index, r.in_np_negotiated_type,
            r.in_np_negotiated_rate, r.in_np_expiration_date, r.in_np_billing_class,
            tuple(r.in_np_service_codes), tuple(r.in_np_billing_code_modifiers), r.in_np_additional_information,
        )
        for r in sel.listed_prices.collect()
    )
    assert prices == sorted(expected["prices"])

    rates = sorted(
        (r.source_id, r.shard, r.line_no, r.rate_index, r.provider_form, tuple(r.in_nr_provider_references))
        for r in sel.listed_rates.collect()
    )
    assert rates == sorted(expected["rates"])

    referenced = {(r.source_id, r.provider_group_id) for r in sel.referenced_ids.collect()}
    assert referenced == expected["referenced"]

    groups = sorted(
        (r.source_id, r.shard, r.line_no, r.provider_group_id) for r in sel.referenced_groups.collect()
    )
    assert groups == sorted(expected["groups"])
    sel.release()
