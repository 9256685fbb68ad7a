"""Classes of NPIs that share all their provider groups, on made-up lines."""

import json

from ratelake.operators.selection import RateSelection
from ratelake.plans.providers import npi_classes, provider_price_rank


def _selection(spark):
    """One item with a rate for both groups, one for the second group and an inline rate; groups of 50 made-up NPIs."""
    price = lambda rate: [{"negotiated_type": "negotiated", "negotiated_rate": rate, "expiration_date": "2030-01-01", "billing_class": "institutional"}]
    tin = {"type": "ein", "value": "11-1"}
    item = {
        "negotiation_arrangement": "ffs", "name": "n", "billing_code_type": "CPT", "billing_code_type_version": "1",
        "billing_code": "1", "description": "d",
        "negotiated_rates": [
            {"provider_references": [1, 2], "negotiated_prices": price(5.0)},
            {"provider_references": [2], "negotiated_prices": price(3.0)},
            {"provider_groups": [{"npi": [1, 1, 900], "tin": tin}], "negotiated_prices": price(4.0)},
        ],
    }
    groups = [{"provider_group_id": k, "provider_groups": [{"npi": list(range(50 * k - 49, 50 * k + 1)), "tin": tin}]} for k in (1, 2)]
    schema = "source_id string, shard string, line_no bigint, line string"
    return RateSelection(
        spark.createDataFrame([("s", "a", 0, json.dumps(item))], schema),
        spark.createDataFrame([("s", "b", k, json.dumps(group)) for k, group in enumerate(groups)], schema),
        spark.createDataFrame([("1", "", "")], "billing_code string, description string, plain_language_description string"),
    )


def test_sets_of_groups_meet_classes_not_npis(spark):
    set_classes, npis = npi_classes(_selection(spark))
    # NPI 1 is in the first group and the inline rate, 900 in the latter alone.
    assert sorted(r["count"] for r in npis.groupBy("npi_class").count().collect()) == [1, 1, 49, 50]
    assert npis.count() == 101
    assert set_classes.count() == 3 + 1 + 2


def test_ranks_are_those_of_single_npis(spark):
    got = {r["npi"]: (r["min_rate"], r["rank"], r["providers"]) for r in provider_price_rank(_selection(spark)).collect()}
    rates = {npi: 5.0 for npi in range(2, 51)} | {npi: 3.0 for npi in range(51, 101)} | {1: 4.0, 900: 4.0}
    assert got == {npi: (rate, {3.0: 1, 4.0: 2, 5.0: 3}[rate], 101) for npi, rate in rates.items()}
