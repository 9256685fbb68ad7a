"""The quick test for complete items against the walk that lists their missing fields, on made-up items."""

import copy
import json

from pyspark.sql import functions as F

from ratelake.functions.json import get, with_parsed_object
from ratelake.operators.items import item_complete, item_missing_fields

PRICE = {"negotiated_type": "negotiated", "billing_class": "professional", "expiration_date": "9999-12-31", "negotiated_rate": 0, "service_code": []}
ITEM = {
    "name": "", "billing_code_type_version": "2024", "negotiation_arrangement": "ffs",
    "bundled_codes": [{"billing_code_type": "CPT", "billing_code": "1", "billing_code_type_version": "2024"}, 7, None],
    "negotiated_rates": [{"provider_references": [1, 2.5], "negotiated_prices": [PRICE, "x", None]}, None, {"provider_groups": [], "negotiated_prices": []}],
}


def _spoiled(node, whole):
    """Copies of ``whole`` in which one member below ``node`` is missing, null or of another type."""
    for key in list(node) if isinstance(node, dict) else range(len(node)):
        kept = node[key]
        for value in (None, {"other": 1}, 5):
            node[key] = value
            yield copy.deepcopy(whole)
        if isinstance(node, dict):
            del node[key]
            yield copy.deepcopy(whole)
        node[key] = kept
        if isinstance(kept, (dict, list)):
            yield from _spoiled(kept, whole)


def _read(spark, items):
    lines = spark.createDataFrame([(i, json.dumps(item)) for i, item in enumerate(items)], "n long, line string")
    parsed = with_parsed_object(lines, "line", "v")
    return parsed.select("n", F.expr(item_complete("v")).alias("complete"), F.expr(item_missing_fields("v")).alias("missing")).orderBy("n").collect()


def test_complete_items_need_no_walk_and_no_other_item_passes(spark):
    whole = copy.deepcopy(ITEM)
    items = [copy.deepcopy(ITEM), {k: v for k, v in ITEM.items() if k != "bundled_codes"}, *_spoiled(whole, whole)]
    rows = _read(spark, items)
    assert rows[0].complete and rows[1].complete and len(rows) > 60
    assert [(items[row.n], row.missing) for row in rows if row.complete and row.missing] == []
    assert sum(bool(row.missing) for row in rows) > 20


