"""Reference consistency on made-up lines that write one id in several forms."""

from ratelake.plans.providers import reference_consistency
from ratelake.sources.tables import RateTables


def _item(*rates):
    return '{"billing_code": "1", "negotiated_rates": [' + ", ".join(rates) + "]}"


def test_equal_numbers_are_one_id_whatever_their_form(spark):
    items = [
        ("a", _item('{"provider_references": [5, 5.0, 7, "8", "x, [9]", null, [3], {"k": 4}]}', "12", '"{}"')),
        ("a", _item('{"provider_references": [5e0], "provider_groups": null}', '{"provider_groups": []}')),
        ("a", '{"negotiated_rates": [{"provider_references": [1, 1.0]}]} trailing'),
        ("b", _item('{"provider_references": null, "provider_groups": []}', '{"provider_references": "[1, 1.0]"}')),
        ("b", '{"negotiated_rates": 3}'),
        ("c", "not a line"),
        ("d", _item('{"provider_references": [6.0, 11]}')),
    ]
    groups = [
        ("a", '{"provider_group_id": 5}'), ("a", '{"provider_group_id": 7}'), ("a", '{"provider_group_id": "8"}'),
        ("d", '{"provider_group_id": 6}'), ("d", '{"provider_group_id": 6}'), ("d", '{"provider_group_id": 11.0} cut'), ("e", '{"provider_group_id": 1}'),
    ]
    lines = lambda rows: spark.createDataFrame([(s, "x", i, line) for i, (s, line) in enumerate(rows)], "source_id string, shard string, line_no long, line string")
    tables = RateTables(**{name: None for name in RateTables.__dataclass_fields__} | {"network_lines": lines(items), "provider_lines": lines(groups)})
    got = {row["source_id"]: tuple(row)[1:] for row in reference_consistency(tables).collect()}
    assert got == {"a": (3, 1, 2, 1, 1), "b": (2, 1, 0, 0, 0), "c": (0, 0, 0, 0, 0), "d": (1, 0, 2, 0, 1)}


def test_rates_do_not_carry_the_texts_of_their_neighbours(spark):
    """Twelve megabytes a line: with the whole text at each of its 6,000 rates, it would take 72 gigabytes."""
    rates = [f'{{"provider_references": [{i}, {i}.0], "note": "{"x" * 2000}"}}' for i in range(6000)]
    lines = spark.createDataFrame([("a", "x", i, _item(*rates)) for i in range(2)], "source_id string, shard string, line_no long, line string")
    tables = RateTables(**{name: None for name in RateTables.__dataclass_fields__} | {"network_lines": lines, "provider_lines": lines.limit(0)})
    assert [tuple(row) for row in reference_consistency(tables).collect()] == [("a", 12000, 0, 6000, 6000, 0)]
