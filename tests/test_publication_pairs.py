"""Consecutive publications compared on made-up plans."""

from ratelake.plans.publications import PLAN, POINT, network_changes, price_changes, unchanged_publications


def test_networks_are_compared_by_pair_number(spark):
    """The large side is shuffled by a number and the NPI, not by the names of plan and documents."""
    pubs = spark.createDataFrame(
        [("payer", plan, "EIN", "1", source, no) for plan, source, no in [("a", "s1", 1), ("a", "s2", 2), ("a", "s3", 3), ("b", "s1", 1), ("b", "s3", 2)]],
        ", ".join(f"{name} string" for name in (*PLAN, "source_id")) + ", publication_no int",
    )
    networks = spark.createDataFrame([("s1", 1, 2), ("s1", 2, 3), ("s2", 2, 1), ("s2", 4, 5)], "source_id string, npi long, billing_codes long")
    changes = network_changes(pubs, networks)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("pair" in line and "plan_name" not in line for line in shuffles)
    got = {(r["plan_name"], r["old_source_id"], r["new_source_id"], r["npi"], r["change"], r["billing_codes"]) for r in changes.collect()}
    assert got == {
        ("a", "s1", "s2", 1, "left", 2), ("a", "s1", "s2", 4, "joined", 5), ("a", "s2", "s3", 2, "left", 1), ("a", "s2", "s3", 4, "left", 5),
        ("b", "s1", "s3", 1, "left", 2), ("b", "s1", "s3", 2, "left", 3),
    }


def _points(spark):
    """Made-up publications of one plan, the last two with equal prices."""
    pubs = spark.createDataFrame([("payer", "a", "EIN", "1", f"s{i}", i) for i in (1, 2, 3)], ", ".join(f"{name} string" for name in (*PLAN, "source_id")) + ", seq int")
    rows = [("s1", "c", "n", "p", "t1", 1.0), ("s1", "c", "n", "p", "t2", 2.0), *((s, "c", "n", "p", "t2", 3.0) for s in ("s2", "s3"))]
    return pubs, spark.createDataFrame(rows, "source_id string, " + ", ".join(f"{name} string" for name in POINT) + ", rate double")


def _shuffles(result):
    lines = result._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if "Exchange hashpartitioning" in line and "billing_code" in line]


def test_prices_are_compared_by_pair_number(spark):
    changes = price_changes(*_points(spark))
    assert _shuffles(changes) and all("plan_name" not in line for line in _shuffles(changes))
    assert {(r["provider_tin_value"], r["change"], r["old_rate"], r["new_rate"]) for r in changes.collect()} == {("t1", "removed", 1.0, None), ("t2", "changed", 2.0, 3.0)}


def test_unchanged_publications_are_found_by_pair_number(spark):
    result = unchanged_publications(*_points(spark))
    assert not _shuffles(result)  # Prices are reduced where they are.
    assert {(r["source_id"], r["unchanged"]) for r in result.collect()} == {("s2", False), ("s3", True)}
