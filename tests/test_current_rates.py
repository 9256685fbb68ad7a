"""The stored current-rates table, merged one publication at a time, against the one-pass query."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratelake.operators.headers import plan_headers
from ratelake.operators.selection import RateSelection
from ratelake.plans.publications import (
    PLAN,
    current_rates,
    price_points,
    publications,
    read_current_rates,
    upsert_publication,
)
from ratelake.sources.tables import RateTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_in_date_order_equals_the_one_pass_table(spark, data_root, scratch_dir):
    t = RateTables.load(spark, os.path.join(data_root, "sf0.01"))
    sel = RateSelection(t.network_lines, t.provider_lines, t.service_codes)
    pubs = publications(plan_headers(t.root_headers, t.manifest)).persist()
    points = price_points(sel).checkpoint(eager=True)
    table = os.path.join(scratch_dir, "current_rates")

    order = pubs.orderBy("seq", *PLAN).select("source_id", "published").collect()
    assert len(order) > 3
    for pub in order:
        snapshot = points.where(F.col("source_id") == pub.source_id).join(
            pubs.select(*PLAN, "source_id"), "source_id"
        )
        upsert_publication(table, snapshot, pub.published)

    expected = current_rates(pubs, points)
    assert _rows(read_current_rates(spark, table)) == _rows(expected.select(*read_current_rates(spark, table).columns))

    # Merging the latest publication of a plan again changes nothing.
    before = _rows(read_current_rates(spark, table))
    last = order[-1]
    snapshot = points.where(F.col("source_id") == last.source_id).join(pubs.select(*PLAN, "source_id"), "source_id")
    upsert_publication(table, snapshot, last.published)
    assert _rows(read_current_rates(spark, table)) == before


def test_empty_publication_deletes_its_plan_only(spark, scratch_dir):
    # Made-up plans and prices for the test.
    schema = (
        "reporting_entity_name string, plan_name string, plan_id_type string, plan_id string, "
        "billing_code string, negotiated_type string, billing_class string, provider_tin_value string, "
        "rate double, source_id string"
    )
    a = ("Payer", "Plan A", "EIN", "1")
    b = ("Payer", "Plan B", "EIN", "2")
    table = os.path.join(scratch_dir, "current_rates")
    first = spark.createDataFrame(
        [(*a, "99213", "negotiated", "professional", "11-1", 10.0, "a-1"),
         (*b, "99213", "negotiated", "professional", "22-2", 20.0, "b-1")],
        schema,
    )
    upsert_publication(table, first, "2026-01-01")
    changed = spark.createDataFrame([(*a, "99214", "negotiated", "professional", "11-1", 12.0, "a-2")], schema)
    upsert_publication(table, changed, "2026-02-01")
    rows = {(r.plan_name, r.billing_code): (r.rate, r.source_id, str(r.since)) for r in read_current_rates(spark, table).collect()}
    assert rows == {
        ("Plan A", "99214"): (12.0, "a-2", "2026-02-01"),
        ("Plan B", "99213"): (20.0, "b-1", "2026-01-01"),
    }
    # Plan A publishes again without any price: its rows go, Plan B stays.
    nothing = spark.createDataFrame([], schema)
    plan_a = spark.createDataFrame([a], "reporting_entity_name string, plan_name string, plan_id_type string, plan_id string")
    upsert_publication(table, nothing, "2026-03-01", plans=plan_a)
    rows = {(r.plan_name, r.billing_code) for r in read_current_rates(spark, table).collect()}
    assert rows == {("Plan B", "99213")}

    # Neither a rerun of Plan B's first publication nor an older one that arrives late changes its rows.
    before = _rows(read_current_rates(spark, table))
    late = spark.createDataFrame([(*b, "99213", "negotiated", "professional", "22-2", 99.0, "b-0")], schema)
    upsert_publication(table, late, "2025-12-01")
    upsert_publication(table, first.where("plan_name = 'Plan B'"), "2026-01-01")
    # Plan A's prices of January don't return after its empty publication of March.
    upsert_publication(table, first.where("plan_name = 'Plan A'"), "2026-01-01")
    assert _rows(read_current_rates(spark, table)) == before
