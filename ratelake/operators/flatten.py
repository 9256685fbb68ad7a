"""Unnest kept items and provider groups into narrow record frames.

Each frame is located by the line it comes from (source_id, shard, line_no)
and the 0-based array positions below it. Arrays are walked with
``posexplode`` over ``array<variant>`` and non-object elements are dropped
after the explode, so they keep their positions but give no rows. Optional
members default only at the end (text to "", lists to []), since absence
decides several rules before that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.json import arr, get, is_obj, number_text, text

LINE_KEYS = ("source_id", "shard", "line_no")


def _text(v: str, key: str) -> F.Column:
    return F.expr(text(get(v, key)))


def _explode_objects(df: DataFrame, array_sql: str, pos: str, elem: str, keep: list[str]) -> DataFrame:
    """One row per object element of an array, with its 0-based position."""
    exploded = df.select(*keep, F.posexplode(F.expr(array_sql)).alias(pos, elem))
    return exploded.where(F.expr(is_obj(elem))).withColumn(pos, F.col(pos).cast("bigint"))


def listed_items(kept: DataFrame) -> DataFrame:
    """One row per kept item with its six service members copied exactly."""
    return kept.select(
        *LINE_KEYS,
        _text("v", "name").alias("in_name"),
        _text("v", "description").alias("in_description"),
        _text("v", "negotiation_arrangement").alias("in_negotiation_arrangement"),
        _text("v", "billing_code_type").alias("in_billing_code_type"),
        _text("v", "billing_code").alias("in_billing_code"),
        _text("v", "billing_code_type_version").alias("in_billing_code_type_version"),
    )


def bundle_components(kept: DataFrame) -> DataFrame:
    """One row per object element of a kept item's ``bundled_codes``."""
    rows = _explode_objects(kept, arr(get("v", "bundled_codes")), "bundle_index", "b", list(LINE_KEYS))
    return rows.select(
        *LINE_KEYS,
        "bundle_index",
        _text("b", "billing_code_type").alias("in_bc_billing_code_type"),
        _text("b", "billing_code").alias("in_bc_billing_code"),
        _text("b", "billing_code_type_version").alias("in_bc_billing_code_type_version"),
        _text("b", "description").alias("in_bc_description"),
    )


def rate_rows(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per object rate of a kept item, keeping the rate as variant ``r``.

    ``provider_form`` is ``references`` when the rate has the
    ``provider_references`` key (even with ``[]`` or null), else ``inline``.
    ``in_nr_provider_references`` holds the ids as key text in source order.
    """
    rows = _explode_objects(kept, arr(get("v", "negotiated_rates")), "rate_index", "r", [*LINE_KEYS, *carry])
    refs = get("r", "provider_references")
    return rows.select(
        *LINE_KEYS,
        *carry,
        "rate_index",
        "r",
        F.expr(f"case when {refs} is null then 'inline' else 'references' end").alias(
            "provider_form"
        ),
        F.expr(
            f"coalesce(array_compact(transform({arr(refs)}, x -> {number_text('x')})), cast(array() as array<string>))"
        ).alias("in_nr_provider_references"),
    )


def listed_rates(rates: DataFrame) -> DataFrame:
    return rates.select(*LINE_KEYS, "rate_index", "provider_form", "in_nr_provider_references")


def price_rows(rates: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per object price of each rate, values copied exactly."""
    rows = _explode_objects(
        rates, arr(get("r", "negotiated_prices")), "price_index", "p", [*LINE_KEYS, *carry, "rate_index"]
    )
    empty = "cast(array() as array<string>)"
    return rows.select(
        *LINE_KEYS,
        *carry,
        "rate_index",
        "price_index",
        _text("p", "negotiated_type").alias("in_np_negotiated_type"),
        F.expr("try_variant_get(p, '$.negotiated_rate', 'double')").alias("in_np_negotiated_rate"),
        _text("p", "expiration_date").alias("in_np_expiration_date"),
        _text("p", "billing_class").alias("in_np_billing_class"),
        F.expr(f"coalesce(try_variant_get(p, '$.service_code', 'array<string>'), {empty})").alias(
            "in_np_service_codes"
        ),
        F.expr(f"coalesce(try_variant_get(p, '$.billing_code_modifier', 'array<string>'), {empty})").alias(
            "in_np_billing_code_modifiers"
        ),
        _text("p", "additional_information").alias("in_np_additional_information"),
    )


def _entries(df: DataFrame, groups_sql: str, keep: list[str]) -> DataFrame:
    rows = _explode_objects(df, groups_sql, "entry_index", "e", keep)
    return rows.select(
        *keep,
        "entry_index",
        F.expr("coalesce(try_variant_get(e, '$.npi', 'array<bigint>'), cast(array() as array<bigint>))").alias(
            "provider_npi_list"
        ),
        F.expr(text(get(get("e", "tin"), "type"))).alias("provider_tin_type"),
        F.expr(text(get(get("e", "tin"), "value"))).alias("provider_tin_value"),
    )


def inline_entries(rates: DataFrame) -> DataFrame:
    """Provider entries of inline rates, located by the item line and rate index."""
    inline = rates.where(F.col("provider_form") == "inline")
    return _entries(inline, arr(get("r", "provider_groups")), [*LINE_KEYS, "rate_index"]).select(
        "source_id",
        F.lit("negotiated_rates").alias("provider_parent"),
        "shard",
        "line_no",
        "rate_index",
        "entry_index",
        "provider_npi_list",
        "provider_tin_type",
        "provider_tin_value",
    )


def group_entries(groups: DataFrame) -> DataFrame:
    """Provider entries of kept provider groups (rate_index -1)."""
    return _entries(groups, arr(get("v", "provider_groups")), [*LINE_KEYS, "provider_group_id"]).select(
        "source_id",
        F.lit("provider_references").alias("provider_parent"),
        "shard",
        "line_no",
        F.lit(-1).cast("bigint").alias("rate_index"),
        "entry_index",
        "provider_npi_list",
        "provider_tin_type",
        "provider_tin_value",
        "provider_group_id",
    )


def referenced_group_ids(rates: DataFrame) -> DataFrame:
    """Distinct (source_id, provider_group_id) over the ids of kept rates.

    A partial aggregate runs before the shuffle, so each task sends each id of
    its documents once, however many rates repeat it.
    """
    return (
        rates.select("source_id", F.explode("in_nr_provider_references").alias("provider_group_id"))
        .distinct()
    )


def referenced_groups(checked: DataFrame) -> DataFrame:
    """Provider lines that a kept rate of the same document refers to and that break no rule."""
    return checked.where(F.col("referenced") & (F.size("rules") == 0))


def referenced_groups_report(groups: DataFrame) -> DataFrame:
    return groups.select(
        *LINE_KEYS,
        "provider_group_id",
        F.expr(
            f"cast(coalesce(size(filter({arr(get('v', 'provider_groups'))}, e -> {is_obj('e')})), 0) as bigint)"
        ).alias("entries"),
    )
