"""Provider lines: parse, type-check and check each provider group.

A provider line is one element of a document's top-level
``provider_references`` array: a group id and the providers (NPI lists with a
tax id) that rates refer to by that id. Ids are JSON numbers; they are turned
into key text (:func:`ratelake.functions.json.number_text`) so that the same
number always matches, whichever way it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.json import absent, arr, get, is_obj, num_ok, number_text, with_parsed_object
from ratelake.operators.items import provider_groups_ok


def provider_missing_fields(v: str) -> str:
    """SQL: required members a referenced provider group lacks, as dotted paths, each once."""
    groups = get(v, "provider_groups")
    tin = get("e", "tin")
    per_entry = (
        "array_compact(array("
        f"case when {absent(get('e', 'npi'))} then 'provider_groups.npi' end, "
        f"case when {absent(get(tin, 'type'))} then 'provider_groups.tin.type' end, "
        f"case when {absent(get(tin, 'value'))} then 'provider_groups.tin.value' end))"
    )
    return (
        "array_distinct(concat("
        f"case when {absent(groups)} then array('provider_groups') else array() end, "
        f"flatten(transform(coalesce({arr(groups)}, array()), e -> case when {is_obj('e')} then {per_entry} else array() end))))"
    )


def provider_facts(provider_lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per provider line: the parsed group, its id as key text, and its own rules.

    Columns: source_id, shard, line_no, v, json_ok, wrong_type,
    provider_group_id (key text, NULL unless a number), has_location,
    missing (array<string>, fields a referenced group must have), base_rules
    (rules that hold whether or not the group is referenced), and the
    ``carry`` columns of the input.
    """
    parsed = with_parsed_object(provider_lines.select("source_id", "shard", "line_no", "line", *carry), "line", "v").drop("line")
    gid = get("v", "provider_group_id")
    typed = parsed.select(
        "source_id",
        "shard",
        "line_no",
        *carry,
        "v",
        F.col("v").isNotNull().alias("json_ok"),
        F.expr(
            f"v is not null and not ({num_ok(gid)} and {provider_groups_ok(get('v', 'provider_groups'))})"
        ).alias("wrong_type"),
        F.expr(number_text(gid)).alias("provider_group_id"),
        F.expr(f"{get('v', 'location')} is not null").alias("has_location"),
        F.expr(f"{absent(gid)}").alias("missing_key"),
        F.expr(f"case when v is not null then {provider_missing_fields('v')} end").alias("missing"),
    )
    base_rules = F.expr(
        """
        case when not json_ok or wrong_type then array('malformed')
        else array_compact(array(
            case when missing_key then 'missing_key' end,
            case when has_location then 'location' end))
        end
        """
    )
    return typed.withColumn("base_rules", base_rules).drop("missing_key")


def checked_providers(facts: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Provider facts with ``referenced`` and the full ``rules`` of each line.

    ``referenced_ids`` holds distinct (source_id, provider_group_id) pairs; the
    left join on both keys is planned by AQE as a broadcast when the id set is
    small and as a shuffle join otherwise. Ids never match across documents.
    """
    refs = referenced_ids.select(
        F.col("source_id").alias("_ref_source_id"),
        F.col("provider_group_id").alias("_ref_group_id"),
    )
    joined = facts.join(
        refs,
        (facts["source_id"] == refs["_ref_source_id"]) & (facts["provider_group_id"] == refs["_ref_group_id"]),
        "left",
    )
    referenced = F.col("_ref_group_id").isNotNull()
    rules = F.when(
        ~F.array_contains("base_rules", "malformed") & referenced & (F.size("missing") > 0),
        F.concat("base_rules", F.array(F.lit("missing_field"))),
    ).otherwise(F.col("base_rules"))
    return (
        joined.withColumn("referenced", referenced)
        .withColumn("rules", rules)
        .drop("_ref_source_id", "_ref_group_id")
    )
