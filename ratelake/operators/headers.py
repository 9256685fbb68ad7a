"""Root headers: the plan fields of each document, with the manifest's override."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.json import get, number_text, with_parsed_object

HEADER_FIELDS = (
    "reporting_entity_name",
    "reporting_entity_type",
    "last_updated_on",
    "version",
    "plan_market_type",
    "plan_name",
    "plan_id_type",
    "plan_id",
)
PLAN_FIELDS = ("plan_name", "plan_id_type", "plan_id", "plan_market_type")


def parsed_headers(root_headers: DataFrame) -> DataFrame:
    """Each header row with its body parsed (``h`` is NULL unless one JSON object)."""
    return with_parsed_object(root_headers.select("source_id", "body"), "body", "h")


def _member_text(key: str) -> F.Column:
    x = get("h", key)
    if key == "plan_id":
        # A numeric plan id becomes its decimal text.
        return F.expr(f"coalesce({number_text(x)}, try_variant_get({x}, '$', 'string'), '')")
    return F.expr(f"coalesce(try_variant_get({x}, '$', 'string'), '')")


def plan_overrides(manifest: DataFrame) -> DataFrame:
    """Per listed document, the plan id override of its first listing (NULL or -1: none)."""
    first_listing = F.struct(F.col("listed_at").isNull(), F.col("listed_at"), F.col("plan_id"))
    return manifest.groupBy("source_id").agg(
        F.min_by("plan_id", first_listing).alias("override_plan_id")
    )


def plan_headers(root_headers: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per readable header: the eight fields as text and the applied override.

    Fields are "" when absent or null and are kept exactly as written. A
    listing's plan id other than NULL and -1 replaces ``plan_id`` as decimal
    text (0 and 99 too); ``plan_id_type`` is never touched.
    """
    parsed = parsed_headers(root_headers).where(F.col("h").isNotNull())
    fields = parsed.select("source_id", *[_member_text(k).alias(k) for k in HEADER_FIELDS])
    overrides = plan_overrides(manifest)
    joined = fields.join(overrides, "source_id", "left")
    applies = F.col("override_plan_id").isNotNull() & (F.col("override_plan_id") != -1)
    return joined.select(
        "source_id",
        *[k for k in HEADER_FIELDS if k != "plan_id"],
        F.when(applies, F.col("override_plan_id").cast("string")).otherwise(F.col("plan_id")).alias("plan_id"),
        F.coalesce(applies, F.lit(False)).alias("overridden"),
    ).select("source_id", *HEADER_FIELDS, "overridden")


def header_payers(headers: DataFrame) -> DataFrame:
    """Per document, its payer: the header's entity name without outer blanks."""
    return headers.select("source_id", F.trim("reporting_entity_name").alias("payer"))
