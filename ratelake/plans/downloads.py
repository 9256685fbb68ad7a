"""Download jobs: listed documents to staging, remote provider locations to rows.

``fetch_documents`` copies every listed ``http(s)`` document to the shared
staging folder of the session (under ``spark.checkpoint.dir``) and reports
one status row per listing; the staged files then feed ``ingest_documents``.

``remote_provider_locations`` resolves provider groups that a document
publishes only as a ``location`` address: each distinct address is fetched
once, wherever many groups share it, its ``provider_groups`` are flattened
like inline groups, and the entries are joined back to every line that
points there. Lines whose address cannot be fetched or read keep one row
with the error, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.json import arr, get, is_obj, text, with_parsed_object
from ratelake.operators.providers import provider_facts
from ratelake.session import materialize, staging_path
from ratelake.sources.fetch import fetch_bodies, fetch_documents
from ratelake.sources.tables import read_table

LINE = ["source_id", "shard", "line_no"]

# Settings of the registered queries: few, short retries, so that a run over
# a manifest whose hosts cannot be reached reports every listing promptly.
QUERY_MAX_ATTEMPTS = 3
QUERY_BACKOFF_S = 0.2


def located_groups(provider_lines: DataFrame) -> DataFrame:
    """Provider lines that are one JSON object with a string ``location``."""
    facts = provider_facts(provider_lines).where(F.col("json_ok") & F.col("has_location"))
    return facts.select(
        *LINE,
        "provider_group_id",
        F.expr(
            "case when schema_of_variant(variant_get(v, '$.location')) = 'STRING' "
            "then variant_get(v, '$.location', 'string') end"
        ).alias("location"),
    ).where(F.col("location").isNotNull())


def remote_provider_locations(located: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per located line and entry of the groups its address returns.

    ``bodies`` holds (uri, body, http_status, attempts, error) per distinct
    address, as :func:`ratelake.sources.fetch.fetch_bodies` returns; it is
    read twice, so pass it materialized. A body
    must be one JSON object with a ``provider_groups`` array; entries are
    its object elements (non-objects keep their positions). Lines without
    entries (fetch failed, unreadable body, no groups) give one row with
    NULL entry columns and the reason in ``error``.
    """
    parsed = with_parsed_object(bodies, "body", "doc")
    resolved = parsed.select(
        F.col("uri").alias("location"),
        "http_status",
        "attempts",
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("doc").isNull(), F.lit("body is not one JSON object"))
        .when(F.expr(f"{arr(get('doc', 'provider_groups'))} is null"), F.lit("body has no provider_groups array"))
        .alias("error"),
        "doc",
    )
    joined = located.join(resolved, "location")
    entries = (
        joined.where(F.col("error").isNull())
        .select(
            *LINE,
            "provider_group_id",
            "location",
            "http_status",
            "attempts",
            F.posexplode(F.expr(arr(get("doc", "provider_groups")))).alias("entry_index", "e"),
        )
        .where(F.expr(is_obj("e")))
        .select(
            *LINE,
            "provider_group_id",
            "location",
            F.col("entry_index").cast("bigint"),
            F.expr("coalesce(try_variant_get(e, '$.npi', 'array<bigint>'), cast(array() as array<bigint>))").alias(
                "provider_npi_list"
            ),
            F.expr(text(get(get("e", "tin"), "type"))).alias("provider_tin_type"),
            F.expr(text(get(get("e", "tin"), "value"))).alias("provider_tin_value"),
            "http_status",
            "attempts",
            F.lit(None).cast("string").alias("error"),
        )
    )
    without = joined.join(entries.select(*LINE).distinct(), LINE, "left_anti").select(
        *LINE,
        "provider_group_id",
        "location",
        F.lit(None).cast("bigint").alias("entry_index"),
        F.lit(None).cast("array<bigint>").alias("provider_npi_list"),
        F.lit(None).cast("string").alias("provider_tin_type"),
        F.lit(None).cast("string").alias("provider_tin_value"),
        "http_status",
        "attempts",
        F.coalesce("error", F.lit("no provider entries")).alias("error"),
    )
    return entries.unionByName(without)


def fetch_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download the manifest's https listings to a fresh staging folder; one status row each."""
    manifest = read_table(spark, tables_dir, "rate_manifest")
    return fetch_documents(
        manifest,
        staging_path(spark, "fetched"),
        max_attempts=QUERY_MAX_ATTEMPTS,
        backoff_s=QUERY_BACKOFF_S,
    )


def remote_provider_locations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the provider groups of a run that are published only as a remote location."""
    located = located_groups(read_table(spark, tables_dir, "provider_lines")).persist()
    # Fetched once and kept: the bodies feed two branches, and a download
    # must not be repeated because a plan reads its result twice.
    bodies = materialize(
        fetch_bodies(
            located.select(F.col("location").alias("uri")),
            max_attempts=QUERY_MAX_ATTEMPTS,
            backoff_s=QUERY_BACKOFF_S,
        )
    )
    return remote_provider_locations(located, bodies)
