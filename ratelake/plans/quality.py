"""Data-quality reports on lines, headers, filesets and the manifest.

These read every line (not only listed services), so each parses its table
once in a single narrow stage, with no shuffle unless it groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.dates import date_form
from ratelake.functions.json import arr, get, is_obj, key_state, text
from ratelake.functions.paths import uri_parts
from ratelake.operators.headers import PLAN_FIELDS, parsed_headers
from ratelake.operators.items import LISTED_CODE_TYPES, item_facts, string_member
from ratelake.operators.providers import provider_facts
from ratelake.sources.tables import RateTables, read_table

LINE = ["source_id", "shard", "line_no"]


def _valid_items(t: RateTables) -> DataFrame:
    return item_facts(t.network_lines, t.service_codes).where(F.col("json_ok"))


def item_key_presence(t: RateTables) -> DataFrame:
    """For every valid item line: state of three optional members and rate provider forms."""
    rates = arr(get("v", "negotiated_rates"))
    with_refs = f"coalesce(size(filter({rates}, r -> {is_obj('r')} and {get('r', 'provider_references')} is not null)), 0)"
    inline = f"coalesce(size(filter({rates}, r -> {is_obj('r')} and {get('r', 'provider_references')} is null)), 0)"
    return _valid_items(t).select(
        *LINE,
        F.expr(key_state(get("v", "description"))).alias("description"),
        F.expr(key_state(get("v", "bundled_codes"))).alias("bundled_codes"),
        F.expr(key_state(get("v", "covered_services"))).alias("covered_services"),
        F.expr(with_refs).cast("bigint").alias("rates_with_references"),
        F.expr(inline).cast("bigint").alias("rates_inline"),
    )


def _non_objects(df: DataFrame, array_sql: str, name: str, rate_index: F.Column, keep: list[str]) -> DataFrame:
    rows = df.select(*keep, rate_index.alias("rate_index"), F.posexplode(F.expr(array_sql)).alias("index", "x"))
    return rows.where(~F.expr(is_obj("x"))).select(
        *keep, F.lit(name).alias("array"), F.col("rate_index").cast("bigint"), F.col("index").cast("bigint")
    )


def non_object_elements(t: RateTables) -> DataFrame:
    """Non-object elements inside the nested object arrays of valid lines."""
    items = _valid_items(t).select(*LINE, "v")
    rates = items.select(
        *LINE, F.posexplode(F.expr(arr(get("v", "negotiated_rates")))).alias("ri", "r")
    ).where(F.expr(is_obj("r")))
    keep = list(LINE)
    parts = [
        _non_objects(items, arr(get("v", "negotiated_rates")), "negotiated_rates", F.lit(-1), keep),
        _non_objects(items, arr(get("v", "bundled_codes")), "bundled_codes", F.lit(-1), keep),
        _non_objects(rates, arr(get("r", "negotiated_prices")), "negotiated_rates.negotiated_prices", F.col("ri"), keep),
        _non_objects(
            rates.where(f"{get('r', 'provider_references')} is null"),
            arr(get("r", "provider_groups")), "provider_groups", F.col("ri"), keep,
        ),
    ]
    item_part = parts[0]
    for p in parts[1:]:
        item_part = item_part.unionByName(p)
    item_part = item_part.withColumn("section", F.lit("in_network"))
    providers = provider_facts(t.provider_lines).where(F.col("json_ok"))
    prov_part = _non_objects(
        providers, arr(get("v", "provider_groups")), "provider_groups", F.lit(-1), keep
    ).withColumn("section", F.lit("provider_references"))
    cols = ["section", *LINE, "array", "rate_index", "index"]
    return item_part.select(cols).unionByName(prov_part.select(cols))


def covered_services_items(t: RateTables) -> DataFrame:
    """Valid item lines that carry a ``covered_services`` member, listed or not."""
    return (
        _valid_items(t)
        .where(F.expr(f"{get('v', 'covered_services')} is not null"))
        .select(*LINE, "listed")
    )


def covered_services_flattened(t: RateTables) -> DataFrame:
    """The covered services of listed items as rows instead of a rejection."""
    listed = _valid_items(t).where(F.col("listed"))
    rows = listed.select(
        *LINE, F.posexplode(F.expr(arr(get("v", "covered_services")))).alias("index", "c")
    ).where(F.expr(is_obj("c")))
    return rows.select(
        *LINE,
        F.col("index").cast("bigint"),
        F.expr(text(get("c", "billing_code_type"))).alias("billing_code_type"),
        F.expr(text(get("c", "billing_code"))).alias("billing_code"),
        F.expr(text(get("c", "billing_code_type_version"))).alias("billing_code_type_version"),
        F.expr(text(get("c", "description"))).alias("description"),
    )


def professional_without_place(t: RateTables) -> DataFrame:
    """Professional prices of listed items without a place-of-service list."""
    listed = _valid_items(t).where(F.col("listed"))
    rates = listed.select(
        *LINE, F.posexplode(F.expr(arr(get("v", "negotiated_rates")))).alias("rate_index", "r")
    ).where(F.expr(is_obj("r")))
    prices = rates.select(
        *LINE, "rate_index", F.posexplode(F.expr(arr(get("r", "negotiated_prices")))).alias("price_index", "p")
    ).where(F.expr(is_obj("p")))
    sc = get("p", "service_code")
    return prices.where(
        F.expr(f"{string_member('p', 'billing_class')} = 'professional' and ({sc} is null or is_variant_null({sc}))")
    ).select(*LINE, F.col("rate_index").cast("bigint"), F.col("price_index").cast("bigint"))


def unlisted_items(t: RateTables) -> DataFrame:
    """Well-formed items the selection leaves out, by code type as written and reason."""
    facts = _valid_items(t).where(F.col("code_type").isNotNull() & F.col("code").isNotNull())
    reason = F.when(~F.col("code_type").isin(*LISTED_CODE_TYPES), "code_type").when(
        ~F.col("listed"), "not_listed"
    )
    return (
        facts.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("source_id", F.col("code_type").alias("billing_code_type"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def repeated_items(network_lines: DataFrame) -> DataFrame:
    """Item lines written more than once within a document (exact text).

    A first pass groups 32-byte digests, not the lines, to find candidate
    repeats; only candidate lines then go through the exact grouping on
    their text, so the full text of every line is never shuffled.
    """
    digests = network_lines.select(*LINE, "line", F.sha2("line", 256).alias("_h"))
    candidates = (
        digests.groupBy("source_id", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("source_id", "_h")
    )
    repeats = digests.join(candidates, ["source_id", "_h"], "left_semi")
    first = F.min(F.struct("shard", "line_no"))
    return (
        repeats.groupBy("source_id", "_h", "line")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
        .where(F.col("copies") >= 2)
        .select(
            "source_id",
            F.col("first.shard").alias("first_shard"),
            F.col("first.line_no").alias("first_line_no"),
            "copies",
        )
    )


def manifest_source_paths(manifest: DataFrame) -> DataFrame:
    """Each distinct listed address split into scheme, host, key and file name."""
    rows = manifest.select("source_id", "uri").distinct()
    parts = uri_parts(F.col("uri"))
    return rows.select("source_id", "uri", *[c.alias(n) for n, c in parts.items()])


def fileset_inventory(fileset_files: DataFrame) -> DataFrame:
    """Role of every file of each split fileset, and whether its fileset has a root."""
    files = fileset_files.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("fileset"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        "size_bytes",
    )
    json_files = F.col("file_name").contains(".json")
    root_candidate = json_files & F.col("file_name").contains("root.json")
    # The root is the first candidate name in byte order within its fileset.
    roots = (
        files.where(root_candidate)
        .groupBy("fileset")
        .agg(F.min("file_name").alias("root_name"))
    )
    joined = files.join(roots, "fileset", "left")
    role = (
        F.when(json_files & (F.col("file_name") == F.col("root_name")), "root")
        .when(json_files & F.col("file_name").startswith("in_network_"), "in_network")
        .when(json_files & F.col("file_name").startswith("provider_references_"), "provider_references")
        .otherwise("ignored")
    )
    return joined.select(
        "fileset",
        "file_name",
        role.alias("role"),
        F.col("file_name").endswith(".gz").alias("compressed"),
        "size_bytes",
        F.col("root_name").isNotNull().alias("has_root"),
    )


def shard_size_profile(fileset_files: DataFrame) -> DataFrame:
    """Per fileset and shard role: shard count, total and largest size, compressed shards."""
    inv = fileset_inventory(fileset_files).where(F.col("role").isin("in_network", "provider_references"))
    return inv.groupBy("fileset", "role").agg(
        F.count(F.lit(1)).alias("shards"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.count_if("compressed").alias("compressed"),
    )


def header_quality(root_headers: DataFrame) -> DataFrame:
    """Grade each root header: JSON, date form, plan fields, numeric plan id, name blanks."""
    h = parsed_headers(root_headers)
    present = [f"not ({get('h', k)} is null or is_variant_null({get('h', k)}))" for k in PLAN_FIELDS]
    n_present = " + ".join(f"cast({p} as int)" for p in present)
    date = F.expr(
        f"case when {get('h', 'last_updated_on')} is null or is_variant_null({get('h', 'last_updated_on')}) then null "
        f"else coalesce(try_variant_get(h, '$.last_updated_on', 'string'), '') end"
    )
    name = F.expr("try_variant_get(h, '$.reporting_entity_name', 'string')")
    ok = F.col("h").isNotNull()
    return h.select(
        "source_id",
        ok.alias("json_ok"),
        F.when(ok, date_form(date)).alias("date_form"),
        F.when(ok, F.expr(f"case {n_present} when 4 then 'complete' when 0 then 'missing' else 'partial' end")).alias(
            "plan_fields"
        ),
        F.when(ok, F.expr(f"coalesce(schema_of_variant({get('h', 'plan_id')}) rlike '^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)', false)")).alias(
            "numeric_plan_id"
        ),
        F.when(ok, F.coalesce(name != F.trim(name), F.lit(False))).alias("name_blanks"),
    )


# Entry points: (spark, tables folder) -> DataFrame -------------------------


def item_key_presence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_key_presence(RateTables.load(spark, tables_dir))


def non_object_elements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return non_object_elements(RateTables.load(spark, tables_dir))


def covered_services_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covered_services_items(RateTables.load(spark, tables_dir))


def covered_services_flattened_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covered_services_flattened(RateTables.load(spark, tables_dir))


def professional_without_place_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return professional_without_place(RateTables.load(spark, tables_dir))


def unlisted_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unlisted_items(RateTables.load(spark, tables_dir))


def repeated_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_items(read_table(spark, tables_dir, "network_lines"))


def manifest_source_paths_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_source_paths(read_table(spark, tables_dir, "rate_manifest"))


def fileset_inventory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileset_inventory(read_table(spark, tables_dir, "fileset_files"))


def shard_size_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_size_profile(read_table(spark, tables_dir, "fileset_files"))


def header_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_quality(read_table(spark, tables_dir, "root_headers"))
