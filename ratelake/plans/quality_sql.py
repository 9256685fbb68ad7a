"""The data-quality reports restated as plain SQL (DuckDB dialect) over the raw tables.

Item and provider statements build on
:data:`ratelake.plans.selection_sql.SELECTION_CTES`; the manifest, fileset
and header statements stand alone. The test suite compares each statement
with its Spark query on whole tables.
"""

from __future__ import annotations

from ratelake.plans.selection_sql import SELECTION_CTES, id_text


def _with(body: str) -> str:
    return f"WITH {SELECTION_CTES.strip()},\n{body.strip()}\n"


def _key_state(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') IS NULL THEN 'absent' WHEN json_type({j}, '{path}') = 'NULL' THEN 'null' ELSE 'present' END"


def _positions(source: str, array: str, name: str) -> str:
    """Explode ``array`` (a JSON list expression) of ``source`` rows into ``name`` with ``name_index``."""
    return (
        f"SELECT *, unnest({array}) AS {name}, unnest(range(len({array}))) AS {name}_index FROM {source}"
    )


# Valid item lines (one JSON object), their object rates and listed flag.
VALID_ITEM_CTES = f"""
valid_items AS (
    SELECT source_id, shard, line_no, j,
           coalesce(code_type IN ('CPT', 'HCPCS') AND code IN (SELECT billing_code FROM codes), false) AS listed_any,
           code_type, code
    FROM items WHERE j IS NOT NULL
),
valid_rates AS (
    SELECT source_id, shard, line_no, j, listed_any, r, CAST(r_index AS BIGINT) AS rate_index
    FROM ({_positions("(SELECT *, coalesce(json_extract(j, '$.negotiated_rates[*]'), []) AS rl FROM valid_items)", "rl", "r")})
    WHERE json_type(r) = 'OBJECT'
)
"""


def _items_with(body: str) -> str:
    return _with(f"{VALID_ITEM_CTES.strip()}\n{body.strip()}")


ITEM_KEY_PRESENCE_SQL = _items_with(
    f"""
SELECT source_id, shard, line_no,
       {_key_state('j', '$.description')} AS description,
       {_key_state('j', '$.bundled_codes')} AS bundled_codes,
       {_key_state('j', '$.covered_services')} AS covered_services,
       CAST(len(list_filter(coalesce(json_extract(j, '$.negotiated_rates[*]'), []),
                            lambda r: json_type(r) = 'OBJECT' AND json_type(r, '$.provider_references') IS NOT NULL)) AS BIGINT)
           AS rates_with_references,
       CAST(len(list_filter(coalesce(json_extract(j, '$.negotiated_rates[*]'), []),
                            lambda r: json_type(r) = 'OBJECT' AND json_type(r, '$.provider_references') IS NULL)) AS BIGINT)
           AS rates_inline
FROM valid_items
"""
)


def _non_objects(section: str, source: str, array: str, name: str, rate_index: str) -> str:
    return (
        f"SELECT '{section}' AS section, source_id, shard, line_no, '{name}' AS array, "
        f"CAST({rate_index} AS BIGINT) AS rate_index, CAST(x_index AS BIGINT) AS index "
        f"FROM ({_positions(f'(SELECT *, coalesce(json_extract({array}), []) AS xl FROM {source})', 'xl', 'x')}) "
        "WHERE json_type(x) <> 'OBJECT'"
    )


NON_OBJECT_ELEMENTS_SQL = _items_with(
    f"""
, valid_groups AS (
    SELECT source_id, shard, line_no, j FROM groups WHERE j IS NOT NULL
), inline_rates AS (
    SELECT * FROM valid_rates WHERE json_extract(r, '$.provider_references') IS NULL
)
{_non_objects('in_network', 'valid_items', "j, '$.negotiated_rates[*]'", 'negotiated_rates', '-1')}
UNION ALL
{_non_objects('in_network', 'valid_items', "j, '$.bundled_codes[*]'", 'bundled_codes', '-1')}
UNION ALL
{_non_objects('in_network', 'valid_rates', "r, '$.negotiated_prices[*]'", 'negotiated_rates.negotiated_prices', 'rate_index')}
UNION ALL
{_non_objects('in_network', 'inline_rates', "r, '$.provider_groups[*]'", 'provider_groups', 'rate_index')}
UNION ALL
{_non_objects('provider_references', 'valid_groups', "j, '$.provider_groups[*]'", 'provider_groups', '-1')}
"""
)

COVERED_SERVICES_ITEMS_SQL = _items_with(
    """
SELECT source_id, shard, line_no, listed_any AS listed
FROM valid_items WHERE json_type(j, '$.covered_services') IS NOT NULL
"""
)

COVERED_SERVICES_FLATTENED_SQL = _items_with(
    f"""
SELECT source_id, shard, line_no, CAST(c_index AS BIGINT) AS index,
       coalesce(json_extract_string(c, '$.billing_code_type'), '') AS billing_code_type,
       coalesce(json_extract_string(c, '$.billing_code'), '') AS billing_code,
       coalesce(json_extract_string(c, '$.billing_code_type_version'), '') AS billing_code_type_version,
       coalesce(json_extract_string(c, '$.description'), '') AS description
FROM ({_positions("(SELECT *, coalesce(json_extract(j, '$.covered_services[*]'), []) AS cl FROM valid_items WHERE listed_any)", "cl", "c")})
WHERE json_type(c) = 'OBJECT'
"""
)

PROFESSIONAL_WITHOUT_PLACE_SQL = _items_with(
    f"""
SELECT source_id, shard, line_no, rate_index, CAST(p_index AS BIGINT) AS price_index
FROM ({_positions("(SELECT *, coalesce(json_extract(r, '$.negotiated_prices[*]'), []) AS pl FROM valid_rates WHERE listed_any)", "pl", "p")})
WHERE json_type(p) = 'OBJECT'
  AND json_type(p, '$.billing_class') = 'VARCHAR' AND json_extract_string(p, '$.billing_class') = 'professional'
  AND coalesce(json_type(p, '$.service_code'), 'NULL') = 'NULL'
"""
)

UNLISTED_ITEMS_SQL = _items_with(
    """
SELECT source_id, code_type AS billing_code_type,
       CASE WHEN code_type NOT IN ('CPT', 'HCPCS') THEN 'code_type' ELSE 'not_listed' END AS reason,
       count(*) AS lines
FROM valid_items
WHERE code_type IS NOT NULL AND code IS NOT NULL AND NOT listed_any
GROUP BY ALL
"""
)



def _absent_list(j: str, paths: list[tuple[str, str]]) -> str:
    """The names whose member is absent or null, as a list."""
    cases = ", ".join(f"CASE WHEN coalesce(json_type({j}, '{p}'), 'NULL') = 'NULL' THEN '{n}' END" for n, p in paths)
    return f"list_filter([{cases}], lambda f: f IS NOT NULL)"


_PRICE_FIELDS = [(f"negotiated_rates.negotiated_prices.{m}", f"$.{m}") for m in ("negotiated_type", "billing_class", "expiration_date", "negotiated_rate")]
_BUNDLE_FIELDS = [(f"bundled_codes.{m}", f"$.{m}") for m in ("billing_code_type", "billing_code", "billing_code_type_version")]

MISSING_FIELDS_SQL = _items_with(
    f"""
, item_missing AS (
    SELECT source_id, shard, line_no,
           {_absent_list('j', [('billing_code_type', '$.billing_code_type'), ('billing_code', '$.billing_code')])} AS f
    FROM valid_items
    UNION ALL
    SELECT source_id, shard, line_no,
           {_absent_list('j', [(m, f'$.{m}') for m in ('name', 'billing_code_type_version', 'negotiation_arrangement', 'negotiated_rates')])}
    FROM valid_items WHERE listed_any
    UNION ALL
    SELECT source_id, shard, line_no,
           list_filter([CASE WHEN coalesce(json_type(r, '$.negotiated_prices'), 'NULL') = 'NULL' THEN 'negotiated_rates.negotiated_prices' END,
                        CASE WHEN coalesce(json_type(r, '$.provider_references'), 'NULL') = 'NULL'
                              AND coalesce(json_type(r, '$.provider_groups'), 'NULL') = 'NULL' THEN 'negotiated_rates.provider' END],
                       lambda f: f IS NOT NULL)
    FROM valid_rates WHERE listed_any
    UNION ALL
    SELECT source_id, shard, line_no, {_absent_list('p', _PRICE_FIELDS)}
    FROM valid_rates, LATERAL (SELECT unnest(coalesce(json_extract(r, '$.negotiated_prices[*]'), [])) AS p)
    WHERE listed_any AND json_type(p) = 'OBJECT'
    UNION ALL
    SELECT source_id, shard, line_no, {_absent_list('b', _BUNDLE_FIELDS)}
    FROM valid_items, LATERAL (SELECT unnest(coalesce(json_extract(j, '$.bundled_codes[*]'), [])) AS b)
    WHERE listed_any AND json_type(b) = 'OBJECT'
),
listed_refs AS (
    SELECT DISTINCT source_id, unnest(list_transform(coalesce(json_extract(r, '$.provider_references[*]'), []),
                                                     lambda x: {id_text('x')})) AS provider_group_id
    FROM valid_rates WHERE listed_any
),
provider_missing AS (
    SELECT g.source_id, g.shard, g.line_no,
           {_absent_list('g.j', [('provider_group_id', '$.provider_group_id')])} AS f
    FROM groups g WHERE g.j IS NOT NULL
    UNION ALL
    SELECT g.source_id, g.shard, g.line_no,
           list_concat({_absent_list('g.j', [('provider_groups', '$.provider_groups')])},
                       flatten(list_transform(list_filter(coalesce(json_extract(g.j, '$.provider_groups[*]'), []), lambda e: json_type(e) = 'OBJECT'),
                                              lambda e: {_absent_list('e', [('provider_groups.npi', '$.npi'), ('provider_groups.tin.type', '$.tin.type'), ('provider_groups.tin.value', '$.tin.value')])})))
    FROM groups g
    WHERE g.j IS NOT NULL AND EXISTS (
        SELECT 1 FROM listed_refs r WHERE r.source_id = g.source_id
          AND r.provider_group_id = {id_text("json_extract(g.j, '$.provider_group_id')")}
    )
)
SELECT DISTINCT 'in_network' AS section, source_id, shard, line_no, unnest(f) AS field FROM item_missing
UNION ALL
SELECT DISTINCT 'provider_references' AS section, source_id, shard, line_no, unnest(f) AS field FROM provider_missing
"""
)

MALFORMED_LINES_SQL = _with(
    """
SELECT 'in_network' AS section, source_id, shard, line_no,
       CASE WHEN j IS NULL THEN 'not_json' ELSE 'wrong_type' END AS reason
FROM items WHERE NOT well_formed
UNION ALL
SELECT 'provider_references' AS section, source_id, shard, line_no,
       CASE WHEN j IS NULL THEN 'not_json' ELSE 'wrong_type' END AS reason
FROM groups WHERE NOT well_formed
"""
)

REPEATED_ITEMS_SQL = """
SELECT source_id, arg_min(shard, (shard, line_no)) AS first_shard, arg_min(line_no, (shard, line_no)) AS first_line_no,
       count(*) AS copies
FROM network_lines
GROUP BY source_id, line
HAVING count(*) >= 2
"""

MANIFEST_SOURCE_PATHS_SQL = """
WITH parts AS (
    SELECT DISTINCT source_id, uri FROM rate_manifest
),
split AS (
    SELECT source_id, uri,
           lower(regexp_extract(uri, '^([^:/?#]*)://', 1)) AS scheme,
           regexp_replace(uri, '^[^:/?#]*://', '') AS rest
    FROM parts
),
keyed AS (
    SELECT source_id, uri, scheme, regexp_extract(rest, '^([^/]*)', 1) AS host,
           split_part(regexp_replace(regexp_replace(rest, '^[^/]*', ''), '^/', ''), '?', 1) AS key
    FROM split
)
SELECT source_id, uri, scheme, host, key,
       CASE WHEN key = '' OR ends_with(key, '/') THEN '' ELSE regexp_extract(key, '([^/]*)$', 1) END AS file_name,
       scheme IN ('s3', 'gs') AS cloud,
       scheme IN ('http', 'https') AS fetch
FROM keyed
"""

_FILESET_INVENTORY_BODY = """
files AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS fileset, regexp_extract(path, '([^/]*)$', 1) AS file_name, size_bytes
    FROM fileset_files
),
roots AS (
    SELECT fileset, min(file_name) AS root_name FROM files
    WHERE contains(file_name, '.json') AND contains(file_name, 'root.json')
    GROUP BY fileset
),
inventory AS (
    SELECT f.fileset, f.file_name,
           CASE WHEN contains(f.file_name, '.json') AND f.file_name = r.root_name THEN 'root'
                WHEN contains(f.file_name, '.json') AND starts_with(f.file_name, 'in_network_') THEN 'in_network'
                WHEN contains(f.file_name, '.json') AND starts_with(f.file_name, 'provider_references_') THEN 'provider_references'
                ELSE 'ignored' END AS role,
           ends_with(f.file_name, '.gz') AS compressed, f.size_bytes, r.root_name IS NOT NULL AS has_root
    FROM files f LEFT JOIN roots r ON f.fileset = r.fileset
)
"""

FILESET_INVENTORY_SQL = f"WITH {_FILESET_INVENTORY_BODY.strip()}\nSELECT * FROM inventory\n"

SHARD_SIZE_PROFILE_SQL = f"""WITH {_FILESET_INVENTORY_BODY.strip()}
SELECT fileset, role, count(*) AS shards, sum(size_bytes) AS total_bytes, max(size_bytes) AS max_bytes,
       count(*) FILTER (WHERE compressed) AS compressed
FROM inventory WHERE role IN ('in_network', 'provider_references')
GROUP BY fileset, role
"""

HEADER_QUALITY_SQL = """
WITH heads AS (
    SELECT source_id,
           CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) = 'OBJECT'
                THEN CAST(body AS JSON) END AS j
    FROM root_headers
),
fields AS (
    SELECT source_id, j,
           CASE WHEN json_type(j, '$.last_updated_on') = 'VARCHAR' THEN json_extract_string(j, '$.last_updated_on') END AS d,
           coalesce(json_type(j, '$.last_updated_on'), 'NULL') = 'NULL' AS d_absent,
           (coalesce(json_type(j, '$.plan_name'), 'NULL') <> 'NULL')::INT + (coalesce(json_type(j, '$.plan_id_type'), 'NULL') <> 'NULL')::INT
             + (coalesce(json_type(j, '$.plan_id'), 'NULL') <> 'NULL')::INT + (coalesce(json_type(j, '$.plan_market_type'), 'NULL') <> 'NULL')::INT AS plan_present,
           CASE WHEN json_type(j, '$.reporting_entity_name') = 'VARCHAR' THEN json_extract_string(j, '$.reporting_entity_name') END AS name
    FROM heads
)
SELECT source_id, j IS NOT NULL AS json_ok,
       CASE WHEN j IS NULL THEN NULL WHEN d_absent THEN 'missing'
            WHEN regexp_full_match(d, '\\d{4}-\\d{2}-\\d{2}') THEN 'iso'
            WHEN regexp_full_match(d, '\\d{2}/\\d{2}/\\d{4}') THEN 'us' ELSE 'other' END AS date_form,
       CASE WHEN j IS NULL THEN NULL WHEN plan_present = 4 THEN 'complete' WHEN plan_present = 0 THEN 'missing' ELSE 'partial' END AS plan_fields,
       CASE WHEN j IS NULL THEN NULL ELSE coalesce(json_type(j, '$.plan_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) END AS numeric_plan_id,
       CASE WHEN j IS NULL THEN NULL ELSE coalesce(name <> trim(name), false) END AS name_blanks
FROM fields
"""
