"""The selection restated as plain SQL over the raw line tables (DuckDB dialect).

These statements say what the selection queries return without sharing any
code with them: they read ``network_lines``, ``provider_lines``,
``service_codes``, ``root_headers`` and ``rate_manifest`` as tables of raw
text and walk the JSON with DuckDB's JSON functions. The test suite runs both
and compares the rows, so a change to the Spark plans that alters a result
shows up as a disagreement here.

Statements are built from shared common table expressions:

* ``codes``: the distinct non-null billing codes wanted.
* ``items``: every item line with its parse, type check, rules and whether
  it is kept (listed and breaking no rule).
* ``rates`` / ``prices``: object elements of kept items with 0-based indexes.
* ``ref_ids``: distinct group ids that kept rates refer to, per document.
* ``groups``: every provider line with its id text, rules and whether it is
  kept.
"""

from __future__ import annotations

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_INT = "('BIGINT', 'UBIGINT')"


def _t(j: str, path: str) -> str:
    """JSON type of a member, 'NULL' when missing or null."""
    return f"coalesce(json_type({j}, '{path}'), 'NULL')"


def _is(j: str, path: str, types: str) -> str:
    """A single member is missing, null or one of ``types``."""
    return f"({_t(j, path)} IN ('NULL', {types[1:-1]}))"


def _each(j: str, path: str, types: str) -> str:
    """Every value a wildcard path reaches is null or one of ``types``."""
    return f"coalesce(list_bool_and(list_transform(json_type({j}, '{path}'), lambda t: t IN ('NULL', {types[1:-1]}))), true)"


def _absent(j: str, path: str) -> str:
    return f"({_t(j, path)} = 'NULL')"


def _objects(j: str, path: str) -> str:
    """The object elements a wildcard path reaches."""
    return f"list_filter(coalesce(json_extract({j}, '{path}'), []), lambda e: json_type(e) = 'OBJECT')"


def _any(j: str, path: str, pred: str) -> str:
    """Some object element reached by ``path`` satisfies ``pred`` (over ``e``)."""
    return f"coalesce(list_bool_or(list_transform({_objects(j, path)}, lambda e: {pred})), false)"


def id_text(x: str) -> str:
    """A JSON number as key text: integers without fraction, others in shortest decimal form."""
    return (
        f"CASE WHEN json_type({x}) IN {_INT} THEN CAST({x} AS VARCHAR) "
        f"WHEN json_type({x}) = 'DOUBLE' THEN CASE WHEN CAST({x} AS DOUBLE) = trunc(CAST({x} AS DOUBLE)) "
        f"THEN CAST(CAST(CAST({x} AS DOUBLE) AS HUGEINT) AS VARCHAR) ELSE CAST(CAST({x} AS DOUBLE) AS VARCHAR) END END"
    )


_STR = "('VARCHAR')"

_ITEM_TYPES_OK = " AND ".join(
    [_is("j", f"$.{m}", _STR) for m in ("negotiation_arrangement", "name", "billing_code_type", "billing_code_type_version", "billing_code", "description")]
    + [_is("j", f"$.{m}", "('ARRAY')") for m in ("bundled_codes", "covered_services", "negotiated_rates")]
    + [_each("j", f"$.bundled_codes[*].{m}", _STR) for m in ("billing_code_type", "billing_code_type_version", "billing_code", "description")]
    + [
        _each("j", "$.negotiated_rates[*].provider_references", "('ARRAY')"),
        _each("j", "$.negotiated_rates[*].provider_references[*]", _NUM),
        _each("j", "$.negotiated_rates[*].provider_groups", "('ARRAY')"),
        _each("j", "$.negotiated_rates[*].provider_groups[*].npi", "('ARRAY')"),
        _each("j", "$.negotiated_rates[*].provider_groups[*].npi[*]", _INT),
        _each("j", "$.negotiated_rates[*].provider_groups[*].tin", "('OBJECT')"),
        _each("j", "$.negotiated_rates[*].provider_groups[*].tin.type", _STR),
        _each("j", "$.negotiated_rates[*].provider_groups[*].tin.value", _STR),
        _each("j", "$.negotiated_rates[*].negotiated_prices", "('ARRAY')"),
        _each("j", "$.negotiated_rates[*].negotiated_prices[*].negotiated_rate", _NUM),
        _each("j", "$.negotiated_rates[*].negotiated_prices[*].service_code", "('ARRAY')"),
        _each("j", "$.negotiated_rates[*].negotiated_prices[*].service_code[*]", _STR),
        _each("j", "$.negotiated_rates[*].negotiated_prices[*].billing_code_modifier", "('ARRAY')"),
        _each("j", "$.negotiated_rates[*].negotiated_prices[*].billing_code_modifier[*]", _STR),
    ]
    + [
        _each("j", f"$.negotiated_rates[*].negotiated_prices[*].{m}", _STR)
        for m in ("negotiated_type", "expiration_date", "billing_class", "additional_information")
    ]
)

_ITEM_MISSING = " OR ".join(
    [_absent("j", f"$.{m}") for m in ("name", "billing_code_type_version", "negotiation_arrangement", "negotiated_rates")]
    + [
        _any(
            "j",
            "$.negotiated_rates[*]",
            f"{_absent('e', '$.negotiated_prices')} OR ({_absent('e', '$.provider_references')} AND {_absent('e', '$.provider_groups')})",
        ),
        _any(
            "j",
            "$.negotiated_rates[*].negotiated_prices[*]",
            " OR ".join(_absent("e", f"$.{m}") for m in ("negotiated_type", "billing_class", "expiration_date", "negotiated_rate")),
        ),
        _any(
            "j",
            "$.bundled_codes[*]",
            " OR ".join(_absent("e", f"$.{m}") for m in ("billing_code_type", "billing_code", "billing_code_type_version")),
        ),
    ]
)

_PROFESSIONAL_WITHOUT_PLACE = _any(
    "j",
    "$.negotiated_rates[*].negotiated_prices[*]",
    f"json_extract_string(e, '$.billing_class') = 'professional' AND {_absent('e', '$.service_code')}",
)

_PROVIDER_TYPES_OK = " AND ".join(
    [
        _is("j", "$.provider_group_id", _NUM),
        _is("j", "$.provider_groups", "('ARRAY')"),
        _each("j", "$.provider_groups[*].npi", "('ARRAY')"),
        _each("j", "$.provider_groups[*].npi[*]", _INT),
        _each("j", "$.provider_groups[*].tin", "('OBJECT')"),
        _each("j", "$.provider_groups[*].tin.type", _STR),
        _each("j", "$.provider_groups[*].tin.value", _STR),
    ]
)

def _provider_missing(j: str) -> str:
    """A referenced group lacks its entries, or an entry its NPI list or tax id parts."""
    return f"{_absent(j, '$.provider_groups')} OR " + _any(
        j,
        "$.provider_groups[*]",
        f"{_absent('e', '$.npi')} OR {_absent('e', '$.tin.type')} OR {_absent('e', '$.tin.value')}",
    )

# Shared common table expressions: line parses, rules, kept items and groups.
SELECTION_CTES = f"""
codes AS (
    SELECT DISTINCT billing_code FROM service_codes WHERE billing_code IS NOT NULL
),
item_parsed AS (
    SELECT source_id, shard, line_no,
           CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j0
    FROM network_lines
),
item_typed AS (
    SELECT source_id, shard, line_no,
           CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
    FROM item_parsed
),
item_checked AS (
    SELECT *,
           j IS NOT NULL AND {_ITEM_TYPES_OK} AS well_formed,
           CASE WHEN json_type(j, '$.billing_code_type') = 'VARCHAR' THEN json_extract_string(j, '$.billing_code_type') END AS code_type,
           CASE WHEN json_type(j, '$.billing_code') = 'VARCHAR' THEN json_extract_string(j, '$.billing_code') END AS code
    FROM item_typed
),
items AS (
    SELECT c.*,
           CASE WHEN NOT c.well_formed THEN ['malformed']
           ELSE list_filter([
               CASE WHEN {_absent('j', '$.billing_code_type')} OR {_absent('j', '$.billing_code')} THEN 'missing_key' END,
               CASE WHEN json_type(j, '$.covered_services') IS NOT NULL THEN 'covered_services' END,
               CASE WHEN listed AND ({_ITEM_MISSING}) THEN 'missing_field' END,
               CASE WHEN listed AND {_PROFESSIONAL_WITHOUT_PLACE} THEN 'service_code' END
           ], lambda r: r IS NOT NULL) END AS rules
    FROM (
        SELECT i.*, i.well_formed AND i.code_type IN ('CPT', 'HCPCS')
                    AND i.code IN (SELECT billing_code FROM codes) AS listed
        FROM item_checked i
    ) c
),
kept AS (
    SELECT source_id, shard, line_no, j FROM items WHERE listed AND len(rules) = 0
),
rate_elems AS (
    SELECT source_id, shard, line_no, unnest(l) AS r, unnest(range(len(l))) AS rate_index
    FROM (SELECT *, coalesce(json_extract(j, '$.negotiated_rates[*]'), []) AS l FROM kept)
),
rates AS (
    SELECT source_id, shard, line_no, CAST(rate_index AS BIGINT) AS rate_index, r,
           CASE WHEN json_type(r, '$.provider_references') IS NULL THEN 'inline' ELSE 'references' END AS provider_form
    FROM rate_elems WHERE json_type(r) = 'OBJECT'
),
rate_ids AS (
    SELECT *,
           CASE WHEN provider_form = 'inline' THEN CAST([] AS VARCHAR[])
           ELSE list_filter(list_transform(coalesce(json_extract(r, '$.provider_references[*]'), []),
                                           lambda x: {id_text('x')}), lambda x: x IS NOT NULL) END AS ids
    FROM rates
),
ref_ids AS (
    SELECT DISTINCT source_id, unnest(ids) AS provider_group_id FROM rate_ids
),
price_elems AS (
    SELECT source_id, shard, line_no, rate_index, unnest(l) AS p, unnest(range(len(l))) AS price_index
    FROM (SELECT *, coalesce(json_extract(r, '$.negotiated_prices[*]'), []) AS l FROM rates)
),
prices AS (
    SELECT source_id, shard, line_no, rate_index, CAST(price_index AS BIGINT) AS price_index, p
    FROM price_elems WHERE json_type(p) = 'OBJECT'
),
group_parsed AS (
    SELECT source_id, shard, line_no,
           CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j0
    FROM provider_lines
),
group_checked AS (
    SELECT source_id, shard, line_no, j,
           j IS NOT NULL AND {_PROVIDER_TYPES_OK} AS well_formed
    FROM (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM group_parsed)
),
group_ided AS (
    SELECT g.*,
           CASE WHEN g.well_formed THEN {id_text("json_extract(g.j, '$.provider_group_id')")} END AS provider_group_id
    FROM group_checked g
),
groups AS (
    SELECT g.*,
           r.provider_group_id IS NOT NULL AS referenced,
           CASE WHEN NOT g.well_formed THEN ['malformed']
           ELSE list_filter([
               CASE WHEN {_absent('g.j', '$.provider_group_id')} THEN 'missing_key' END,
               CASE WHEN json_type(g.j, '$.location') IS NOT NULL THEN 'location' END,
               CASE WHEN r.provider_group_id IS NOT NULL AND ({_provider_missing('g.j')}) THEN 'missing_field' END
           ], lambda x: x IS NOT NULL) END AS rules
    FROM group_ided g
    LEFT JOIN ref_ids r ON g.source_id = r.source_id AND g.provider_group_id = r.provider_group_id
),
kept_groups AS (
    SELECT * FROM groups WHERE referenced AND len(rules) = 0
)
"""


def _with(body: str) -> str:
    return f"WITH {SELECTION_CTES.strip()}\n{body.strip()}\n"


SERVICE_LIST_SQL = "SELECT DISTINCT billing_code FROM service_codes WHERE billing_code IS NOT NULL"

LISTED_ITEMS_SQL = _with(
    """
SELECT source_id, shard, line_no,
       coalesce(json_extract_string(j, '$.name'), '') AS in_name,
       coalesce(json_extract_string(j, '$.description'), '') AS in_description,
       coalesce(json_extract_string(j, '$.negotiation_arrangement'), '') AS in_negotiation_arrangement,
       coalesce(json_extract_string(j, '$.billing_code_type'), '') AS in_billing_code_type,
       coalesce(json_extract_string(j, '$.billing_code'), '') AS in_billing_code,
       coalesce(json_extract_string(j, '$.billing_code_type_version'), '') AS in_billing_code_type_version
FROM kept
"""
)

BUNDLE_COMPONENTS_SQL = _with(
    """
SELECT source_id, shard, line_no, CAST(bundle_index AS BIGINT) AS bundle_index,
       coalesce(json_extract_string(b, '$.billing_code_type'), '') AS in_bc_billing_code_type,
       coalesce(json_extract_string(b, '$.billing_code'), '') AS in_bc_billing_code,
       coalesce(json_extract_string(b, '$.billing_code_type_version'), '') AS in_bc_billing_code_type_version,
       coalesce(json_extract_string(b, '$.description'), '') AS in_bc_description
FROM (
    SELECT source_id, shard, line_no, unnest(l) AS b, unnest(range(len(l))) AS bundle_index
    FROM (SELECT *, coalesce(json_extract(j, '$.bundled_codes[*]'), []) AS l FROM kept)
)
WHERE json_type(b) = 'OBJECT'
"""
)

LISTED_RATES_SQL = _with(
    """
SELECT source_id, shard, line_no, rate_index, provider_form, ids AS in_nr_provider_references
FROM rate_ids
"""
)

LISTED_PRICES_SQL = _with(
    """
SELECT source_id, shard, line_no, rate_index, price_index,
       coalesce(json_extract_string(p, '$.negotiated_type'), '') AS in_np_negotiated_type,
       CAST(json_extract(p, '$.negotiated_rate') AS DOUBLE) AS in_np_negotiated_rate,
       coalesce(json_extract_string(p, '$.expiration_date'), '') AS in_np_expiration_date,
       coalesce(json_extract_string(p, '$.billing_class'), '') AS in_np_billing_class,
       coalesce(json_extract_string(p, '$.service_code[*]'), []) AS in_np_service_codes,
       coalesce(json_extract_string(p, '$.billing_code_modifier[*]'), []) AS in_np_billing_code_modifiers,
       coalesce(json_extract_string(p, '$.additional_information'), '') AS in_np_additional_information
FROM prices
"""
)

REFERENCED_GROUP_IDS_SQL = _with("SELECT source_id, provider_group_id FROM ref_ids")

REFERENCED_GROUPS_SQL = _with(
    """
SELECT source_id, shard, line_no, provider_group_id,
       CAST(len(list_filter(coalesce(json_extract(j, '$.provider_groups[*]'), []),
                            lambda e: json_type(e) = 'OBJECT')) AS BIGINT) AS entries
FROM kept_groups
"""
)

_ENTRY_COLUMNS = """
       CAST(entry_index AS BIGINT) AS entry_index,
       coalesce(list_transform(coalesce(json_extract(e, '$.npi[*]'), []), lambda x: CAST(x AS BIGINT)), []) AS provider_npi_list,
       coalesce(json_extract_string(e, '$.tin.type'), '') AS provider_tin_type,
       coalesce(json_extract_string(e, '$.tin.value'), '') AS provider_tin_value
"""

GROUP_PROVIDERS_SQL = _with(
    f"""
SELECT source_id, 'negotiated_rates' AS provider_parent, shard, line_no, rate_index, {_ENTRY_COLUMNS}
FROM (
    SELECT source_id, shard, line_no, rate_index, unnest(l) AS e, unnest(range(len(l))) AS entry_index
    FROM (SELECT *, coalesce(json_extract(r, '$.provider_groups[*]'), []) AS l FROM rates WHERE provider_form = 'inline')
)
WHERE json_type(e) = 'OBJECT'
UNION ALL
SELECT source_id, 'provider_references' AS provider_parent, shard, line_no, CAST(-1 AS BIGINT) AS rate_index, {_ENTRY_COLUMNS}
FROM (
    SELECT source_id, shard, line_no, unnest(l) AS e, unnest(range(len(l))) AS entry_index
    FROM (SELECT *, coalesce(json_extract(j, '$.provider_groups[*]'), []) AS l FROM kept_groups)
)
WHERE json_type(e) = 'OBJECT'
"""
)

VALIDATION_REPORT_SQL = _with(
    """
SELECT source_id, 'in_network' AS section, shard, line_no, unnest(rules) AS rule FROM items
UNION ALL
SELECT source_id, 'provider_references' AS section, shard, line_no, unnest(rules) AS rule FROM groups
"""
)

GROUP_ID_TEXT_SQL = f"""
SELECT source_id, shard, line_no, {id_text("json_extract(j, '$.provider_group_id')")} AS id_text
FROM (
    SELECT source_id, shard, line_no, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
    FROM provider_lines
)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.provider_group_id') IN {_NUM}
"""

PLAN_HEADERS_SQL = """
WITH heads AS (
    SELECT source_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM root_headers
),
overrides AS (
    SELECT source_id, max(plan_id) AS plan_id
    FROM rate_manifest WHERE plan_id IS NOT NULL AND plan_id <> -1
    GROUP BY source_id
)
SELECT h.source_id,
       coalesce(json_extract_string(j, '$.reporting_entity_name'), '') AS reporting_entity_name,
       coalesce(json_extract_string(j, '$.reporting_entity_type'), '') AS reporting_entity_type,
       coalesce(json_extract_string(j, '$.last_updated_on'), '') AS last_updated_on,
       coalesce(json_extract_string(j, '$.version'), '') AS version,
       coalesce(json_extract_string(j, '$.plan_market_type'), '') AS plan_market_type,
       coalesce(json_extract_string(j, '$.plan_name'), '') AS plan_name,
       coalesce(json_extract_string(j, '$.plan_id_type'), '') AS plan_id_type,
       coalesce(CAST(o.plan_id AS VARCHAR), json_extract_string(j, '$.plan_id'), '') AS plan_id,
       o.plan_id IS NOT NULL AS overridden
FROM heads h LEFT JOIN overrides o ON h.source_id = o.source_id
WHERE json_type(j) = 'OBJECT'
"""
