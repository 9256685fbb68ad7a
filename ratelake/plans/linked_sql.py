"""The linked table and its views restated as plain SQL (DuckDB dialect).

Record ids follow the same rule as :mod:`ratelake.functions.ids`: the MD5 of
the record kind and its place in the input, joined by the unit separator
(U+001F). Restating that rule here lets the whole table, ids and parent links
included, be compared row for row with the Spark job.
"""

from __future__ import annotations

from ratelake.plans.prices_sql import PRICED_CTES
from ratelake.plans.providers_sql import PROVIDER_CTES
from ratelake.plans.selection_sql import PLAN_HEADERS_SQL, SELECTION_CTES


def _id(kind: str, *parts: str) -> str:
    cast = ", ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"md5(concat_ws(chr(31), '{kind}', {cast}))"


_STRINGS = (
    "reporting_entity_name", "reporting_entity_type", "last_updated_on", "version", "plan_market_type",
    "plan_name", "plan_id_type", "plan_id", "in_name", "in_description", "in_negotiation_arrangement",
    "in_billing_code_type", "in_billing_code", "in_billing_code_type_version", "in_bc_description",
    "in_bc_billing_code_type", "in_bc_billing_code", "in_bc_billing_code_type_version", "provider_tin_value",
    "provider_tin_type", "provider_group_id", "uuid", "parent_uuid", "record_type", "provider_parent",
)
_COLUMNS = (
    "source_id", *_STRINGS, "provider_npi_list", "in_nr_provider_references", "in_np_negotiated_type",
    "in_np_billing_class", "in_np_expiration_date", "in_np_additional_information", "in_np_service_codes",
    "in_np_billing_code_modifiers", "in_np_negotiated_rate",
)
_ZERO = {
    "provider_npi_list": "CAST([] AS BIGINT[])",
    "in_nr_provider_references": "CAST([] AS VARCHAR[])",
    "in_np_service_codes": "CAST([] AS VARCHAR[])",
    "in_np_billing_code_modifiers": "CAST([] AS VARCHAR[])",
    "in_np_negotiated_rate": "CAST(0.0 AS DOUBLE)",
}


def _record(source: str, **values: str) -> str:
    values.setdefault("source_id", "source_id")
    cols = ", ".join(f"{values.get(c, _ZERO.get(c, chr(39) * 2))} AS {c}" for c in _COLUMNS)
    return f"SELECT {cols} FROM {source}"


def _text(j: str, key: str) -> str:
    return f"coalesce(json_extract_string({j}, '$.{key}'), '')"


_ROOT = _id("root", "source_id")
_ITEM = _id("in_network", "source_id", "shard", "line_no")
_RATE = _id("negotiated_rate", "source_id", "shard", "line_no", "rate_index")
_GROUP = _id("provider_group", "source_id", "shard", "line_no")
_ENTRY_KEYS = ("source_id", "shard", "line_no", "rate_index", "entry_index")

LINKED_CTES = f"""
header_rows AS ({PLAN_HEADERS_SQL.strip()}),
docs AS (SELECT DISTINCT source_id FROM header_rows),
lk AS (SELECT * FROM kept WHERE source_id IN (SELECT source_id FROM docs)),
lrates AS (SELECT * FROM rate_ids WHERE source_id IN (SELECT source_id FROM docs)),
lprices AS (SELECT * FROM prices WHERE source_id IN (SELECT source_id FROM docs)),
lgroups AS (SELECT * FROM kept_groups WHERE source_id IN (SELECT source_id FROM docs)),
lbundles AS (
    SELECT source_id, shard, line_no, b, CAST(b_index AS BIGINT) AS bundle_index
    FROM (
        SELECT source_id, shard, line_no, unnest(l) AS b, unnest(range(len(l))) AS b_index
        FROM (SELECT *, coalesce(json_extract(j, '$.bundled_codes[*]'), []) AS l FROM lk)
    )
    WHERE json_type(b) = 'OBJECT'
),
lentries AS (
    SELECT source_id, shard, line_no, rate_index, entry_index, e, 'negotiated_rates' AS provider_parent,
           {_RATE} AS parent_uuid
    FROM inline_entries WHERE source_id IN (SELECT source_id FROM docs)
    UNION ALL
    SELECT source_id, group_shard, group_line_no, CAST(-1 AS BIGINT), entry_index, e, 'provider_references',
           {_id("provider_group", "source_id", "group_shard", "group_line_no")}
    FROM group_entries WHERE source_id IN (SELECT source_id FROM docs)
),
linked AS (
    {_record("header_rows", **{k: k for k in ("reporting_entity_name", "reporting_entity_type", "last_updated_on", "version", "plan_market_type", "plan_name", "plan_id_type", "plan_id")}, uuid=_ROOT, record_type="'root'")}
    UNION ALL
    {_record("lk", in_name=_text("j", "name"), in_description=_text("j", "description"),
             in_negotiation_arrangement=_text("j", "negotiation_arrangement"),
             in_billing_code_type=_text("j", "billing_code_type"), in_billing_code=_text("j", "billing_code"),
             in_billing_code_type_version=_text("j", "billing_code_type_version"),
             uuid=_ITEM, parent_uuid=_ROOT, record_type="'in_network'")}
    UNION ALL
    {_record("lbundles", in_bc_description=_text("b", "description"), in_bc_billing_code_type=_text("b", "billing_code_type"),
             in_bc_billing_code=_text("b", "billing_code"), in_bc_billing_code_type_version=_text("b", "billing_code_type_version"),
             uuid=_id("bundled_codes", "source_id", "shard", "line_no", "bundle_index"), parent_uuid=_ITEM,
             record_type="'bundled_codes'")}
    UNION ALL
    {_record("lrates", in_nr_provider_references="ids", uuid=_RATE, parent_uuid=_ITEM, record_type="'negotiated_rate'")}
    UNION ALL
    {_record("lprices", in_np_negotiated_type=_text("p", "negotiated_type"), in_np_billing_class=_text("p", "billing_class"),
             in_np_expiration_date=_text("p", "expiration_date"),
             in_np_additional_information=_text("p", "additional_information"),
             in_np_service_codes="coalesce(json_extract_string(p, '$.service_code[*]'), [])",
             in_np_billing_code_modifiers="coalesce(json_extract_string(p, '$.billing_code_modifier[*]'), [])",
             in_np_negotiated_rate="CAST(json_extract(p, '$.negotiated_rate') AS DOUBLE)",
             uuid=_id("negotiated_prices", "source_id", "shard", "line_no", "rate_index", "price_index"),
             parent_uuid=_RATE, record_type="'negotiated_prices'")}
    UNION ALL
    {_record("lgroups", provider_group_id="provider_group_id", uuid=_GROUP, parent_uuid=_ROOT, record_type="'provider_group'")}
    UNION ALL
    {_record("lentries", provider_parent="provider_parent",
             provider_npi_list="coalesce(list_transform(coalesce(json_extract(e, '$.npi[*]'), []), lambda x: CAST(x AS BIGINT)), [])",
             uuid=_id("provider", *_ENTRY_KEYS), parent_uuid="parent_uuid", record_type="'provider'")}
    UNION ALL
    {_record("lentries", provider_tin_type=_text("e", "tin.type"), provider_tin_value=_text("e", "tin.value"),
             uuid=_id("tin", *_ENTRY_KEYS), parent_uuid="parent_uuid", record_type="'tin'")}
)
"""


def linked_with(body: str) -> str:
    """A statement over the shared expressions and the ``linked`` table."""
    return (
        f"WITH {SELECTION_CTES.strip()},\n{PRICED_CTES.strip()},\n{PROVIDER_CTES.strip()},\n"
        f"{LINKED_CTES.strip()}\n{body.strip()}\n"
    )


PARSE_FILESET_SQL = linked_with("SELECT * FROM linked")

GRAPH_VERTICES_SQL = linked_with("SELECT uuid AS vertex_id, record_type AS label, source_id FROM linked")

GRAPH_EDGES_SQL = linked_with(
    """
SELECT parent_uuid AS src, uuid AS dst, 'contains' AS label, source_id FROM linked WHERE record_type <> 'root'
UNION ALL
SELECT DISTINCT r.uuid, g.uuid, 'refers_to', r.source_id
FROM (SELECT source_id, uuid, unnest(in_nr_provider_references) AS gid FROM linked WHERE record_type = 'negotiated_rate') r
JOIN linked g ON g.record_type = 'provider_group' AND g.source_id = r.source_id AND g.provider_group_id = r.gid
"""
)

DOCUMENT_COUNTS_SQL = linked_with(
    """
, all_docs AS (
    SELECT source_id FROM root_headers UNION SELECT source_id FROM network_lines UNION SELECT source_id FROM provider_lines
),
rejected AS (
    SELECT source_id, count(*) AS n FROM (
        SELECT DISTINCT source_id, 'i' AS s, shard, line_no FROM items WHERE len(rules) > 0
        UNION ALL
        SELECT DISTINCT source_id, 'p', shard, line_no FROM groups WHERE len(rules) > 0
    ) GROUP BY source_id
)
SELECT d.source_id,
       (SELECT count(*) FROM network_lines x WHERE x.source_id = d.source_id) AS item_lines,
       (SELECT count(*) FROM provider_lines x WHERE x.source_id = d.source_id) AS provider_lines_read,
       coalesce((SELECT n FROM rejected x WHERE x.source_id = d.source_id), 0) AS rejected_lines,
       (SELECT count(*) FROM kept x WHERE x.source_id = d.source_id) AS kept_items,
       (SELECT count(*) FROM ref_ids x WHERE x.source_id = d.source_id) AS referenced_ids,
       (SELECT count(*) FROM kept_groups x WHERE x.source_id = d.source_id) AS matched_groups,
       (SELECT count(*) FROM codes) AS services,
       (SELECT count(*) FROM linked x WHERE x.source_id = d.source_id) AS records
FROM all_docs d
"""
)
