"""The provider analyses restated as plain SQL (DuckDB dialect) over the raw tables.

Built on :data:`ratelake.plans.selection_sql.SELECTION_CTES` and the
``priced`` / ``payers`` expressions of :mod:`ratelake.plans.prices_sql`, plus:

* ``rate_entries``: per kept rate, the provider entries it applies to (the
  entries of kept groups whose id it lists, or its own inline entries).
* ``pbp``: one row per kept price, provider entry and NPI position.
* ``all_refs``: ids of every object rate of every item line that is one JSON
  object, listed or not, once per rate.
* ``valid_groups``: every provider line that is one JSON object, with its
  id as key text.

Approximate counts have no statement here: an estimate is not a fixed value.
"""

from __future__ import annotations

from ratelake.plans.prices_sql import PRICED_CTES
from ratelake.plans.selection_sql import SELECTION_CTES, id_text



def _npi_list(e: str) -> str:
    """An entry's NPI list as BIGINTs, in order, repeats kept; [] when absent."""
    return f"coalesce(list_transform(coalesce(json_extract({e}, '$.npi[*]'), []), lambda x: CAST(x AS BIGINT)), [])"



PROVIDER_CTES = f"""
group_entries AS (
    SELECT source_id, provider_group_id, shard AS group_shard, line_no AS group_line_no,
           CAST(entry_index AS BIGINT) AS entry_index, e
    FROM (
        SELECT source_id, provider_group_id, shard, line_no, unnest(l) AS e, unnest(range(len(l))) AS entry_index
        FROM (SELECT *, coalesce(json_extract(j, '$.provider_groups[*]'), []) AS l FROM kept_groups)
    )
    WHERE json_type(e) = 'OBJECT'
),
inline_entries AS (
    SELECT source_id, shard, line_no, rate_index, CAST(entry_index AS BIGINT) AS entry_index, e
    FROM (
        SELECT source_id, shard, line_no, rate_index, unnest(l) AS e, unnest(range(len(l))) AS entry_index
        FROM (SELECT *, coalesce(json_extract(r, '$.provider_groups[*]'), []) AS l FROM rates WHERE provider_form = 'inline')
    )
    WHERE json_type(e) = 'OBJECT'
),
rate_groups AS (
    SELECT DISTINCT source_id, shard, line_no, rate_index, unnest(ids) AS provider_group_id
    FROM rate_ids WHERE provider_form = 'references'
),
rate_entries AS (
    SELECT r.source_id, r.shard, r.line_no, r.rate_index, g.provider_group_id, g.group_shard, g.group_line_no,
           g.entry_index, g.e
    FROM rate_groups r JOIN group_entries g
      ON r.source_id = g.source_id AND r.provider_group_id = g.provider_group_id
    UNION ALL
    SELECT source_id, shard, line_no, rate_index, '' AS provider_group_id, '' AS group_shard,
           CAST(-1 AS BIGINT) AS group_line_no, entry_index, e
    FROM inline_entries
),
pbp AS (
    SELECT source_id, shard, line_no, rate_index, price_index, group_shard, group_line_no, entry_index,
           CAST(npi_index AS BIGINT) AS npi_index, billing_code_type, billing_code, negotiated_type, billing_class,
           negotiated_rate, expiration_date, provider_group_id, npi, provider_tin_type, provider_tin_value
    FROM (
        SELECT p.source_id, p.shard, p.line_no, p.rate_index, p.price_index, x.group_shard, x.group_line_no,
               x.entry_index, p.in_billing_code_type AS billing_code_type, p.in_billing_code AS billing_code,
               p.in_np_negotiated_type AS negotiated_type, p.in_np_billing_class AS billing_class,
               p.in_np_negotiated_rate AS negotiated_rate, p.in_np_expiration_date AS expiration_date,
               x.provider_group_id,
               coalesce(json_extract_string(x.e, '$.tin.type'), '') AS provider_tin_type,
               coalesce(json_extract_string(x.e, '$.tin.value'), '') AS provider_tin_value,
               {_npi_list('x.e')} AS npis
        FROM priced p JOIN rate_entries x
          ON p.source_id = x.source_id AND p.shard = x.shard AND p.line_no = x.line_no AND p.rate_index = x.rate_index
    ), LATERAL (SELECT unnest(npis) AS npi, unnest(range(len(npis))) AS npi_index)
),
group_rows AS (
    SELECT source_id, shard, line_no, rate_index, entry_index,
           {_npi_list('e')} AS provider_npi_list,
           coalesce(json_extract_string(e, '$.tin.type'), '') AS provider_tin_type,
           coalesce(json_extract_string(e, '$.tin.value'), '') AS provider_tin_value
    FROM (
        SELECT source_id, shard, line_no, rate_index, entry_index, e FROM inline_entries
        UNION ALL
        SELECT source_id, group_shard, group_line_no, CAST(-1 AS BIGINT), entry_index, e FROM group_entries
    )
),
all_refs AS (
    SELECT DISTINCT source_id, shard, line_no, rate_index, listed, provider_group_id
    FROM (
        SELECT source_id, shard, line_no, rate_index, listed,
               unnest(list_transform(coalesce(json_extract(r, '$.provider_references[*]'), []), lambda x: {id_text('x')})) AS provider_group_id
        FROM (
            SELECT source_id, shard, line_no, unnest(l) AS r, unnest(range(len(l))) AS rate_index,
                   coalesce(code_type IN ('CPT', 'HCPCS') AND code IN (SELECT billing_code FROM codes), false) AS listed
            FROM (SELECT *, coalesce(json_extract(j, '$.negotiated_rates[*]'), []) AS l FROM items WHERE j IS NOT NULL)
        )
        WHERE json_type(r) = 'OBJECT'
    )
    WHERE provider_group_id IS NOT NULL
),
valid_groups AS (
    SELECT source_id, shard, line_no, line, j,
           CASE WHEN json_type(j, '$.provider_group_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN {id_text("json_extract(j, '$.provider_group_id')")} END AS provider_group_id
    FROM (
        SELECT source_id, shard, line_no, line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
        FROM provider_lines
    )
    WHERE json_type(j) = 'OBJECT'
)
"""


def _with(body: str) -> str:
    return f"WITH {SELECTION_CTES.strip()},\n{PRICED_CTES.strip()},\n{PROVIDER_CTES.strip()}\n{body.strip()}\n"


PRICE_BY_PROVIDER_SQL = _with("SELECT * FROM pbp")

NPI_FOOTPRINT_SQL = _with(
    """
SELECT npi, count(DISTINCT p.source_id) AS documents, count(DISTINCT h.payer) AS payers,
       count(DISTINCT billing_code) AS billing_codes,
       count(DISTINCT (p.source_id, shard, line_no, rate_index, price_index)) AS prices
FROM pbp p LEFT JOIN payers h ON p.source_id = h.source_id
GROUP BY npi
"""
)

NPI_TIN_DIRECTORY_SQL = _with(
    """
SELECT npi, provider_tin_type, provider_tin_value, count(DISTINCT source_id) AS documents
FROM (SELECT source_id, unnest(provider_npi_list) AS npi, provider_tin_type, provider_tin_value FROM group_rows)
GROUP BY ALL
"""
)

PAYER_NETWORK_OVERLAP_SQL = _with(
    """
, payer_npis AS (
    SELECT DISTINCT h.payer, p.npi FROM pbp p JOIN payers h ON p.source_id = h.source_id
),
sizes AS (SELECT payer, count(*) AS n FROM payer_npis GROUP BY payer)
SELECT a.payer AS payer_a, b.payer AS payer_b, count(*) AS shared,
       sa.n + sb.n - count(*) AS either, count(*) / (sa.n + sb.n - count(*)) AS jaccard
FROM payer_npis a JOIN payer_npis b ON a.npi IS NOT DISTINCT FROM b.npi AND a.payer < b.payer
JOIN sizes sa ON sa.payer = a.payer JOIN sizes sb ON sb.payer = b.payer
GROUP BY a.payer, b.payer, sa.n, sb.n
"""
)

PROVIDER_PRICE_RANK_SQL = _with(
    """
SELECT billing_code, negotiated_type, billing_class, npi, min_rate,
       CAST(dense_rank() OVER (PARTITION BY billing_code, negotiated_type, billing_class ORDER BY min_rate) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY billing_code, negotiated_type, billing_class) AS providers
FROM (
    SELECT billing_code, negotiated_type, billing_class, npi, min(negotiated_rate) AS min_rate
    FROM pbp GROUP BY ALL
)
"""
)

TIN_PRICE_ROLLUP_SQL = _with(
    """
SELECT provider_tin_value, billing_code,
       CAST(CASE grouping(provider_tin_value, billing_code) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       count(*) AS prices, sum(negotiated_rate) AS total_rate
FROM (
    SELECT DISTINCT ON (source_id, shard, line_no, rate_index, price_index, provider_tin_value)
           provider_tin_value, billing_code, negotiated_rate
    FROM pbp WHERE negotiated_type <> 'percentage'
)
GROUP BY ROLLUP (provider_tin_value, billing_code)
"""
)

RATE_FANOUT_SQL = _with(
    """
, reached AS (
    SELECT r.source_id, r.shard, r.line_no, r.rate_index, count(*) AS groups,
           sum(len(list_filter(coalesce(json_extract(g.j, '$.provider_groups[*]'), []), lambda e: json_type(e) = 'OBJECT'))) AS entries,
           sum(coalesce(list_sum(list_transform(list_filter(coalesce(json_extract(g.j, '$.provider_groups[*]'), []),
                                                            lambda e: json_type(e) = 'OBJECT'),
                                                lambda e: len(coalesce(json_extract(e, '$.npi[*]'), [])))), 0)) AS npis
    FROM rate_groups r JOIN kept_groups g ON r.source_id = g.source_id AND r.provider_group_id = g.provider_group_id
    GROUP BY ALL
),
own AS (
    SELECT source_id, shard, line_no, rate_index, count(*) AS entries,
           sum(len(coalesce(json_extract(e, '$.npi[*]'), []))) AS npis
    FROM inline_entries GROUP BY ALL
),
counted AS (
    SELECT source_id, shard, line_no, rate_index, count(*) AS prices FROM prices GROUP BY ALL
)
SELECT r.source_id, r.shard, r.line_no, r.rate_index,
       CAST(CASE WHEN r.provider_form = 'inline' THEN 0 ELSE coalesce(x.groups, 0) END AS BIGINT) AS groups,
       CAST(CASE WHEN r.provider_form = 'inline' THEN coalesce(o.entries, 0) ELSE coalesce(x.entries, 0) END AS BIGINT) AS entries,
       CAST(CASE WHEN r.provider_form = 'inline' THEN coalesce(o.npis, 0) ELSE coalesce(x.npis, 0) END AS BIGINT) AS npis,
       CAST(coalesce(c.prices, 0) AS BIGINT) AS prices,
       CAST(coalesce(c.prices, 0) * CASE WHEN r.provider_form = 'inline' THEN coalesce(o.npis, 0) ELSE coalesce(x.npis, 0) END AS BIGINT) AS expansion
FROM rates r
LEFT JOIN reached x ON r.source_id = x.source_id AND r.shard = x.shard AND r.line_no = x.line_no AND r.rate_index = x.rate_index
LEFT JOIN own o ON r.source_id = o.source_id AND r.shard = o.shard AND r.line_no = o.line_no AND r.rate_index = o.rate_index
LEFT JOIN counted c ON r.source_id = c.source_id AND r.shard = c.shard AND r.line_no = c.line_no AND r.rate_index = c.rate_index
"""
)

PROVIDER_ENTITY_CLUSTERS_SQL = _with(
    """
, edges AS (
    SELECT DISTINCT npi, provider_tin_type || chr(31) || provider_tin_value AS tin
    FROM (SELECT unnest(provider_npi_list) AS npi, provider_tin_type, provider_tin_value FROM group_rows)
    WHERE npi IS NOT NULL
),
links AS (
    SELECT DISTINCT a.npi AS x, b.npi AS y FROM edges a JOIN edges b ON a.tin = b.tin
),
reach(x, y) AS (
    SELECT x, y FROM links
    UNION
    SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x
),
comp AS (SELECT x AS npi, min(y) AS cluster FROM reach GROUP BY x),
sizes AS (
    SELECT c.cluster, count(DISTINCT c.npi) AS npis, count(DISTINCT e.tin) AS tins
    FROM comp c JOIN edges e ON e.npi = c.npi GROUP BY c.cluster
)
SELECT c.npi, c.cluster, s.npis, s.tins FROM comp c JOIN sizes s ON c.cluster = s.cluster
"""
).replace("WITH ", "WITH RECURSIVE ", 1)

UNUSED_PROVIDER_GROUPS_SQL = _with(
    """
SELECT g.source_id, g.shard, g.line_no, g.provider_group_id,
       CAST(coalesce(list_sum(list_transform(list_filter(coalesce(json_extract(g.j, '$.provider_groups[*]'), []),
                                                         lambda e: json_type(e) = 'OBJECT'),
                                             lambda e: len(coalesce(json_extract(e, '$.npi[*]'), [])))), 0) AS BIGINT) AS npis
FROM valid_groups g
WHERE NOT EXISTS (
    SELECT 1 FROM all_refs a WHERE a.source_id = g.source_id AND a.provider_group_id = g.provider_group_id
)
"""
)

DANGLING_PROVIDER_REFERENCES_SQL = _with(
    """
SELECT source_id, provider_group_id, count(*) AS rates, count(*) FILTER (WHERE listed) AS listed_rates
FROM all_refs a
WHERE NOT EXISTS (
    SELECT 1 FROM valid_groups g WHERE g.source_id = a.source_id AND g.provider_group_id = a.provider_group_id
)
GROUP BY source_id, provider_group_id
"""
)

DUPLICATE_GROUP_IDS_SQL = _with(
    """
SELECT source_id, provider_group_id, count(*) AS definitions, count(DISTINCT line) = 1 AS identical
FROM valid_groups WHERE provider_group_id IS NOT NULL
GROUP BY source_id, provider_group_id
HAVING count(*) >= 2
"""
)

REMOTE_LOCATION_GROUPS_SQL = _with(
    """
SELECT source_id, shard, line_no, provider_group_id,
       CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN json_extract_string(j, '$.location') END AS location
FROM valid_groups WHERE json_type(j, '$.location') IS NOT NULL
"""
)

CONFLICTING_PRICES_SQL = _with(
    """
SELECT x.source_id, x.billing_code_type, x.billing_code, p.in_negotiation_arrangement AS arrangement,
       x.negotiated_type, x.billing_class,
       array_to_string(list_sort(list_distinct(list_filter(p.in_np_service_codes, lambda c: c <> ''))), ',') AS places,
       array_to_string(list_sort(list_distinct(list_filter(
           coalesce(json_extract_string(r.p, '$.billing_code_modifier[*]'), []), lambda c: c <> ''))), ',') AS modifiers,
       x.provider_tin_type, x.provider_tin_value,
       count(DISTINCT x.negotiated_rate) AS rates, min(x.negotiated_rate) AS min_rate, max(x.negotiated_rate) AS max_rate
FROM pbp x
JOIN priced p USING (source_id, shard, line_no, rate_index, price_index)
JOIN prices r USING (source_id, shard, line_no, rate_index, price_index)
GROUP BY ALL
HAVING count(DISTINCT x.negotiated_rate) >= 2
"""
)
