"""The publication jobs restated as plain SQL (DuckDB dialect) over the raw tables.

Built on the price-by-provider expression of :mod:`ratelake.plans.providers_sql`
and the plan headers of :mod:`ratelake.plans.selection_sql`, plus:

* ``pubs``: one row per publication of a plan, with its date and its place
  (``seq``) in the plan's order (date, unreadable dates first, then source_id).
* ``points``: per document and price point, the minimum negotiated rate.
* ``pairs``: consecutive publications of a plan.
"""

from __future__ import annotations

from ratelake.plans.prices_sql import PRICED_CTES
from ratelake.plans.providers_sql import PROVIDER_CTES
from ratelake.plans.selection_sql import PLAN_HEADERS_SQL, SELECTION_CTES

_DATE = (
    "coalesce(CASE WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({d}, '%Y-%m-%d') END, "
    "CASE WHEN regexp_full_match({d}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({d}, '%m/%d/%Y') END)::DATE"
)

_PLAN = "reporting_entity_name, plan_name, plan_id_type, plan_id"
_POINT = "billing_code, negotiated_type, billing_class, provider_tin_value"

HEADER_CTES = f"""
header_rows AS ({PLAN_HEADERS_SQL.strip()}),
published_headers AS (
    SELECT source_id, {_DATE.format(d="last_updated_on")} AS published FROM header_rows
),
pubs AS (
    SELECT trim(h.reporting_entity_name) AS reporting_entity_name, h.plan_name, h.plan_id_type, h.plan_id,
           h.source_id, p.published,
           row_number() OVER (PARTITION BY trim(h.reporting_entity_name), h.plan_name, h.plan_id_type, h.plan_id
                              ORDER BY p.published ASC NULLS FIRST, h.source_id) AS seq
    FROM header_rows h JOIN published_headers p ON h.source_id = p.source_id
    WHERE h.plan_name <> '' AND h.plan_id <> ''
),
pairs AS (
    SELECT a.reporting_entity_name, a.plan_name, a.plan_id_type, a.plan_id,
           a.source_id AS old_source_id, b.source_id AS new_source_id
    FROM pubs a JOIN pubs b
      ON a.reporting_entity_name = b.reporting_entity_name AND a.plan_name = b.plan_name
     AND a.plan_id_type = b.plan_id_type AND a.plan_id = b.plan_id AND b.seq = a.seq + 1
)
"""

POINT_CTES = f"""
points AS (
    SELECT source_id, {_POINT}, min(negotiated_rate) AS rate FROM pbp GROUP BY ALL
),
paired AS (
    SELECT pr.*, o.billing_code AS ob, o.negotiated_type AS ot, o.billing_class AS oc, o.provider_tin_value AS ov,
           n.billing_code AS nb, n.negotiated_type AS nt, n.billing_class AS nc, n.provider_tin_value AS nv,
           o.rate AS old_rate, n.rate AS new_rate
    FROM pairs pr
    JOIN (
        SELECT p.old_source_id, p.new_source_id, o.billing_code, o.negotiated_type, o.billing_class, o.provider_tin_value
        FROM pairs p JOIN points o ON o.source_id = p.old_source_id
        UNION
        SELECT p.old_source_id, p.new_source_id, n.billing_code, n.negotiated_type, n.billing_class, n.provider_tin_value
        FROM pairs p JOIN points n ON n.source_id = p.new_source_id
    ) k ON k.old_source_id = pr.old_source_id AND k.new_source_id = pr.new_source_id
    LEFT JOIN points o ON o.source_id = pr.old_source_id AND o.billing_code = k.billing_code
         AND o.negotiated_type = k.negotiated_type AND o.billing_class = k.billing_class
         AND o.provider_tin_value = k.provider_tin_value
    LEFT JOIN points n ON n.source_id = pr.new_source_id AND n.billing_code = k.billing_code
         AND n.negotiated_type = k.negotiated_type AND n.billing_class = k.billing_class
         AND n.provider_tin_value = k.provider_tin_value
)
"""


def _headers_only(body: str) -> str:
    return f"WITH {HEADER_CTES.strip()}\n{body.strip()}\n"


def _with_points(body: str) -> str:
    return (
        f"WITH {SELECTION_CTES.strip()},\n{PRICED_CTES.strip()},\n{PROVIDER_CTES.strip()},\n"
        f"{HEADER_CTES.strip()},\n{POINT_CTES.strip()}\n{body.strip()}\n"
    )


LATEST_PUBLICATIONS_SQL = _headers_only(
    f"""
SELECT p.reporting_entity_name, p.plan_name, p.plan_id_type, p.plan_id, p.source_id, p.published AS last_updated,
       c.n AS publications, (SELECT min(listed_at) FROM rate_manifest m WHERE m.source_id = p.source_id) AS first_listed
FROM pubs p
JOIN (SELECT {_PLAN}, count(*) AS n FROM pubs GROUP BY ALL) c
  ON c.reporting_entity_name = p.reporting_entity_name AND c.plan_name = p.plan_name
 AND c.plan_id_type = p.plan_id_type AND c.plan_id = p.plan_id
WHERE p.seq = c.n
"""
)

LATE_LISTINGS_SQL = _headers_only(
    """
SELECT source_id, published, first_listed, CAST(floor((epoch(first_listed) - epoch(CAST(published AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
FROM (
    SELECT m.source_id, min(m.listed_at) AS first_listed, any_value(p.published) AS published
    FROM rate_manifest m JOIN published_headers p ON m.source_id = p.source_id
    WHERE p.published IS NOT NULL
    GROUP BY m.source_id
)
WHERE floor((epoch(first_listed) - epoch(CAST(published AS TIMESTAMP))) / 86400) > 31
"""
)

PRICE_CHANGES_SQL = _with_points(
    """
SELECT reporting_entity_name, plan_name, plan_id_type, plan_id, old_source_id, new_source_id,
       coalesce(ob, nb) AS billing_code, coalesce(ot, nt) AS negotiated_type, coalesce(oc, nc) AS billing_class,
       coalesce(ov, nv) AS provider_tin_value, old_rate, new_rate,
       CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM paired
WHERE old_rate IS DISTINCT FROM new_rate
"""
)

UNCHANGED_PUBLICATIONS_SQL = _with_points(
    """
SELECT p.new_source_id AS source_id, p.old_source_id AS previous_source_id,
       NOT EXISTS (
           SELECT 1 FROM paired d
           WHERE d.new_source_id = p.new_source_id AND d.old_source_id = p.old_source_id
             AND d.old_rate IS DISTINCT FROM d.new_rate
       ) AS unchanged
FROM pairs p
"""
)

CURRENT_RATES_UPSERT_SQL = _with_points(
    f"""
, last_pub AS (
    SELECT p.* FROM pubs p
    WHERE p.seq = (SELECT max(q.seq) FROM pubs q WHERE q.reporting_entity_name = p.reporting_entity_name
                   AND q.plan_name = p.plan_name AND q.plan_id_type = p.plan_id_type AND q.plan_id = p.plan_id)
),
final AS (
    SELECT l.reporting_entity_name, l.plan_name, l.plan_id_type, l.plan_id, l.seq AS last_seq, x.source_id,
           x.billing_code, x.negotiated_type, x.billing_class, x.provider_tin_value, x.rate
    FROM last_pub l JOIN points x ON x.source_id = l.source_id
),
broken AS (
    -- The latest earlier publication where the point is missing or priced otherwise.
    SELECT f.reporting_entity_name, f.plan_name, f.plan_id_type, f.plan_id, f.billing_code, f.negotiated_type,
           f.billing_class, f.provider_tin_value, max(p.seq) AS b
    FROM final f JOIN pubs p
      ON p.reporting_entity_name = f.reporting_entity_name AND p.plan_name = f.plan_name
     AND p.plan_id_type = f.plan_id_type AND p.plan_id = f.plan_id AND p.seq < f.last_seq
    WHERE NOT EXISTS (
        SELECT 1 FROM points x
        WHERE x.source_id = p.source_id AND x.billing_code = f.billing_code AND x.negotiated_type = f.negotiated_type
          AND x.billing_class = f.billing_class AND x.provider_tin_value = f.provider_tin_value AND x.rate = f.rate
    )
    GROUP BY ALL
)
SELECT f.reporting_entity_name, f.plan_name, f.plan_id_type, f.plan_id, f.billing_code, f.negotiated_type,
       f.billing_class, f.provider_tin_value, f.rate, f.source_id, s.published AS since
FROM final f
LEFT JOIN broken b
  ON b.reporting_entity_name = f.reporting_entity_name AND b.plan_name = f.plan_name AND b.plan_id_type = f.plan_id_type
 AND b.plan_id = f.plan_id AND b.billing_code = f.billing_code AND b.negotiated_type = f.negotiated_type
 AND b.billing_class = f.billing_class AND b.provider_tin_value = f.provider_tin_value
JOIN pubs s
  ON s.reporting_entity_name = f.reporting_entity_name AND s.plan_name = f.plan_name AND s.plan_id_type = f.plan_id_type
 AND s.plan_id = f.plan_id AND s.seq = coalesce(b.b, 0) + 1
"""
)

_DATED = f"""
, dated AS (
    SELECT *, row_number() OVER (PARTITION BY {_PLAN} ORDER BY published, source_id) AS publication_no
    FROM (SELECT DISTINCT {_PLAN}, source_id, published FROM pubs WHERE published IS NOT NULL)
)
"""

PROVIDER_PRICE_HISTORY_SQL = _with_points(
    f"""
{_DATED.strip()}
SELECT {_PLAN}, {_POINT}, CAST(publication_no AS INTEGER) AS publication_no, published, source_id, rate,
       CASE WHEN earliest > 0 THEN rate / earliest END AS drift
FROM (
    SELECT d.*, x.* EXCLUDE (source_id),
           first_value(x.rate) OVER (PARTITION BY {_PLAN}, {_POINT} ORDER BY publication_no) AS earliest
    FROM dated d JOIN points x ON x.source_id = d.source_id
)
"""
)

NETWORK_CHANGES_SQL = _with_points(
    f"""
{_DATED.strip()},
steps AS (
    SELECT {_PLAN}, lag(source_id) OVER (PARTITION BY {_PLAN} ORDER BY publication_no) AS old_source_id, source_id AS new_source_id
    FROM dated
),
networks AS (SELECT source_id, npi, count(DISTINCT billing_code) AS billing_codes FROM pbp GROUP BY ALL)
SELECT s.*, n.npi, 'joined' AS change, n.billing_codes
FROM steps s JOIN networks n ON n.source_id = s.new_source_id
WHERE s.old_source_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM networks o WHERE o.source_id = s.old_source_id AND o.npi = n.npi)
UNION ALL
SELECT s.*, o.npi, 'left' AS change, o.billing_codes
FROM steps s JOIN networks o ON o.source_id = s.old_source_id
WHERE NOT EXISTS (SELECT 1 FROM networks n WHERE n.source_id = s.new_source_id AND n.npi = o.npi)
"""
)

PROVIDER_PAYER_COMPARISON_SQL = _with_points(
    f"""
, current_documents AS (
    SELECT source_id FROM pubs QUALIFY seq = max(seq) OVER (PARTITION BY {_PLAN})
),
payer_rates AS (
    SELECT x.npi, x.billing_code, x.negotiated_type, x.billing_class, trim(h.reporting_entity_name) AS payer, min(x.negotiated_rate) AS rate
    FROM pbp x JOIN header_rows h ON h.source_id = x.source_id
    WHERE x.source_id IN (SELECT source_id FROM current_documents) AND trim(h.reporting_entity_name) <> ''
    GROUP BY ALL
)
SELECT npi, billing_code, negotiated_type, billing_class, count(*) AS payers,
       first(payer ORDER BY rate, payer) AS lowest_payer, min(rate) AS lowest_rate,
       first(payer ORDER BY rate DESC, payer) AS highest_payer, max(rate) AS highest_rate,
       CASE WHEN min(rate) > 0 THEN max(rate) / min(rate) END AS ratio
FROM payer_rates
GROUP BY npi, billing_code, negotiated_type, billing_class
HAVING count(*) >= 2
"""
)
