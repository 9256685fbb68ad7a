"""The price analyses restated as plain SQL (DuckDB dialect) over the raw tables.

Built on :data:`ratelake.plans.selection_sql.SELECTION_CTES`, plus:

* ``priced``: each kept price with its item's code type, code and arrangement.
* ``payers``: per readable header, the entity name without outer blanks.

The test suite compares each statement with its Spark query on whole tables.
"""

from __future__ import annotations

from ratelake.plans.selection_sql import SELECTION_CTES

PRICED_CTES = """
priced AS (
    SELECT p.source_id, p.shard, p.line_no, p.rate_index, p.price_index,
           json_extract_string(k.j, '$.billing_code_type') AS in_billing_code_type,
           json_extract_string(k.j, '$.billing_code') AS in_billing_code,
           coalesce(json_extract_string(k.j, '$.negotiation_arrangement'), '') AS in_negotiation_arrangement,
           coalesce(json_extract_string(p.p, '$.negotiated_type'), '') AS in_np_negotiated_type,
           CAST(json_extract(p.p, '$.negotiated_rate') AS DOUBLE) AS in_np_negotiated_rate,
           coalesce(json_extract_string(p.p, '$.expiration_date'), '') AS in_np_expiration_date,
           coalesce(json_extract_string(p.p, '$.billing_class'), '') AS in_np_billing_class,
           coalesce(json_extract_string(p.p, '$.service_code[*]'), []) AS in_np_service_codes
    FROM prices p JOIN kept k ON p.source_id = k.source_id AND p.shard = k.shard AND p.line_no = k.line_no
),
payers AS (
    SELECT source_id, trim(coalesce(json_extract_string(CAST(body AS JSON), '$.reporting_entity_name'), '')) AS payer,
           coalesce(json_extract_string(CAST(body AS JSON), '$.last_updated_on'), '') AS last_updated_on
    FROM root_headers
    WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) = 'OBJECT'
)
"""


def _with(body: str) -> str:
    return f"WITH {SELECTION_CTES.strip()},\n{PRICED_CTES.strip()}\n{body.strip()}\n"


PRICE_STATS_BY_CODE_SQL = _with(
    """
SELECT in_billing_code_type AS billing_code_type, in_billing_code AS billing_code,
       in_np_negotiated_type AS negotiated_type, in_np_billing_class AS billing_class,
       count(*) AS prices, count(DISTINCT source_id) AS documents,
       min(in_np_negotiated_rate) AS min_rate, max(in_np_negotiated_rate) AS max_rate,
       avg(in_np_negotiated_rate) AS mean_rate, quantile_cont(in_np_negotiated_rate, 0.5) AS median_rate
FROM priced
GROUP BY ALL
"""
)

PAYER_PRICE_SPREAD_SQL = _with(
    """
SELECT billing_code, count(*) AS payers, min(m) AS min_median, max(m) AS max_median,
       CASE WHEN min(m) > 0 THEN max(m) / min(m) END AS spread
FROM (
    SELECT p.in_billing_code AS billing_code, h.payer, quantile_cont(p.in_np_negotiated_rate, 0.5) AS m
    FROM priced p JOIN payers h ON p.source_id = h.source_id
    WHERE p.in_np_negotiated_type = 'negotiated'
    GROUP BY ALL
)
GROUP BY billing_code
"""
)

TOP_CODES_PER_PAYER_SQL = _with(
    """
SELECT payer, CAST(rank AS INTEGER) AS rank, billing_code, mean_rate, prices
FROM (
    SELECT *, row_number() OVER (PARTITION BY payer ORDER BY mean_rate DESC, billing_code ASC) AS rank
    FROM (
        SELECT h.payer, p.in_billing_code AS billing_code, avg(p.in_np_negotiated_rate) AS mean_rate, count(*) AS prices
        FROM priced p JOIN payers h ON p.source_id = h.source_id
        WHERE p.in_np_negotiated_type = 'negotiated'
        GROUP BY ALL
    )
)
WHERE rank <= 10
"""
)

PRICE_CUBE_SQL = _with(
    """
SELECT in_np_negotiated_type AS negotiated_type, in_np_billing_class AS billing_class,
       in_billing_code_type AS billing_code_type, count(*) AS prices, avg(in_np_negotiated_rate) AS mean_rate
FROM priced
GROUP BY CUBE (in_np_negotiated_type, in_np_billing_class, in_billing_code_type)
"""
)

EXPIRED_PRICES_SQL = _with(
    """
SELECT source_id, shard, line_no, rate_index, price_index, expiration_date, published,
       CASE WHEN expires IS NULL THEN 'unreadable' ELSE 'expired' END AS status
FROM (
    SELECT p.*, p.in_np_expiration_date AS expiration_date,
           coalesce(CASE WHEN regexp_full_match(h.last_updated_on, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(h.last_updated_on, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(h.last_updated_on, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(h.last_updated_on, '%m/%d/%Y') END)::DATE AS published,
           CASE WHEN regexp_full_match(p.in_np_expiration_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(p.in_np_expiration_date, '%Y-%m-%d') END::DATE AS expires
    FROM priced p JOIN payers h ON p.source_id = h.source_id
)
WHERE published IS NOT NULL AND (expires IS NULL OR expires < published)
"""
)

SERVICE_COVERAGE_SQL = _with(
    """
SELECT c.billing_code,
       count(DISTINCT d.source_id) AS documents,
       count(DISTINCT h.payer) AS payers,
       coalesce(max(n.prices), 0) AS prices
FROM codes c
LEFT JOIN (SELECT DISTINCT source_id, json_extract_string(j, '$.billing_code') AS billing_code FROM kept) d
       ON d.billing_code = c.billing_code
LEFT JOIN payers h ON h.source_id = d.source_id
LEFT JOIN (SELECT in_billing_code, count(*) AS prices FROM priced GROUP BY ALL) n ON n.in_billing_code = c.billing_code
GROUP BY c.billing_code
"""
)

PLACE_OF_SERVICE_PRICES_SQL = _with(
    """
SELECT billing_code, place, count(*) AS prices, quantile_cont(rate, 0.5) AS median_rate
FROM (
    SELECT in_billing_code AS billing_code, unnest(list_distinct(in_np_service_codes)) AS place,
           in_np_negotiated_rate AS rate
    FROM priced
    WHERE in_np_billing_class = 'professional' AND in_np_negotiated_type = 'negotiated'
)
GROUP BY ALL
"""
)

SERVICE_PRICE_MATRIX_SQL = _with(
    """
SELECT in_billing_code AS billing_code,
       quantile_cont(in_np_negotiated_rate, 0.5) FILTER (WHERE in_np_billing_class = 'professional') AS professional,
       quantile_cont(in_np_negotiated_rate, 0.5) FILTER (WHERE in_np_billing_class = 'institutional') AS institutional,
       count(*) AS prices
FROM priced
WHERE in_np_negotiated_type = 'negotiated'
GROUP BY ALL
"""
)

PRICE_OUTLIERS_SQL = _with(
    """
, grouped AS (
    SELECT p.*, s.median
    FROM priced p
    JOIN (
        SELECT in_billing_code, in_np_negotiated_type, in_np_billing_class,
               quantile_cont(in_np_negotiated_rate, 0.5) AS median
        FROM priced GROUP BY ALL HAVING count(*) >= 5
    ) s USING (in_billing_code, in_np_negotiated_type, in_np_billing_class)
),
mads AS (
    SELECT in_billing_code, in_np_negotiated_type, in_np_billing_class,
           quantile_cont(abs(in_np_negotiated_rate - median), 0.5) AS mad
    FROM grouped GROUP BY ALL
)
SELECT source_id, shard, line_no, rate_index, price_index, in_np_negotiated_rate AS rate, median, mad
FROM grouped JOIN mads USING (in_billing_code, in_np_negotiated_type, in_np_billing_class)
WHERE mad > 0 AND abs(in_np_negotiated_rate - median) > 5 * mad
"""
)

BUNDLE_PRICES_SQL = _with(
    """
SELECT p.source_id, p.shard, p.line_no, p.rate_index, p.price_index, p.in_billing_code AS billing_code,
       p.in_np_negotiated_rate AS negotiated_rate,
       list_transform(list_filter(coalesce(json_extract(k.j, '$.bundled_codes[*]'), []), lambda b: json_type(b) = 'OBJECT'),
                      lambda b: coalesce(json_extract_string(b, '$.billing_code'), '')) AS components
FROM priced p JOIN kept k ON p.source_id = k.source_id AND p.shard = k.shard AND p.line_no = k.line_no
WHERE p.in_negotiation_arrangement = 'bundle'
"""
)
