"""The final results of the streaming jobs restated as plain SQL (DuckDB dialect).

A stream that has consumed the whole manifest must hold what a batch query
over the same rows returns; these statements are that batch answer.
"""

from __future__ import annotations

from ratelake.plans.linked_sql import linked_with

# Per payer (as written) and UTC day of listing: every listing row, and distinct documents.
DAILY_LISTING_COUNTS_SQL = """
SELECT payer_name, CAST(timezone('UTC', listed_at) AS DATE) AS day, count(*) AS listings,
       count(DISTINCT source_id) AS documents
FROM rate_manifest
GROUP BY ALL
"""

# The linked table of every document the manifest lists, each once.
INCREMENTAL_INGEST_SQL = linked_with(
    "SELECT * FROM linked WHERE source_id IN (SELECT source_id FROM rate_manifest)"
)
