"""Joins of large tables with small per-document tables.

Many jobs attach a document's header fields (payer, publication date, plan)
to its prices or items. Keyed by ``source_id`` alone, a shuffle join would
send every row of a document to one task, and one document may hold a third
of all rows. The per-document side has one row (or a few) per document, so
it is broadcast instead, after its rows are counted and found under a fixed
bound. Above the bound the planner shuffles, and adaptive execution splits
the partitions that a large document makes skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A few million documents (one row each, a few short columns) stay well under
# a hundred megabytes, which every executor can hold.
PER_DOCUMENT_BROADCAST_MAX_ROWS = 2_000_000


def per_document(side: DataFrame, max_rows: int = PER_DOCUMENT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when its counted rows are at most ``max_rows``."""
    if side.count() <= max_rows:
        return F.broadcast(side)
    return side
