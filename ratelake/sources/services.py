"""The list of billing codes to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.sources.tables import read_table

# A service list is a hand-made list of a few hundred to a few thousand
# codes. Above this many distinct codes the selection join is left to the
# planner instead of being broadcast.
BROADCAST_MAX_CODES = 2_000_000


def service_list(service_codes: DataFrame) -> DataFrame:
    """Distinct non-null billing codes exactly as typed (no trimming or case folding)."""
    return (
        service_codes.select("billing_code")
        .where(F.col("billing_code").isNotNull())
        .distinct()
    )


def read_service_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a service list CSV: header row, codes in the first column, kept as text.

    Quoted cells may hold commas and newlines; nothing is trimmed.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    first = raw.columns[0]
    return raw.select(F.col(f"`{first}`").alias("billing_code"))


def service_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wanted billing codes of a run, deduplicated and exactly as typed."""
    return service_list(read_table(spark, tables_dir, "service_codes"))


def sized_for_broadcast(codes: DataFrame, max_rows: int = BROADCAST_MAX_CODES) -> DataFrame:
    """Mark the distinct service list for broadcast when its size is proven small.

    The count runs on the (tiny) list only; a list above ``max_rows`` is left
    to the planner, which then shuffles both sides of the selection join.
    """
    if codes.count() <= max_rows:
        return F.broadcast(codes)
    return codes
