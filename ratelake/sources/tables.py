"""The input tables of an ingest job and how to load them.

An ingest job receives rate publications in these shapes:

* ``rate_manifest``: one row per listing of a document (source_id, uri,
  plan_id override, payer_name, listed_at).
* ``root_headers``: the ``root.json`` header of each split fileset.
* ``network_lines``: one NDJSON line of an ``in_network_*`` shard each.
* ``provider_lines``: one NDJSON line of a ``provider_references_*`` shard each.
* ``fileset_files``: the file listing of the split filesets.
* ``raw_documents``: whole documents not yet split (plain or gzip bytes).
* ``service_codes``: the billing codes to keep.

All JSON stays raw text here; parsing happens in :mod:`ratelake.operators`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Explicit read schemas: Spark never infers them.
SCHEMAS = {
    "rate_manifest": "source_id string, uri string, plan_id bigint, payer_name string, listed_at timestamp",
    "root_headers": "source_id string, path string, body string",
    "network_lines": "source_id string, shard string, line_no bigint, line string",
    "provider_lines": "source_id string, shard string, line_no bigint, line string",
    "fileset_files": "path string, size_bytes bigint, modified_at timestamp",
    "raw_documents": "source_id string, uri string, content_encoding string, body binary",
    "service_codes": "billing_code string, description string, plain_language_description string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(lines: DataFrame) -> DataFrame:
    """Spread line rows over all cores when the scan yields fewer splits than that.

    A Parquet row group is the smallest unit a scan can split, so a small
    table written as one row group arrives as one task. At scale the scan
    already yields many more splits than cores and this is a no-op; below
    that, a round-robin repartition of the raw lines (cheap next to parsing
    them) lets every core parse. Only for plain scans, whose splits are known
    without running anything.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


@dataclass(frozen=True)
class RateTables:
    """The input tables of one run, as DataFrames."""

    manifest: DataFrame
    root_headers: DataFrame
    network_lines: DataFrame
    provider_lines: DataFrame
    fileset_files: DataFrame
    service_codes: DataFrame
    raw_documents: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RateTables":
        """Load every input table from a folder of ``<name>.parquet`` tables."""
        return cls(
            manifest=read_table(spark, folder, "rate_manifest"),
            root_headers=read_table(spark, folder, "root_headers"),
            network_lines=spread(read_table(spark, folder, "network_lines")),
            provider_lines=spread(read_table(spark, folder, "provider_lines")),
            fileset_files=read_table(spark, folder, "fileset_files"),
            service_codes=read_table(spark, folder, "service_codes"),
            raw_documents=read_table(spark, folder, "raw_documents"),
        )
