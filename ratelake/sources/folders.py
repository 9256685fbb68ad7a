"""Split filesets in storage: find their files by listing, and read their shards as lines with true line numbers.

A fileset is a folder with a ``root.json`` header and NDJSON shards, plain or
gzip-compressed, whose names start with ``in_network_`` or
``provider_references_``. Spark lists the folders, cuts large plain shards into
blocks and reads them in parallel. A line's number follows from counting the
lines of the blocks before its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import per_document
from ratelake.session import materialize
from ratelake.sources.tables import RateTables

ROOT_FILE = "root.json"
ITEM_SHARDS, PROVIDER_SHARDS = "in_network_*", "provider_references_*"


def _below(path: Column, address: str) -> Column:
    """The part of a file's full path below the folder ``address``, which may be written without scheme and host."""
    folder = address.split("://", 1)[-1].strip("/")
    return F.substring(path, F.locate(f"/{folder}/", path) + F.lit(len(folder) + 2), F.length(path))


def list_files(spark: SparkSession, address: str) -> DataFrame:
    """Every file below ``address``: path (relative), uri, size_bytes, modified_at.

    Hidden files and folders (names starting with ``_`` or ``.``) are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(address)
    return files.select(
        _below(F.col("path"), address).alias("path"),
        F.col("path").alias("uri"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _texts(spark: SparkSession, address: str, names: str, whole: bool) -> DataFrame:
    """The text of the files called ``names`` at any depth, per file or per line: source_id (folder), shard (name), text."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", names)
    lines = reader.text(address, wholetext=whole, lineSep=None if whole else "\n")
    path = _below(F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))"), address)
    return lines.select(
        F.regexp_extract(path, "^(?:(.*)/)?[^/]*$", 1).alias("source_id"),
        F.substring_index(path, "/", -1).alias("shard"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )


def numbered_lines(spark: SparkSession, address: str, names: str) -> DataFrame:
    """The lines of all shards called ``names``: source_id, shard, line_no (from 0), line.

    The shards are scanned twice, first only to count the lines of each block.
    Both scans cut the files alike; if the files change in between, the job
    fails rather than give wrong numbers.
    """
    key = ["source_id", "shard", "block", "task"]
    lines = _texts(spark, address, names, whole=False).select(
        "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")
    )
    blocks = lines.groupBy(*key).agg(F.count("at").alias("lines"), F.min("at").alias("first"))
    before = F.sum("lines").over(Window.partitionBy("source_id", "shard").orderBy("block")) - F.col("lines")
    starts = materialize(blocks.select(*key, (before - F.col("first")).alias("shift")))
    shift = F.coalesce("shift", F.raise_error(F.lit("the shards changed while they were read")).cast("long"))
    return lines.join(per_document(starts), key, "left").select(
        "source_id", "shard", (F.col("at") + shift).alias("line_no"), F.col("text").alias("line")
    )


def read_folders(spark: SparkSession, address: str, manifest: DataFrame, service_codes: DataFrame) -> RateTables:
    """The filesets below ``address`` as the input tables of a run; a document's id is its folder's path below it."""
    roots = _texts(spark, address, ROOT_FILE, whole=True)
    return RateTables(
        manifest=manifest,
        root_headers=roots.select("source_id", F.concat_ws("/", "source_id", "shard").alias("path"), F.col("text").alias("body")),
        network_lines=numbered_lines(spark, address, ITEM_SHARDS),
        provider_lines=numbered_lines(spark, address, PROVIDER_SHARDS),
        fileset_files=list_files(spark, address).drop("uri"),
        service_codes=service_codes,
    )


def folders_without_root(files: DataFrame) -> DataFrame:
    """The folders (source_id, shards) that hold shards but no ``root.json``, from a listing; they give no rows."""
    name = F.substring_index("path", "/", -1)
    is_shard = name.startswith(ITEM_SHARDS[:-1]) | name.startswith(PROVIDER_SHARDS[:-1])
    return (
        files.select(F.regexp_extract("path", "^(?:(.*)/)?[^/]*$", 1).alias("source_id"), is_shard.alias("shard"), (name == ROOT_FILE).alias("root"))
        .groupBy("source_id").agg(F.count_if("shard").alias("shards"), F.max("root").alias("has_root"))
        .where("shards > 0 and not has_root").select("source_id", "shards")
    )
