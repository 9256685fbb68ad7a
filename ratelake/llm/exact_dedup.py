"""Groups documents whose texts are equal, without moving the texts that occur once.

Every task counts the fingerprints of its texts in counting quotient filters,
one per range of fingerprints. The filters of a range merge into one, which
names the fingerprints seen more than once. Only documents with such a
fingerprint go on: their texts are compared byte for byte, and fingerprints
that were equal by chance fall apart there.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratelake.llm import quotient_filter
from ratelake.llm.words import utf8
from ratelake.operators.joins import per_document
from ratelake.session import materialize

# Fingerprints in a merged filter; a few megabytes.
BLOCK_SIZE = 1 << 19


@F.pandas_udf(StringType())
def text_sha256(texts: pd.Series) -> pd.Series:
    """Hex SHA-256 of each text with A-Z in lower case."""
    return pd.Series([hashlib.sha256(utf8(text).lower()).hexdigest() for text in texts], dtype=object)


def _fingerprint(sha256: Column, bits: int) -> Column:
    """The first ``bits`` of a digest, as the high bits of a signed 64-bit number."""
    number = F.conv(F.substring(sha256, 1, 16), 16, -10).cast("long")
    return number.bitwiseAND(F.lit(-1 << 64 - bits))


def count_fingerprints(prints: DataFrame, block_bits: int) -> DataFrame:
    """Merged filters (``quotient_filter.FILTER_SCHEMA``) of the long column ``print``, one per block."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch["print"].to_numpy(np.int64).view(np.uint64) for batch in batches]
        if sum(map(len, held)):
            rows = quotient_filter.build(np.concatenate(held), block_bits)
            for start in range(0, len(rows), 10_000):
                yield pd.DataFrame(rows[start : start + 10_000])

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([quotient_filter.merge(block_bits, list(filters.itertuples(index=False, name=None)))])

    schema = quotient_filter.FILTER_SCHEMA
    return prints.select("print").mapInPandas(build, schema).groupBy("block").applyInPandas(merge, schema)


def repeated_fingerprints(filters: DataFrame, block_bits: int) -> DataFrame:
    """The fingerprints (column ``print``) that merged filters count more than once."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                prints, counts = quotient_filter.decode(block_bits, row)
                yield pd.DataFrame({"print": prints[counts > 1].view(np.int64)})

    return filters.mapInPandas(read, "print long")


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are the same after lower-casing A-Z; null counts as
    empty. ``keep_id`` is the largest doc_id among equal texts, null if none has
    one. Exactly one row per group has ``kept``: that with this id, or any one
    of several. Other columns are not read. Fewer ``fingerprint_bits`` change
    only how many texts are compared.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", text_sha256("text").alias("text_sha256")
    )
    print_ = _fingerprint(F.col("text_sha256"), fingerprint_bits).alias("print")
    rows = materialize(texts.select("doc_id", "text_sha256", print_))
    block_bits = (rows.count() // BLOCK_SIZE).bit_length()
    repeated = materialize(repeated_fingerprints(count_fingerprints(rows, block_bits), block_bits))

    bytes_ = F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias("text")
    candidates = materialize(
        texts.select("*", print_).join(per_document(repeated), "print", "left_semi")
        .select("doc_id", F.monotonically_increasing_id().alias("row"), "text_sha256", bytes_)
    )
    groups = materialize(
        candidates.groupBy("text_sha256", "text")
        .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("row").alias("group_size"))
        .select("text_sha256", "last", "group_size")
    )
    copies = candidates.select("doc_id", "row", "text_sha256").join(per_document(groups), "text_sha256").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"
    )
    single = rows.join(per_document(repeated), "print", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.union(copies)


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the copy that stays."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
