"""Long texts reach Python tasks in small batches."""

from base64 import b64encode

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratelake.llm.packing import pack
from ratelake.session import TEXT_BATCH_BYTES, bound_text_batches

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture()
def unlimited(spark):
    before = spark.conf.get(LIMIT, None)
    spark.conf.unset(LIMIT)
    yield spark
    spark.conf.unset(LIMIT) if before is None else spark.conf.set(LIMIT, before)


def _largest_batch(docs):
    def measure(batches):
        yield pd.DataFrame({"chars": [int(batch["text"].str.len().sum()) for batch in batches]})

    return docs.select("text").mapInPandas(measure, "chars long").agg(F.max("chars")).first()[0]


def test_packing_gets_long_texts_in_small_batches(unlimited, tmp_path):
    docs = unlimited.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.repeat(F.lit("word "), 4000).alias("text"))
    ranks = tmp_path / "ranks"
    ranks.write_text("".join(f"{b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    pack(docs.limit(2), str(ranks))
    assert _largest_batch(docs) <= 1.1 * TEXT_BATCH_BYTES


def test_a_limit_set_before_stays(unlimited):
    unlimited.conf.set(LIMIT, "1000000")
    bound_text_batches(unlimited.range(1))
    assert unlimited.conf.get(LIMIT) == "1000000"
