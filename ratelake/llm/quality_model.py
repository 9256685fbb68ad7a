"""A quality classifier: random Fourier features over statistics of a text, ridge scores, isotonic calibration.

The random features approximate a Gaussian kernel, so a linear fit on them can
bend around the kinds of bad text. Tasks add up the normal equations of their
rows; the driver adds the sums of a fixed number of tasks and solves them. Rows
held back from that fit turn its scores into probabilities that never fall as
the score rises.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.words import utf8
from ratelake.session import bound_text_batches, materialize

STATISTICS = (
    "words", "word_bytes", "distinct_words", "commonest_word", "stutter", "line_words", "repeated_lines",
    "capitals", "digits", "sentence_marks", "symbols", "bars", "capital_words", "marked_words",
)
FOURIER = 384
WIDTH = 3.0
RIDGE = 1e-3
# Tasks that add up the normal equations; each sends one matrix to the driver.
FIT_TASKS = 16
# Steps of the raw score that calibration tells apart.
CALIBRATION_BINS = 400
THRESHOLD = 0.7

CLASSES = np.zeros((256, 5))
for column, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!", b"#*$%&<>@^~=+{}[]\\", b"|")):
    CLASSES[list(members), column] = 1


def statistics(text: str | None) -> np.ndarray:
    """The ``STATISTICS`` of a whole text, most of them shares between 0 and 1; an empty text has zeros."""
    data = utf8(text)
    words = data.split()
    if not words:
        return np.zeros(len(STATISTICS))
    count, size = len(words), len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    counted = Counter(words)
    capitals, digits, marks, symbols, bars = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES / size
    return np.array([
        np.log1p(count) / 10, np.log1p(size / count) / 4, len(counted) / count, max(counted.values()) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count, np.log1p(count / len(lines)) / 7,
        1 - len(set(lines)) / len(lines), capitals, digits, marks, symbols, bars,
        sum(map(bytes.isupper, words)) / count, sum(word[-1] in b"#*$%&!|" for word in words) / count,
    ])


@dataclass
class QualityModel:
    """A fitted classifier; ``score`` maps rows of statistics to probabilities of good quality."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray
    seed: int

    def fourier(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(self.seed)
        directions = random.normal(0, 1 / WIDTH, (len(STATISTICS), FOURIER))
        waves = np.cos((rows - self.centre) / self.scale @ directions + random.uniform(0, 2 * np.pi, FOURIER))
        return np.hstack([waves * np.sqrt(2 / FOURIER), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.fourier(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.chances)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by squares weighted with ``counts``."""
    pools: list[list[float]] = []
    for value, count in zip(values, counts, strict=True):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, count, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * count) / (last[1] + count)
            last[1] += count
            last[2] += size
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, stats) for every document."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "stats": [statistics(x) for x in batch["text"]]})

    return bound_text_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInPandas(measure, "doc_id long, stats array<double>")


def fold(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """The part that a document belongs to, from a checksum of its id; without an id it is part 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def fit_quality_model(stats: DataFrame, labels: DataFrame, seed: int = 42) -> QualityModel | None:
    """A model of ``labels.quality`` (0 or 1) from the labelled rows outside the held-out part; None without such rows.

    The held-out part is fold 2 of 4. Fold 3 calibrates and the others fit.
    """
    marks = labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("y"))
    known = materialize(stats.join(marks, "doc_id").withColumn("fold", fold()).where("fold <> 2"))
    size = len(STATISTICS)
    spread = known.agg(
        *[F.avg(F.get("stats", F.lit(i))) for i in range(size)], *[F.stddev_pop(F.get("stats", F.lit(i))) for i in range(size)]
    ).first()
    if spread[0] is None:
        return None
    centre, scale = np.array(spread[:size]), np.maximum(np.array(spread[size:]), 1e-3)
    model = QualityModel(centre, scale, np.zeros(FOURIER + 1), np.zeros(1), np.full(1, 0.5), seed)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOURIER + 1, FOURIER + 2))
        for batch in batches:
            waves = model.fourier(np.stack(batch["stats"]))
            total += waves.T @ np.column_stack([waves, batch["y"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = known.where("fold <> 3").select("stats", "y").coalesce(FIT_TASKS).mapInPandas(sums, "total binary").collect()
    total = sum(np.frombuffer(part["total"]).reshape(FOURIER + 1, FOURIER + 2) for part in parts)
    ridge = RIDGE * max(total[-1, FOURIER], 1) / FOURIER
    fitted = QualityModel(centre, scale, np.linalg.solve(total[:, :-1] + ridge * np.eye(FOURIER + 1), total[:, -1]), model.steps, model.chances, seed)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(fitted.raw(np.stack(batch["stats"])), -0.5, 1.5)
            yield pd.DataFrame({"bin": np.round((raw + 0.5) / 2 * CALIBRATION_BINS).astype(int), "y": batch["y"]})

    bins = (
        known.where("fold = 3").select("stats", "y").mapInPandas(scored, "bin int, y double")
        .groupBy("bin").agg(F.avg("y").alias("y"), F.count("y").alias("n")).orderBy("bin").toPandas()
    )
    if len(bins):
        fitted.steps = bins["bin"].to_numpy() * 2 / CALIBRATION_BINS - 0.5
        fitted.chances = isotonic(bins["y"].to_numpy(), bins["n"].to_numpy())
    return fitted


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Null and empty texts are scored like any other. Without usable labels every
    score is 0.5. Rows without a doc_id teach nothing; repeated rows each get
    their score. Only doc_id, text and quality are read.
    """
    stats = materialize(text_statistics(docs))
    model = fit_quality_model(stats, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.full(len(batch), 0.5) if model is None else model.score(np.stack(batch["stats"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores})

    return stats.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", (fold() == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def keep_good_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that ``classify_quality`` predicts as good, with all their columns; no text is shuffled."""
    model = fit_quality_model(text_statistics(docs), labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [statistics(text) for text in texts]
        return pd.Series(np.full(len(rows), 0.5) if model is None or not rows else model.score(np.stack(rows)))

    return docs if model is None else docs.where(score("text") >= threshold)


def classify_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels table."""
    return classify_quality(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    )
