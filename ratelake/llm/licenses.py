"""Finds licence notices in texts: MinHash bands over overlapping windows, then exact containment.

For a notice of t shingles, texts are cut into windows a quarter of t apart and
long enough that a copy lies whole in one of them. The MinHash values of a window
are compared with the notice's in bands; ``bands_for`` sets their number so that
a copy meets its notice with near certainty. What meets is then checked exactly:
the share of the notice's shingles that stand in the window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.license_notices import LICENSE_NOTICES
from ratelake.llm.words import shingle_hashes, utf8

SHINGLE_WORDS = 5
# Windows that share even one value share a shingle with the notice, so longer bands would only cost more hashes.
BAND_ROWS = 1
# The chance that a copy of the least containment shares a band with its notice.
CERTAINTY = 0.9999
SHINGLES_AT_ONCE = 500_000
LAST_BITS = 0xFFFF
# ASCII letters and digits make words, and so do all characters beyond ASCII; the rest becomes space.
WORDS_ONLY = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")


def bands_for(similarity: float, rows: int = BAND_ROWS, certainty: float = CERTAINTY) -> int:
    """Bands of ``rows`` MinHash values for which sets of this Jaccard similarity collide with the given certainty."""
    return 1 if similarity >= 1 else ceil(log(1 - certainty) / log(1 - similarity**rows))


def normal(text: str | None) -> bytes:
    """The text in lower case with single-byte marks as spaces; bytes keep their places."""
    return utf8(text).lower().translate(WORDS_ONLY)


class Notices:
    """Notices of one length, with their MinHash bands."""

    def __init__(self, names: list[str], shingles: list[np.ndarray], containment: float):
        self.names, self.shingles = names, shingles
        self.count = len(shingles[0])
        self.step = max(1, self.count // 4)
        self.blocks = ceil((self.count + self.step - 1) / self.step)
        window = self.blocks * self.step
        shared = ceil(round(containment * self.count, 9))
        self.bands = bands_for(min(1.0, shared / (window + self.count - shared)))
        random = np.random.default_rng(self.count)
        self.factors = random.integers(1, 2**63, (self.bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        keys = np.array([[self._band([(f * s).min() for f in band]) for band in self.factors] for s in shingles])
        # Per band: the notices by rising key, and those keys.
        self.order = np.argsort(keys, axis=0).T
        self.keys = np.take_along_axis(keys.T, self.order, axis=1)
        # Which last bits the keys of a band have, so that most windows need no search among them.
        self.last_bits = np.zeros((self.bands, LAST_BITS + 1), dtype=bool)
        np.put_along_axis(self.last_bits, (self.keys & np.uint64(LAST_BITS)).astype(np.int64), True, axis=1)

    @staticmethod
    def _band(values: list) -> np.ndarray:
        key = values[0]
        for value in values[1:]:
            key = key * np.uint64(31) ^ value
        return key

    def meet(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(notice, from, to) of every window of ``shingles`` that shares a band with a notice."""
        whole = -(-len(shingles) // self.step) + self.blocks - 1
        padded = np.full(whole * self.step, np.iinfo(np.uint64).max)
        met = set()
        for band, keys, order, last_bits in zip(self.factors, self.keys, self.order, self.last_bits, strict=True):
            values = []
            for factor in band:
                padded[: len(shingles)] = shingles * factor
                low = reduce(np.minimum, (padded[i :: self.step] for i in range(self.step)))
                values.append(reduce(np.minimum, (low[i : len(low) - self.blocks + 1 + i] for i in range(self.blocks))))
            windows = self._band(values)
            likely = np.flatnonzero(last_bits[windows & np.uint64(LAST_BITS)])
            first, last = (np.searchsorted(keys, windows[likely], side) for side in ("left", "right"))
            for found in np.flatnonzero(first < last):
                met.update((int(notice), int(likely[found])) for notice in order[first[found] : last[found]])
        for notice, at in sorted(met):
            yield notice, at * self.step, min((at + self.blocks) * self.step, len(shingles))


def _notices(notices: dict[str, list[str]], containment: float) -> list[Notices]:
    by_length: dict[int, tuple[list[str], list[np.ndarray]]] = {}
    for name, texts in notices.items():
        for text in texts:
            words = normal(text).split()
            if len(words) < SHINGLE_WORDS:
                raise ValueError(f"a notice of {name} has fewer than {SHINGLE_WORDS} words: {text!r}")
            shingles = np.unique(shingle_hashes(words, SHINGLE_WORDS))
            names, sets = by_length.setdefault(len(shingles), ([], []))
            names.append(name)
            sets.append(shingles)
    return [Notices(*group, containment) for group in by_length.values()]


def _closest(spans: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """The (license, first, last, containment) of a text without those that another licence's notice fits better.

    Notices of related licences differ in a word or two, so each also meets the
    others' passages. A better fit counts if it covers at least half of the passage.
    """
    spans, kept = sorted(spans, key=lambda x: x[1]), []
    longest = max((last - first for _, first, last, _ in spans), default=0)
    starts = np.array([x[1] for x in spans])
    for name, first, last, share in spans:
        near = spans[np.searchsorted(starts, first - longest) : np.searchsorted(starts, last, "right")]
        if not any(
            other != name and better > share and 2 * (min(last, b) - max(first, a) + 1) >= last - first + 1
            for other, a, b, better in near
        ):
            kept.append((name, first, last, share))
    return kept


def find_licenses(
    docs: DataFrame, notices: dict[str, list[str]] | None = None, containment: float = 0.8
) -> DataFrame:
    """One row per notice found in a document: doc_id, license, start, end, containment.

    start and end (exclusive) are code points of the passage that holds the
    shared shingles; containment is the share of the notice's five-word
    shingles in it. Passages of one licence that overlap count once; where
    notices of several licences meet a passage, the closest counts. Null and
    empty texts, and texts of fewer than five words, have no rows. Rows without
    a doc_id and repeated rows give their own rows; other columns are not read.
    """
    groups = _notices(LICENSE_NOTICES if notices is None else notices, containment)

    def passages(data: list[bytes], sets: list[np.ndarray]) -> Iterator[tuple[int, str, int, int, float]]:
        """(text, license, first shingle, last shingle, containment) over texts whose shingles lie end to end."""
        ends = np.cumsum([len(x) for x in sets])
        shingles = np.concatenate(sets)
        for group in groups:
            for notice, start, stop in group.meet(shingles):
                wanted = group.shingles[notice]
                for text in range(int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop - 1, "right")) + 1):
                    before = int(ends[text]) - len(sets[text])
                    part = sets[text][max(start - before, 0) : stop - before]
                    found = np.flatnonzero(np.isin(part, wanted))
                    share = len(np.unique(part[found])) / len(wanted)
                    if len(found) and share >= containment:
                        at = max(start - before, 0)
                        yield text, group.names[notice], at + int(found[0]), at + int(found[-1]), share

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, held, data, sets = batch["doc_id"].astype("Int64").tolist(), [], [], []
            rows, size = [], 0
            for place, text in enumerate(batch["text"]):
                words = (plain := normal(text)).split()
                if len(words) >= SHINGLE_WORDS:
                    held.append(place)
                    data.append(plain)
                    sets.append(shingle_hashes(words, SHINGLE_WORDS))
                    size += len(words)
                if sets and (size >= SHINGLES_AT_ONCE or place == len(batch) - 1):
                    merged: dict[tuple[int, str], list[list]] = {}
                    for text_at, name, first, last, share in sorted(passages(data, sets)):
                        spans = merged.setdefault((text_at, name), [])
                        if spans and first <= spans[-1][1] + SHINGLE_WORDS - 1:
                            spans[-1][1:] = [max(last, spans[-1][1]), max(share, spans[-1][2])]
                        else:
                            spans.append([first, last, share])
                    by_text: dict[int, list[tuple[str, int, int, float]]] = {}
                    for (text_at, name), spans in merged.items():
                        by_text.setdefault(text_at, []).extend((name, *span) for span in spans)
                    for text_at, spans in by_text.items():
                        raw = utf8(batch["text"].iloc[held[text_at]])
                        places = [m.span() for m in WORD.finditer(data[text_at])]
                        for name, first, last, share in _closest(spans):
                            start, end = places[first][0], places[last + SHINGLE_WORDS - 1][1]
                            rows.append((ids[held[text_at]], name, len(raw[:start].decode()), len(raw[:end].decode()), share))
                    held, data, sets, size = [], [], [], 0
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "containment"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, license string, start long, end long, containment double"
    )


def find_licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
