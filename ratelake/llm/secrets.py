"""Secrets in texts: fixed patterns, and random strings that a tokenizer packs badly.

A byte-pair vocabulary learned from ordinary text stores words and names in
few tokens. Random keys have no such pieces, so their characters per token
stay near two. Strings that look random this way count as secrets unless they
are known digests or identifiers.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tokens import encoding

# Patterns that always count, in the order that breaks ties between equal starts.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
ASSIGN_MIN = 6

# Strings worth a token count: long runs of key characters that hold a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# The same within such a run, between the marks that join paths, assignments and names.
PART = re.compile(r"(?<![A-Za-z0-9+])(?=[A-Za-z+]*[0-9])(?=[0-9+]*[A-Za-z])[A-Za-z0-9+]{20,}")
# Digests (MD5, SHA-1, SHA-2 by length) and identifiers (UUIDs, dates and numbers, words joined by marks) are no secrets.
KNOWN = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|(?:[A-Za-z]+|[0-9]+)(?:[-_/+=]+(?:[A-Za-z]+|[0-9]+))*[-_/+=]*)"
)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns in code points, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, vocabulary: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings that need a token for every ``chars_per_token`` characters or fewer.

    Words joined to a key hide it in the count of the whole run, so where that
    passes for text, each part between marks is tested too.
    """

    def random(found: re.Match) -> bool:
        return not KNOWN.fullmatch(found[0]) and len(found[0]) <= chars_per_token * len(vocabulary.encode_ordinary(found[0]))

    spans = []
    for run in CANDIDATE.finditer(text):
        found = [run] if random(run) else [part for part in PART.finditer(text, *run.span()) if random(part)]
        spans += [(m.start(), 3, m.end()) for m in found]
    return spans


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, ranks_file: str, chars_per_token: float = 2.0) -> DataFrame:
    """One row per document: counts of each fixed pattern, a digest of their spans, and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random.
    ``spans`` lists kind:start:end (code points, end exclusive) by start; a
    random string inside a fixed pattern's span is not listed again. Null and
    empty texts have no spans. Rows without a doc_id and repeated rows each
    give their own row; other columns are not read. ``ranks_file`` must exist
    at the same path on every executor.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = encoding(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                base = base_spans(text)
                more = [
                    x for x in random_spans(text, vocabulary, chars_per_token)
                    if not any(start < x[2] and x[0] < end for start, _, end in base)
                ]
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                rows.append((doc_id, *map(kinds.count, range(3)), digest, written(sorted(base + more)), len(more)))
            yield pd.DataFrame(
                rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
            ).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long",
    )


def find_secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
