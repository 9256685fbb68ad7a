"""Words and shingles of a text, hashed in bulk inside Python tasks.

A word is a run of characters other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``). Python's ``bytes.split`` breaks at exactly these, and
``bytes.lower`` changes only A-Z, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash


def utf8(text: str | None) -> bytes:
    """The bytes of a text; a lone surrogate, which UTF-8 cannot hold, becomes ``?``."""
    return (text or "").encode("utf-8", "replace")


def shingle_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by single spaces, repeats included.

    Fewer words than ``size`` make one shingle of them all; no words make none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    return np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)
