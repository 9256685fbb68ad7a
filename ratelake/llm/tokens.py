"""Token ids of a byte-pair vocabulary, for use inside Python tasks."""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import tiktoken

# How this family of vocabularies cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The mark between documents that these vocabularies know; it has the id after all ranks.
END_OF_TEXT = "<|endoftext|>"


@cache
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file (a base64 token and its id on each line), loaded once in each Python process.

    ``encode_ordinary`` reads the end mark as ordinary text; :func:`encode` gives it its own id.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(vocabulary: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, in which each end mark is one id."""
    if END_OF_TEXT not in text:
        return vocabulary.encode_ordinary(text)
    return vocabulary.encode(text, allowed_special={END_OF_TEXT})


def id_type(vocabulary: tiktoken.Encoding) -> np.dtype:
    """The smallest little-endian type that holds every id."""
    return np.dtype("<u2" if vocabulary.n_vocab <= 65_536 else "<u4")
