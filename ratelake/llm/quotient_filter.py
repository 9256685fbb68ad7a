"""Counting quotient filters: compact, sorted multisets of 64-bit fingerprints that merge without loss.

The high bits of a fingerprint name a block, the next ones its quotient within
the block, and only the rest, its remainder, is stored. Remainders stand in the
order of their quotients; a bit vector marks where each quotient's run ends. A
fingerprint seen more than once has a counter beside its remainder.
"""

from __future__ import annotations

import numpy as np

FILTER_SCHEMA = "block long, size long, quotient_bits int, run_ends binary, remainders binary, repeated binary, counts binary"


def fold(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints in ascending order, with their counts added up."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    firsts = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
    return prints[firsts], np.add.reduceat(counts, firsts)


def encode(block: int, block_bits: int, prints: np.ndarray, counts: np.ndarray) -> tuple:
    """A filter (a row of ``FILTER_SCHEMA``) of the sorted distinct fingerprints of one block."""
    bits = min(len(prints).bit_length() - 1, 63 - block_bits)
    rest = 64 - block_bits - bits
    within = prints & np.uint64((1 << 64 - block_bits) - 1)
    run_lengths = np.bincount((within >> np.uint64(rest)).astype(np.int64), minlength=1 << bits)
    run_ends = np.zeros(len(prints) + len(run_lengths), np.uint8)
    run_ends[np.cumsum(run_lengths) + np.arange(len(run_lengths))] = 1
    remainders = (within & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    repeated = counts > 1
    return (
        block, len(prints), bits, np.packbits(run_ends).tobytes(), remainders.tobytes(),
        np.packbits(repeated).tobytes(), counts[repeated].astype("<i8").tobytes(),
    )


def decode(block_bits: int, row: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    block, size, bits, run_ends, remainders, repeated, counts = row
    rest = 64 - block_bits - bits
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(run_ends, np.uint8), count=size + (1 << bits)))
    quotients = np.repeat(np.arange(1 << bits, dtype=np.uint64), np.diff(ends, prepend=-1) - 1)
    wide = np.zeros((size, 8), np.uint8)
    wide[:, : -(-rest // 8)] = np.frombuffer(remainders, np.uint8).reshape(size, -1)
    prints = (quotients << np.uint64(rest)) | wide.view("<u8").ravel()
    if block_bits:
        prints |= np.uint64(block << 64 - block_bits)
    every = np.ones(size, np.int64)
    every[np.unpackbits(np.frombuffer(repeated, np.uint8), count=size).astype(bool)] = np.frombuffer(counts, "<i8")
    return prints, every


def build(prints: np.ndarray, block_bits: int) -> list[tuple]:
    """One filter per block that occurs among ``prints``."""
    prints, counts = fold(prints, np.ones(len(prints), np.int64))
    blocks = (prints >> np.uint64(64 - block_bits)).astype(np.int64) if block_bits else np.zeros(len(prints), np.int64)
    cuts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist() + [len(prints)]
    return [encode(int(blocks[a]), block_bits, prints[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])]


def merge(block_bits: int, rows: list[tuple]) -> tuple:
    """One filter that holds what filters of the same block hold."""
    parts = [decode(block_bits, row) for row in rows]
    return encode(rows[0][0], block_bits, *fold(*map(np.concatenate, zip(*parts, strict=True))))
