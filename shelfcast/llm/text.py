"""Word hashing for operators that compare word sequences.

A word is a run of bytes other than ASCII white space. Hashes depend on the
word alone, so tasks on different machines agree on them.
"""

from __future__ import annotations

import hashlib

import numpy as np

WHITE_SPACE = b"\t\n\x0b\x0c\r "
PIECE = 1 << 20

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(step: int, n: int) -> np.ndarray:
    """1, step, step**2, ... modulo 2**64, at least ``n`` of them."""
    table = _powers.get(step)
    if table is None or len(table) < n:
        size = max(1 << 14, 1 << (n - 1).bit_length())
        table = np.full(size, step, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[step] = table
    return table


def _hash_piece(data: bytes) -> np.ndarray:
    letters = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTE[letters] * _power_table(_STEP, len(letters))[: len(letters)], out=sums[1:])
    inverse = _power_table(pow(_STEP, -1, 1 << 64), len(letters))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in text order; none for null or blank text.

    Long texts are hashed piece by piece, so memory stays a small multiple of
    the text. Words of a piece's length or more have a digest of their own.
    """
    if not data:
        return np.zeros(0, np.uint64)
    if len(data) < PIECE:
        return _hash_piece(data)
    parts, start = [], 0
    while start < len(data):
        stop = start + PIECE
        if stop < len(data):
            stop = max(data.rfind(space, start, stop) for space in map(bytes, zip(WHITE_SPACE)))
        if stop >= start:
            parts.append(_hash_piece(data[start : stop + 1]))
            start = stop + 1
            continue
        ends = [at for space in map(bytes, zip(WHITE_SPACE)) if (at := data.find(space, start)) >= 0]
        stop = min(ends, default=len(data))
        digest = hashlib.blake2b(data[start:stop], digest_size=8).digest()
        parts.append(np.frombuffer(digest, np.uint64))
        start = stop
    return np.concatenate(parts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, in text order."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count]
    for shift in range(1, size):
        out = out * np.uint64(_STEP) + words[shift : count + shift]
    return mix(out)
