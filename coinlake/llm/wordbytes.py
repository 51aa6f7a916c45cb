"""Words of many texts at once, as spans and 64-bit hashes over one byte array.

Text stays UTF-8 bytes inside numpy arrays; no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # texts are handled in blocks of about this size, as arrays made from them are many times larger
_SEGMENT = 1 << 18  # bytes hashed with one table of powers
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _powers(_BASE, _SEGMENT)
_INVERSES = _powers(_BASE_INVERSE, _SEGMENT)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words of letters, digits and anything outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
# Words between ASCII white space.
NONSPACE = np.ones(256, bool)
NONSPACE[[32, 9, 10, 11, 12, 13]] = False


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null becomes empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def each_text(column: pa.Array, at_once: int = 100) -> Iterator[bytes]:
    """As :func:`utf8`, but only a few texts exist as bytes at a time, however long the column."""
    for at in range(0, len(column), at_once):
        yield from utf8(column.slice(at, at_once))


def blocks(texts: Iterable[bytes], limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive runs of texts of about ``limit`` bytes; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if size and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, a newline after each, and where each text starts."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return data, np.cumsum(sizes) - sizes


def spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes that ``in_word`` marks."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes have equal hashes wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _SEGMENT - 1, side="right"))
        if j <= i:  # one word longer than a segment
            digest = hashlib.blake2b(data[base:int(ends[i])].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        piece = data[base:int(ends[j - 1])]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(piece)], out=sums[1:])
        lo, hi = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[hi] - sums[lo]) * _INVERSES[lo])
        i = j
    return out


def group_counts(firsts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of the sorted positions ``starts`` lie in each text that begins at ``firsts``."""
    cuts = np.append(np.searchsorted(starts, firsts, side="left"), len(starts))
    return np.diff(cuts)
