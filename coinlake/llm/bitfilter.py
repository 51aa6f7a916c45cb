"""A fixed-size set of bits that tells tasks which keys another table may hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MOST, _LEAST = 1 << 25, 1 << 20


def mark(keys: DataFrame) -> np.ndarray:
    """Bits of all values in the only column of ``keys``, 64-bit hashes.

    As small as the number of keys allows and never over four megabytes: with
    very many keys it lets more other keys pass, so what passes still needs a join.
    """
    column = keys.columns[0]

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(_MOST, bool)
        for batch in batches:
            bits[batch.column(column).to_numpy().view(np.uint64) % np.uint64(_MOST)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["bits"])

    total = np.zeros(_MOST // 8, np.uint8)
    for row in keys.coalesce(8).mapInArrow(one, "bits binary").toLocalIterator():
        total |= np.frombuffer(row["bits"], np.uint8)
    while 8 * len(total) > _LEAST and np.bitwise_count(total).sum() < len(total) // 32:  # under a bit in 256 is set
        total = total[:len(total) // 2] | total[len(total) // 2:]
    return total


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the unsigned 64-bit ``keys`` that may be among the marked ones."""
    slot = (keys % np.uint64(8 * len(bits))).astype(np.int64)
    return np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
