"""Packing of tokenized documents into training sequences of one length.

Documents are cut into full sequences and one rest each. How the rests combine
is a cutting-stock problem over the number of rests of each length: a linear
program over patterns (which lengths share a sequence), whose columns a knapsack
prices. The program sees the histogram only, with lengths rounded up to a few tokens, and
each rest then finds its place from its rank among the rests of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.storage import written
from coinlake.llm.tokens import encoder


GRAIN = 8  # tokens; lengths are rounded up to a multiple of it in the program


def _knapsack(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1..capacity that fits, and how often each is in it."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        totals = best[size - 1::-1] + values[1:size + 1]
        k = int(totals.argmax())
        if totals[k] > best[size - 1] + 1e-12:
            best[size], choice[size] = totals[k], k + 1
        else:
            best[size] = best[size - 1]
    counts, size = np.zeros(capacity + 1, np.int64), capacity
    while size > 0:
        if choice[size]:
            counts[choice[size]] += 1
            size -= choice[size]
        else:
            size -= 1
    return float(best[capacity]), counts


def solve_patterns(demand: np.ndarray, capacity: int, gap: float = 0.002,
                   max_columns: int = 3000) -> list[tuple[int, np.ndarray]]:
    """Patterns and how many sequences use each, for ``demand[length]`` rests of each length.

    Column generation: start with one length per pattern, take the duals of the
    covering program, let the knapsack find the pattern with the best reduced
    cost, and exchange it for a basic one. It ends when the bound from the duals
    is within ``gap`` of the solution. Pattern counts are rounded down and what
    is left is packed longest first. Every rest is placed exactly once.
    """
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    m, need = len(lengths), demand[lengths].astype(float)
    columns = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    amounts = inverse @ need
    for _ in range(max_columns):
        duals = inverse.sum(0)
        values = np.zeros(capacity + 1)
        values[lengths] = duals
        best, counts = _knapsack(values, capacity)
        if best <= 1 + 1e-9 or amounts.sum() * (1 - 1 / best) <= gap * amounts.sum():
            break
        column = counts[lengths].astype(float)
        change = inverse @ column
        rows = np.flatnonzero(change > 1e-9)
        leave = rows[np.argmin(amounts[rows] / change[rows])]
        amount = max(amounts[leave] / change[leave], 0.0)
        amounts -= amount * change
        amounts[leave] = amount
        columns[:, leave] = column
        pivot = inverse[leave] / change[leave]
        inverse -= np.outer(change, pivot)
        inverse[leave] = pivot

    left, plan = demand.copy(), []
    for k in np.argsort(-amounts, kind="stable"):
        pattern = np.zeros_like(demand)
        pattern[lengths] = np.rint(columns[:, k]).astype(demand.dtype)
        held = pattern > 0
        times = min(int(amounts[k] + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():  # longest first, then the longest that still fits; alike sequences together
        room, pattern, open_lengths = capacity, np.zeros_like(demand), np.flatnonzero(left).tolist()
        while open_lengths and room >= open_lengths[0]:
            i = bisect_right(open_lengths, room) - 1
            length = open_lengths[i]
            fit = min(room // length, int(left[length]))
            pattern[length] += fit
            room -= fit * length
            open_lengths = open_lengths[:i]
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


class Layout:
    """Where the n-th rest of each length goes: its sequence, and its turn in it."""

    def __init__(self, plan: list[tuple[int, np.ndarray]]):
        per_length: dict[int, list[tuple[int, int, int, int]]] = {}
        ranks, sequence = Counter(), 0
        for times, pattern in plan:
            turn = 0
            for length in np.flatnonzero(pattern)[::-1].tolist():
                each = int(pattern[length])
                per_length.setdefault(length, []).append((ranks[length], sequence, each, turn))
                ranks[length] += times * each
                turn += each
            sequence += times
        self.parts = {n: np.array(x, np.int64) for n, x in per_length.items()}

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, turn = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for n in np.unique(length).tolist():
            some, parts = length == n, self.parts[n]
            first, base, each, start = parts[np.searchsorted(parts[:, 0], rank[some], side="right") - 1].T
            nth = rank[some] - first
            sequence[some] = base + nth // each
            turn[some] = start + nth % each
        return sequence, turn


_PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, part long, grains long, nth long")


def _cut_pieces(path: str, capacity: int, end_id: int, keep_ids: bool):
    """Pieces of each document, numbered among the pieces of their length in this partition."""
    def cut(batches):
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some, rows, ids_out = batch.slice(at, 1000), [], []
                for i, text in enumerate(some.column("text")):
                    ids = encode(text.as_py() or "").tobytes() + end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start:4 * (start + capacity)]
                        length = len(piece) // 4
                        group = -(-length // GRAIN)
                        rows.append((i, start, length, zlib.crc32(piece), total, part, group, seen[group]))
                        seen[group] += 1
                        if keep_ids:
                            ids_out.append(np.frombuffer(piece, "<u4").astype(np.int32))
                columns = np.array(rows, np.int64).reshape(-1, 8).T
                arrays = [some.column("doc_id").take(pa.array(columns[0])), *map(pa.array, columns[1:])]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "grains", "nth"]
                if keep_ids:
                    arrays.append(pa.array(ids_out, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
                   keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` has doc_id and text; other columns are not read. A document is its
    tokens and then ``end_id``, so a null or empty text is one token. Rows with
    the same id, or null, are documents of their own. Returns one row per piece:
    doc_id, start (tokens of the document before it), length, ids_crc32 (of the
    ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset, and
    the ids themselves with ``keep_ids``. An empty table gives no rows.

    ``capacity`` is a multiple of 8. The driver sees one count per length. Ranks are the numbers given while a
    partition was written plus the counts of the partitions before it.
    """
    if capacity % GRAIN:
        raise ValueError(f"capacity must be a multiple of {GRAIN}")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {_PIECES}" + ", ids array<int>" * keep_ids
    pieces = written(docs.select("doc_id", "text")
                     .mapInArrow(_cut_pieces(tokenizer, capacity, end_id, keep_ids), schema), "pieces")
    counts = pieces.groupBy("grains", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("grains").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("grains", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    demand = np.zeros(-(-capacity // GRAIN) + 1, np.int64)
    for grains, n in counts.groupBy("grains").agg(F.sum("n")).collect():
        demand[grains] = n
    layout = Layout(solve_patterns(demand, len(demand) - 1))

    @F.arrow_udf("struct<sequence_id long, turn long>")
    def place(grains: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(map(pa.array, layout.place(grains.to_numpy(), rank.to_numpy()))), ["sequence_id", "turn"])

    placed = (pieces.join(earlier, ["grains", "part"])
              .withColumn("place", place("grains", F.col("earlier") + F.col("nth"))))
    ahead = Window.partitionBy("place.sequence_id").orderBy("place.turn").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"), *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens, without the ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, tokenizer, keep_ids=False)
