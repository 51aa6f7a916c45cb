"""Exact largest inner products between query vectors and all vectors.

Candidates are put in blocks by descending length, over the whole table. Every
query first meets the block of the longest; the scores found there tell how long
a candidate must be to matter, so that a query skips all blocks of shorter ones.
A block rotates both sides by the singular vectors of its candidates, so that a
few leading coordinates carry most of a product, and bounds the rest by
Cauchy-Schwarz; only pairs that can still enter a query's best are multiplied
out, in integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.storage import written
from coinlake.operators.keys import assign_consecutive_ids

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192  # vectors; 100 MB together at 1,536 components
_STEP = 512  # candidates bounded at once


def best_in_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray,
                  k: int, floor: np.ndarray | float = -np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: (query ids, candidate ids, scores), ties to smaller ids.

    Vectors hold whole numbers. A candidate with the query's own id is left out,
    and so may be those that score less than the query's ``floor``.
    """
    order = np.lexsort((c_ids, -np.einsum("ij,ij->i", c, c)))
    c_ids, c = c_ids[order], c[order]
    values, axes = np.linalg.eigh(c.T @ c)
    axes = axes[:, ::-1]
    lead = min(len(axes), max(4, len(axes) // 4))
    qr, cr = q @ axes, c @ axes
    q_rest, c_rest = (np.sqrt(np.maximum((x[:, lead:] ** 2).sum(1), 0)) for x in (qr, cr))
    q_long, c_long = np.sqrt((q ** 2).sum(1)), np.sqrt((c ** 2).sum(1))
    slack = 1e-9 * (1 + q_long * c_long.max(initial=0))  # rounding of the rotation
    best = np.full((len(q), k), -np.inf)
    ids = np.full((len(q), k), np.iinfo(np.int64).max)
    for at in range(0, len(c), _STEP):
        least = np.maximum(best[:, -1], floor) - slack
        active = np.flatnonzero(q_long * c_long[at] >= least)  # the longest that is left
        if not len(active):
            break
        part = slice(at, at + _STEP)
        bound = qr[active, :lead] @ cr[part, :lead].T + q_rest[active, None] * c_rest[part]
        rows, cols = np.nonzero((bound >= least[active, None]) & (q_ids[active, None] != c_ids[part]))
        if not len(rows):
            continue
        touched, row = np.unique(rows, return_inverse=True)
        some, col = np.unique(cols, return_inverse=True)
        scores = (q[active[touched]] @ c[some + at].T)[row, col]  # whole numbers below 2**53: exact in any order
        rows, cols, touched = active[rows], cols + at, active[touched]
        rows = np.concatenate([rows, np.repeat(touched, k)])
        scores = np.concatenate([scores, best[touched].ravel()])
        found = np.concatenate([c_ids[cols], ids[touched].ravel()])
        order = np.lexsort((found, -scores, rows))
        rows, scores, found = rows[order], scores[order], found[order]
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        some = nth < k
        best[rows[some], nth[some]], ids[rows[some], nth[some]] = scores[some], found[some]
    rows, cols = np.nonzero(np.isfinite(best))
    return q_ids[rows], ids[rows, cols], best[rows, cols].astype(np.int64)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` largest integer inner products: (query_id, rank, vec_id, score).

    Both tables have vec_id and vec, an array of whole numbers as doubles whose
    products stay below 2**53. Vectors that are null, hold a null or a number
    that is not finite take no part, nor do rows without an id. Only vectors of
    the same length are compared. Equal scores go to the smaller vec_id; of
    repeated rows each counts. Ranks start at 1. Empty tables give no rows.
    """
    sound = "vec_id IS NOT NULL AND vec IS NOT NULL AND forall(vec, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    q, c = (t.select(F.col("vec_id").cast("long"), F.col("vec").cast("array<double>")).where(sound)
            for t in (queries, candidates))
    length = F.expr("sqrt(aggregate(vec, 0D, (s, x) -> s + x * x))")
    q_blocks = max(1, -(-q.count() // QUERY_BLOCK))
    q = q.select("vec_id", "vec", F.size("vec").alias("dim"), length.alias("length"),
                 F.pmod(F.xxhash64("vec_id"), F.lit(q_blocks)).cast("int").alias("qb"))
    n_parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    c, _ = assign_consecutive_ids(
        c.select("vec_id", "vec", F.size("vec").alias("dim"), length.alias("length"))
        .repartitionByRange(n_parts, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id"), -1, "place")
    c = c.withColumn("cb", F.floor(F.col("place") / CANDIDATE_BLOCK).cast("int")).drop("place")

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right) or not left["dim"].iloc[0]:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = best_in_block(left["vec_id"].to_numpy(), np.stack(left["vec"]), right["vec_id"].to_numpy(),
                              np.stack(right["vec"]), k, left["floor"].to_numpy())
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    def matches(left: DataFrame, right: DataFrame) -> DataFrame:
        keys = ["dim", "qb", "cb"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score long")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    every = F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))
    first = written(matches(q.withColumns({"cb": F.lit(0), "floor": F.lit(float("-inf"))}),
                            c.where("cb = 0").withColumn("qb", every)), "longest-matches")
    # One number for each block of candidates, and then for each block of queries.
    longest = [r[1] for r in c.groupBy("cb").agg(F.max("length")).orderBy("cb").toLocalIterator()]
    if len(longest) > 1:
        floors = first.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"),
                                                                                 F.col("score").cast("double").alias("floor"))
        reach = _last_block(np.array(longest))
        q = written(q.join(floors, "vec_id", "left").fillna(float("-inf"), "floor")
                    .withColumn("last", reach("length", "floor")).where("last > 0"), "open-queries")
        lasts = {r[0]: r[1] for r in q.groupBy("qb").agg(F.max("last")).toLocalIterator()}
        first = first.unionByName(matches(q.withColumn("cb", F.explode(F.expr("sequence(1, last)"))),
                                          c.where("cb > 0").withColumn("qb", F.explode(_open_blocks(lasts)("cb")))))
    return first.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _last_block(longest: np.ndarray):
    """A column function of a query's length and floor: the last block with a candidate long enough to reach the floor."""
    @F.pandas_udf("int")
    def last(length: pd.Series, floor: pd.Series) -> pd.Series:
        need = np.where(floor > 0, floor * (1 - 1e-9) / np.maximum(length, 1e-300), 0)  # less than zero is reached by any
        return pd.Series(np.searchsorted(-longest, -need, side="right") - 1).astype("int32")

    return last


def _open_blocks(lasts: dict[int, int]):
    """A column function of a candidate block: the query blocks that need it."""
    blocks, last = np.array(list(lasts), np.int32), np.array(list(lasts.values()), np.int32)

    @F.pandas_udf("array<int>")
    def needed(cb: pd.Series) -> pd.Series:
        lists = {b: blocks[last >= b] for b in cb.unique()}
        return cb.map(lists)

    return needed


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others, components in steps of 1/256."""
    finite = F.expr("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    vectors = (spark.read.parquet(f"{tables}/embeddings.parquet").where(finite)
               .select("vec_id", F.expr("transform(embedding, x -> double(floor(256 * double(x))))").alias("vec")))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
