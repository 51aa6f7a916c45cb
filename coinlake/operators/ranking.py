"""Ranking, top-n, run detection and pair matching without single-partition passes.

A window without PARTITION BY makes Spark move every row into one task. The
global orderings here instead split the value range at fixed cut points taken
from one ``approxQuantile`` pass, count each bucket (a handful of rows reach
the driver), and number rows inside each bucket with a partitioned window.
Fixed cut points keep every evaluation of the plan on the same buckets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators.common import broadcast_row_limit


def _default_buckets(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cut_points(df: DataFrame, col: str, n_buckets: int) -> list:
    """Sorted distinct cut points splitting ``col`` into about ``n_buckets`` equal ranges.

    Each lies within a quarter of a range of its exact place, however many there are.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    return sorted({c for c in df.approxQuantile(col, probs, 0.25 / n_buckets) if c is not None})


def with_bucket(df: DataFrame, col: str, cuts: list, out: str = "_b") -> DataFrame:
    """Add ``out`` = the number of cut points <= ``col`` (0..len(cuts)).

    ``cuts`` must be sorted and distinct. The index is a monotone function of
    the value, which is all the bucketed orderings need.
    """
    if not cuts:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_value"
    splits = [float("-inf")] + [float(c) for c in cuts] + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    placed = bucketizer.transform(df.withColumn(tmp, F.col(col).cast("double")))
    # A NULL value takes bucket 0.
    index = F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.col(out).cast("int"))
    return placed.withColumn(out, index).drop(tmp)


def _offsets(counts: dict[int, int], n_buckets: int, descending: bool) -> tuple[list[int], int]:
    order = range(n_buckets - 1, -1, -1) if descending else range(n_buckets)
    offsets = [0] * n_buckets
    running = 0
    for b in order:
        offsets[b] = running
        running += counts.get(b, 0)
    return offsets, running


def _lookup(values: list[int], index: Column) -> Column:
    return F.element_at(F.lit(values).cast("array<bigint>"), index + 1)


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str,
                    extra: tuple[str, str] | None = None) -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL, keeping the left copies of ``cols``.

    ``extra`` adds an ordinary equality between a left and a right column.
    The right side's key columns are renamed first, so frames derived from
    one another join without ambiguity.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    if extra is not None:
        cond.append(left[extra[0]] == renamed[extra[1]])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in cols])


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank",
                    partition_cols: list[str] | tuple[str, ...] = (),
                    n_buckets: int | None = None, cuts_from: DataFrame | None = None
                    ) -> DataFrame:
    """Add ``rank_col`` = 1 + number of distinct non-NULL values greater than the row's,
    counted within ``partition_cols`` (over the whole frame when there are none).

    NULLs share the rank after the lowest value of their partition. Only the
    distinct (partition, value) pairs are ranked. They are cut into value
    buckets at global cut points (one approxQuantile pass), the values of
    each (partition, bucket) are counted, each bucket gets as offset the
    count of the higher buckets of its partition, and a window per
    (partition, bucket) numbers the values inside. No task holds a whole
    partition, however large.

    Cut points only balance the buckets; any values of the same type give
    correct ranks. ``cuts_from`` (a frame with ``value_col``) lets a caller
    take them from a cheaper source, such as the raw column before an
    expensive de-duplication.
    """
    parts = list(partition_cols)
    nb = n_buckets or _default_buckets(df)
    values = (df.where(F.col(value_col).isNotNull())
              .select(*parts, F.col(value_col).alias("_v")).distinct())
    if cuts_from is not None:
        cuts = cut_points(cuts_from.where(F.col(value_col).isNotNull()), value_col, nb)
    else:
        cuts = cut_points(values, "_v", nb)
    bucketed = with_bucket(values, "_v", cuts)
    counts = bucketed.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_c"))
    if not parts:
        return _dense_rank_whole(df, value_col, rank_col, bucketed, counts, len(cuts) + 1)
    scope = Window.partitionBy(*parts)
    higher = scope.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_b", F.coalesce(F.sum("_c").over(higher), F.lit(0)).alias("_off"),
                            F.sum("_c").over(scope).alias("_n"))
    within = F.row_number().over(Window.partitionBy(*parts, "_b").orderBy(F.desc("_v")))
    placed = _join_null_safe(bucketed, offsets, [*parts, "_b"], "inner")
    ranked = placed.select(*parts, "_v", (F.col("_off") + within).cast("bigint").alias("_rank"),
                           "_n")
    joined = _join_null_safe(df, ranked, parts, "left", (value_col, "_v")).drop("_v")
    # rows with a NULL value take the rank after their partition's lowest value
    totals = offsets.select(*parts, "_n").distinct()
    with_totals = _join_null_safe(joined.drop("_n"), totals, parts, "left")
    rank = F.coalesce(F.col("_rank"), F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("bigint")
    return with_totals.withColumn(rank_col, rank).drop("_rank", "_n")


def _dense_rank_whole(df: DataFrame, value_col: str, rank_col: str, bucketed: DataFrame,
                      counts: DataFrame, n_buckets: int) -> DataFrame:
    """Dense rank over the whole frame: the per-bucket counts (one row per
    bucket) are collected and turned into literal offsets."""
    counted = {r["_b"]: r["_c"] for r in counts.collect()}
    offsets, n_distinct = _offsets(counted, n_buckets, descending=True)
    within = F.row_number().over(Window.partitionBy("_b").orderBy(F.desc("_v")))
    ranked = bucketed.select("_v", (_lookup(offsets, F.col("_b")) + within)
                             .cast("bigint").alias("_rank"))
    if n_distinct <= broadcast_row_limit(ranked):
        ranked = F.broadcast(ranked)
    joined = _join_null_safe(df, ranked, [], "left", (value_col, "_v")).drop("_v")
    rank = F.coalesce(F.col("_rank"), F.lit(n_distinct + 1)).cast("bigint")
    return joined.withColumn(rank_col, rank).drop("_rank")


def number_rows(df: DataFrame, order_col: str, n_buckets: int | None = None
                ) -> tuple[DataFrame, list[int]]:
    """Add ``_rn`` = 1..n in ascending ``order_col`` (unique, numeric) and ``_b``.

    Returns the numbered frame and the first row number of each bucket.
    """
    nb = n_buckets or _default_buckets(df)
    cuts = cut_points(df.select(order_col), order_col, nb)
    bucketed = with_bucket(df, order_col, cuts)
    counts = {r["_b"]: r["count"] for r in bucketed.groupBy("_b").count().collect()}
    offsets, _ = _offsets(counts, len(cuts) + 1, descending=False)
    within = F.row_number().over(Window.partitionBy("_b").orderBy(order_col))
    numbered = bucketed.withColumn("_rn", (_lookup(offsets, F.col("_b")) + within).cast("bigint"))
    return numbered, [o + 1 for o in offsets]


def consecutive_values(df: DataFrame, pos_col: str, value_col: str, k: int = 3,
                       cuts: list | None = None, n_buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values held by ``k`` rows at positions p, p+1, ..., p+k-1.

    ``pos_col`` is a unique integer. Rows are split into position ranges; each
    range also receives the ``k - 1`` positions just before it (a halo), so a
    run crossing a range border is seen whole by the range holding its end.
    The value never decides the partition, so a very frequent value cannot
    overload one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    src = df.select(F.col(pos_col).alias("_p"), F.col(value_col).alias("_v"))
    if k == 1:
        return src.where(F.col("_v").isNotNull()).select(F.col("_v").alias(value_col)).distinct()
    if cuts is None:
        cuts = cut_points(src, "_p", n_buckets or _default_buckets(df))
    # integer cut points: range b holds the positions cuts[b-1] <= p < cuts[b]
    cuts = sorted({math.ceil(c) for c in cuts})
    own = F.col("_own")
    targets = [own]
    for j in range(1, k):
        nxt = own + j
        # the j-th following range starts at position cuts[nxt - 1]
        start = F.when(nxt <= len(cuts), _lookup([0] + cuts, nxt))
        targets.append(F.when(start.isNotNull() & (F.col("_p") >= start - (k - 1)), nxt))
    spread = with_bucket(src, "_p", cuts, "_own").select(
        "_p", "_v", "_own", F.explode(F.array_compact(F.array(*targets))).alias("_t"))
    w = Window.partitionBy("_t").orderBy("_p")
    cond = F.lit(True)
    for j in range(1, k):
        cond = cond & (F.lag("_p", j).over(w) == F.col("_p") - j) & (
            F.lag("_v", j).over(w) == F.col("_v"))
    hits = spread.select("_v", "_own", "_t", cond.alias("_hit"))
    return (hits.where(F.col("_hit") & (F.col("_own") == F.col("_t")))
            .select(F.col("_v").alias(value_col)).distinct())


def consecutive_values_by_order(df: DataFrame, order_col: str, value_col: str, k: int = 3,
                                n_buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values held by ``k`` adjacent rows in ``order_col`` order, gaps ignored."""
    numbered, starts = number_rows(df.select(order_col, value_col), order_col, n_buckets)
    return consecutive_values(numbered, "_rn", value_col, k, cuts=sorted(set(starts[1:])))


def below_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly below the maximum of ``col`` (an uncorrelated scalar)."""
    top = df.agg(F.max(col)).scalar()
    return df.where(F.col(col) < top)


def second_highest(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row: the greatest value strictly below the maximum, NULL if none."""
    return below_max(df, col).agg(F.max(col).alias(out))


# Up to this rank the n-th highest value is found by a distributed top-n;
# beyond it, by locating the value bucket that holds rank n.
TOP_N_LIMIT = 10_000


def nth_highest(df: DataFrame, col: str, n: int, out: str,
                n_buckets: int | None = None) -> DataFrame:
    """One row: the value at dense rank ``n`` from the top, NULL when fewer distinct values.

    For small ``n`` the distinct values go through a top-n (each partition
    keeps its best ``n``). For large ``n`` the distinct values are counted per
    value bucket (fixed cut points), the bucket holding rank ``n`` is found
    from the counts, and only that bucket is searched.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    if n > TOP_N_LIMIT:
        cuts = cut_points(values, col, n_buckets or _default_buckets(df))
        bucketed = with_bucket(values, col, cuts)
        counts = {r["_b"]: r["count"] for r in bucketed.groupBy("_b").count().collect()}
        offsets, _ = _offsets(counts, len(cuts) + 1, descending=True)
        hit = [b for b in counts if offsets[b] < n <= offsets[b] + counts[b]]
        if not hit:
            return values.agg(F.lit(None).cast(df.schema[col].dataType).alias(out))
        values = bucketed.where(F.col("_b") == hit[0]).select(col)
        n = n - offsets[hit[0]]
    top = values.orderBy(F.desc(col)).limit(n)
    return top.agg(F.when(F.count(F.lit(1)) == n, F.min(col)).alias(out))


# Positions per bucket in the pair search: bounds the rows one window task sees.
POSITION_BUCKET = 1 << 16


def first_pair_with_sum(lists: DataFrame, target: int = 9, group_col: str = "grp",
                        pos_col: str = "pos", value_col: str = "num",
                        bucket_size: int = POSITION_BUCKET) -> DataFrame:
    """Per list: the smallest j with an earlier i where value_i + value_j = target; the latest i.

    Every value is emitted as an *offer* keyed by itself and as a *probe* keyed
    by its complement. Within (list, key), the latest offer strictly before a
    probe is its partner. Positions are cut into buckets: a running maximum
    inside (list, key, bucket) finds partners in the probe's own bucket, and a
    carried maximum over the earlier buckets (a window over one row per
    bucket) finds the rest. No task sees more than one bucket of one key, even
    for a list holding a large share of all rows, and no pairs are formed.
    """
    rows = lists.where(F.col(value_col).isNotNull()).select(
        F.col(group_col).alias("_g"), F.col(pos_col).alias("_pos"), F.col(value_col).alias("_val"))
    offers = rows.select("_g", F.col("_val").alias("_key"), "_pos", F.lit(1).alias("_kind"))
    probes = rows.select("_g", F.try_subtract(F.lit(target).cast("bigint"), F.col("_val"))
                         .alias("_key"), "_pos", F.lit(0).alias("_kind")).where(
        F.col("_key").isNotNull())
    marks = offers.unionByName(probes).withColumn(
        "_b", F.floor(F.col("_pos") / F.lit(bucket_size)))
    offer_pos = F.when(F.col("_kind") == 1, F.col("_pos"))
    per_bucket = marks.groupBy("_g", "_key", "_b").agg(F.max(offer_pos).alias("_bmax"))
    earlier = (Window.partitionBy("_g", "_key").orderBy("_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select("_g", "_key", "_b", F.max("_bmax").over(earlier).alias("_carry"))
    within = (Window.partitionBy("_g", "_key", "_b").orderBy("_pos", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    partner = F.coalesce(F.max(offer_pos).over(within), F.col("_carry"))
    hits = (marks.join(carry, ["_g", "_key", "_b"]).withColumn("_i", partner)
            .where((F.col("_kind") == 0) & F.col("_i").isNotNull()))
    best = hits.groupBy("_g").agg(F.min(F.struct(F.col("_pos").alias("j"),
                                                 F.col("_i").alias("i"))).alias("_m"))
    return best.select(F.col("_g").alias(group_col), F.col("_m.i").alias("i"),
                       F.col("_m.j").alias("j"))


NTH_HIGHEST_SALARY_SQL = """
SELECT (SELECT salary FROM (SELECT DISTINCT salary FROM staff WHERE salary IS NOT NULL)
        ORDER BY salary DESC LIMIT 1 OFFSET 1) AS nth_highest_salary
"""

SALARIES_BELOW_MAX_SQL = """
SELECT id, salary FROM staff WHERE salary < (SELECT max(salary) FROM staff)
"""

SCORE_DENSE_RANK_SQL = """
SELECT id, score, dense_rank() OVER (ORDER BY score DESC NULLS LAST) AS rank
FROM scores ORDER BY rank, id
"""

PAIR_SUM_FIRST_SQL = """
WITH m AS (
  SELECT b.grp, b.pos AS j, max(a.pos) AS i
  FROM number_lists a JOIN number_lists b
    ON a.grp = b.grp AND a.pos < b.pos AND a.num + b.num = 9
  GROUP BY b.grp, b.pos)
SELECT grp, arg_min(i, j) AS i, min(j) AS j FROM m GROUP BY grp
"""
