"""Helpers shared by the operators: size-checked broadcasts and latest-version picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side (in rows) that operators ship to every executor. Dimensions of
# the warehouse (coins, calendar) stay far below it; anything larger is left to
# a shuffle join, which adaptive execution may still turn into a broadcast
# once it has measured the real size.
BROADCAST_MAX_ROWS = 2_000_000


_PROVEN: dict[tuple, bool] = {}


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than limit + 1 rows.

    The answer is remembered per application, plan and set of input files, so
    a dimension read by many jobs of one application is counted once; a
    rewritten table has new files and is counted again.
    """
    try:
        key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(),
               tuple(sorted(df.inputFiles())), limit)
    except Exception:  # plans without a stable hash are simply counted
        key = None
    if key is not None and key in _PROVEN:
        return _PROVEN[key]
    answer = df.limit(limit + 1).count() <= limit
    if key is not None:
        _PROVEN[key] = answer
    return answer


# Upper bound on the bytes of one broadcast side, applied through the row
# count: rows x estimated row width (Spark's default size per column type).
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _column_width(dtype: T.DataType) -> int:
    """Estimated bytes per value, as Spark's size estimates assume."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 20
    if isinstance(dtype, T.BooleanType):
        return 1
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, T.StructType):
        return sum(_column_width(f.dataType) for f in dtype.fields)
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return 100
    return 8


def broadcast_row_limit(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                        max_bytes: int = BROADCAST_MAX_BYTES) -> int:
    """The most rows of ``df`` that stay within both the row and the byte bound."""
    width = max(8, sum(_column_width(f.dataType) for f in df.schema.fields))
    return max(1, min(max_rows, max_bytes // width))


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it small.

    The proof is a bounded count (at most limit + 1 rows are read) against a
    limit derived from ``max_rows`` and ``max_bytes``. A side that fails is
    joined by a shuffle join instead.
    """
    if row_count_at_most(df, broadcast_row_limit(df, max_rows, max_bytes)):
        return F.broadcast(df)
    return df


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              keep: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Struct comparison is field by field with NULL lowest, so ``order`` lists the
    tie-breakers in priority order. The aggregation is combinable, so Spark
    reduces rows on the map side before the shuffle.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    fields = [c.alias(n) for c, n in zip(order_cols, names)]
    fields += [F.col(c).alias(c) for c in keep]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def last_known(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column], value: Column, name: str,
               inclusive: bool = True) -> DataFrame:
    """``df`` with ``name``: the last non-null ``value`` up to each row, by ``order`` inside ``keys``.

    No key is sorted in one task. Rows are sorted inside a ``chunk``, which must
    rise with ``order``; what each chunk ends with reaches the later ones through a table with
    one row per chunk. ``inclusive=False`` looks only at earlier rows. ``df`` is
    evaluated twice.
    """
    df = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    found = F.last(value, ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    last = F.max(F.when(value.isNotNull(), F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], value.alias("value"))))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = df.groupBy(*keys, "_chunk").agg(last.alias("_end"))
    carried = ends.select(*keys, "_chunk", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    return (df.withColumn(name, found).join(carried, [*keys, "_chunk"])
            .withColumn(name, F.coalesce(name, "_carried.value")).drop("_chunk", "_carried"))
