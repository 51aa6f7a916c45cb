"""Distributed surrogate keys: consecutive ids without a single-partition pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_consecutive_ids(df: DataFrame, start: int | Callable[[int], int],
                           id_col: str = "new_id") -> tuple[DataFrame, int]:
    """Number the rows ``start + 1 .. start + n`` in any order; return (rows, n).

    ``start`` may be a function that receives ``n`` and returns the start,
    so a caller can reserve the id range once the row count is known and
    before anything is written.

    Each partition's rows are counted in one small job (one row per
    partition reaches the driver); each row then gets its partition's offset
    plus its index inside the partition. No shuffle and no single task.

    The rows are written to the shared folder first: counting and numbering are
    two passes, and a file scan may be split differently in each when executors
    join or leave.
    """
    spark = df.sparkSession
    df = df.checkpoint(eager=True)
    tagged = (df.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    if callable(start):
        start = start(running)
    lookup = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    row_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    numbered = (tagged.join(F.broadcast(lookup), "_pid")
                .withColumn(id_col, F.lit(start).cast("long") + F.col("_off") + row_in_partition + 1)
                .drop("_pid", "_mid", "_off"))
    return numbered, running
