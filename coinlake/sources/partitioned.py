"""Keyed upserts into Parquet tables partitioned by a coarse column (for example a month).

Without a table format that supports MERGE, an upsert rewrites whole
partitions: only the partitions the updates touch are read, merged and
replaced (dynamic partition overwrite); all others stay untouched.

Spark deletes a partition's old files before it moves the new ones in. The
merged rows are therefore kept beside the table, under ``_merge``, until the
replacement has ended, and the next merge first completes one that was cut off.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_exists_at(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a Parquet table is stored at ``path``; other errors than a missing folder are raised."""
    try:
        return not spark.read.schema(schema).parquet(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


_READY = T.StructType([T.StructField("ready", T.BooleanType())])


def _mark(spark: SparkSession, path: str, ready: bool) -> None:
    """Say whether ``_merge/rows`` holds a whole merge that the table may lack."""
    (spark.createDataFrame([(True,)] if ready else [], _READY).coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/_merge/ready"))


def _replace(rows: DataFrame, path: str, partition_col: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def finish_merge(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> None:
    """Put the rows of a merge that was cut off while it replaced partitions in their place."""
    if table_exists_at(spark, f"{path}/_merge/ready", _READY):
        rows = spark.read.schema(schema).parquet(f"{path}/_merge/rows").select(*schema.fieldNames())
        _replace(rows, path, partition_col)
        _mark(spark, path, ready=False)


def merge_partitions(spark: SparkSession, updates: DataFrame, path: str, schema: T.StructType,
                     partition_col: str,
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Rewrite only the partitions of ``path`` that ``updates`` touch, as ``merge`` says.

    ``merge(existing, updates)`` receives the touched partitions' current rows
    (None before the first write) and returns their new content. The
    touched partition values (a bounded handful, such as months or hash
    buckets) reach the driver. The updates are materialised once. A first
    write replaces nothing, so its rows go straight to the table; later ones
    are written beside it first (see :func:`finish_merge`). One merge at a
    time may run on a table.
    """
    cols = schema.fieldNames()
    finish_merge(spark, path, schema, partition_col)
    updates = updates.select(*cols).checkpoint(eager=True)
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return
    if not table_exists_at(spark, path, schema):
        _replace(merge(None, updates).select(*cols), path, partition_col)
        return
    existing = spark.read.schema(schema).parquet(path).where(F.col(partition_col).isin(touched))
    (merge(existing, updates).select(*cols).write.mode("overwrite")
     .partitionBy(partition_col).parquet(f"{path}/_merge/rows"))
    _mark(spark, path, ready=True)
    finish_merge(spark, path, schema, partition_col)


def upsert_by_partition(spark: SparkSession, updates: DataFrame, path: str,
                        schema: T.StructType, keys: list[str], partition_col: str) -> None:
    """Replace rows of ``updates``' keys in a Parquet table partitioned by ``partition_col``.

    Updates carry the full new row, so replaying one is harmless.
    """
    def replace(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        if existing is None:
            return new
        return existing.join(new.select(*keys), keys, "left_anti").unionByName(new)

    merge_partitions(spark, updates, path, schema, partition_col, replace)


def running_schema(keys: T.StructType, values: T.StructType, partition_col: str) -> T.StructType:
    """The stored form of a table kept by :func:`add_by_partition`."""
    return T.StructType([*keys.fields, *values.fields, T.StructField("batch_id", T.LongType()),
                         T.StructField("before", values), T.StructField(partition_col, T.IntegerType())])


def add_by_partition(spark: SparkSession, changes: DataFrame, path: str, keys: T.StructType, values: T.StructType,
                     partition_col: str, batch_id: int, add: dict[str, Callable[[Column, Column], Column]]) -> None:
    """Add one batch's ``changes`` to the stored values of their keys.

    ``changes`` has one row per key, null keys included. ``add`` says for each value
    column how the stored value (null for a new key) and the change combine. Each row
    keeps the values from before its last batch, so adding that batch again, after
    a failure, gives the same table.
    """
    names, schema = keys.fieldNames(), running_schema(keys, values, partition_col)
    row = F.struct(*values.fieldNames())
    new = changes.select(*names, *values.fieldNames(), F.lit(batch_id).cast("long").alias("batch_id"),
                         F.lit(None).cast(values).alias("before"), partition_col)

    def merge(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        if existing is None:
            existing = new.limit(0)
        old = existing.select(*names, F.struct(row.alias("now"), "batch_id", "before", partition_col).alias("old"))
        change = new.select(*[F.col(k).alias(f"new_{k}") for k in names],
                            F.struct(row.alias("now"), "batch_id", partition_col).alias("new"))
        same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in names])
        both = old.join(change, same_key, "full").withColumn(
            "base", F.when(F.col("old.batch_id") == batch_id, F.col("old.before")).otherwise(F.col("old.now")))
        changed = F.col("new").isNotNull()
        return both.select(
            *[F.when(changed, F.col(f"new_{k}")).otherwise(F.col(k)).alias(k) for k in names],
            *[F.when(changed, add[v](F.col(f"base.{v}"), F.col(f"new.now.{v}"))).otherwise(F.col(f"old.now.{v}")).alias(v)
              for v in values.fieldNames()],
            F.when(changed, F.col("new.batch_id")).otherwise(F.col("old.batch_id")).alias("batch_id"),
            F.when(changed, F.col("base")).otherwise(F.col("old.before")).alias("before"),
            F.coalesce(f"new.{partition_col}", f"old.{partition_col}").alias(partition_col))

    merge_partitions(spark, new, path, schema, partition_col, merge)
