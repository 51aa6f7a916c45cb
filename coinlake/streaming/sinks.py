"""Sources and idempotent sinks shared by the streaming jobs.

Micro-batches handed to ``foreachBatch`` are replayed with the same batch id
after a failure. The sinks here are written so that a replay rewrites the
same files instead of adding rows: appends go to a ``batch_id=<n>`` folder
overwritten per batch, and keyed upserts replace whole key partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinlake.sources.partitioned import upsert_by_partition

__all__ = ["file_stream", "read_batches", "start", "upsert_by_partition", "write_batch"]


def file_stream(spark: SparkSession, schema: T.StructType, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path``, read with a declared schema, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start(writer, trigger: str | None) -> StreamingQuery:
    """Start a stream writer: ``None`` processes what is available and stops,
    any other value is a processing-time interval such as "10 minutes"."""
    if trigger is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch so that a replay of the same batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`write_batch`, without the batch column."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())
