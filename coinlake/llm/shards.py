"""Contiguous shards of nearly equal bytes for training jobs that read one shard each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.storage import written


def shard_by_bytes(docs: DataFrame, n_shards: int, id_col: str = "doc_id",
                   text_col: str = "text", row_overhead: int = 16) -> DataFrame:
    """Assign every row to one of ``n_shards`` shards of nearly equal bytes.

    Rows are taken in order of ``id_col`` (null first; rows with the same id by
    checksum and size). A row weighs its UTF-8 bytes plus ``row_overhead``; a
    null text has no bytes and checksum 0. The row belongs to the shard in whose
    equal part of all bytes its middle byte falls, so shards are contiguous and
    differ from the target by at most one row at either end. A shard stays
    empty where one text is larger than the target. An empty table gives no rows.

    Returns (id_col, size, text_crc32, shard, slot): ``slot`` counts the rows of
    a shard from 0 without gaps. Other columns of ``docs`` are not read.

    Only ids, sizes and checksums are sorted. They are written once, range
    partitioned; prefix sums are the sums inside a partition plus the totals of
    the partitions before it, of which there is one row each.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = written(
        docs.select(F.col(id_col), (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"))
        .repartitionByRange(n_parts, F.col(id_col).asc_nulls_first(), "text_crc32", "size")
        .withColumn("part", F.spark_partition_id()), "shard-sizes")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    inside = Window.partitionBy("part").orderBy(F.col(id_col).asc_nulls_first(), "text_crc32", "size")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(upto)) - F.col("size")
    placed = (rows.join(F.broadcast(offsets), "part")
              .withColumn("middle", middle)
              .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
              .withColumn("shard", F.floor(F.col("middle") / F.lit(2.0 * max(total, 1)) * n_shards).cast("int"))
              .withColumn("shard", F.least("shard", F.lit(n_shards - 1))))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select(id_col, "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return shard_by_bytes(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
