"""JDBC tables as sources and sinks.

Connection settings always come from the caller. Reads are split into
parallel range queries on a numeric column when bounds are given (without
them Spark reads a table through one connection in one task); writes are
batched. Filters and column selections on the returned DataFrame are pushed
into the database query by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """A whole database table, read in ``num_partitions`` parallel ranges of a numeric column."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).options(**properties))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str],
               fetch_size: int = 10_000) -> DataFrame:
    """The result of a query run in the database."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .option("fetchsize", str(fetch_size)).options(**properties).load())


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   batch_size: int = 10_000, keep_schema: bool = False,
                   num_partitions: int | None = None) -> None:
    """Replace a database table with ``df``.

    By default the table is dropped and re-created from the frame's schema;
    with ``keep_schema`` it is truncated instead, keeping its DDL. Each write
    task opens one connection; ``num_partitions`` caps them.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", str(keep_schema).lower())
     .options(**properties).save())


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000) -> None:
    """Append ``df`` to a database table, matching columns by name."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**properties).save())
