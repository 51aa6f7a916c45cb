"""Intermediate tables that several passes read, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coinlake.session import new_work_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later passes read the files instead of repeating the work, and the files
    survive lost executors. Row order and partition numbers stored in columns
    stay as they were when the rows were written.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
