"""Generated inputs: integer and date series, computed by the executors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def int_series(spark: SparkSession, lo: int, hi: int, name: str = "value",
               num_partitions: int | None = None) -> DataFrame:
    """Integers lo..hi, both ends included, split over ``num_partitions`` tasks."""
    return spark.range(lo, hi + 1, numPartitions=num_partitions).withColumnRenamed("id", name)


def date_series(spark: SparkSession, start: dt.date, end: dt.date, name: str = "gen_date"
                ) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive; just ``start`` when it lies after ``end``."""
    lo, hi = F.lit(start), F.lit(end)
    return spark.range(1).select(F.explode(F.sequence(lo, F.greatest(lo, hi))).alias(name))
