"""Monthly average prices kept current while daily facts and corrections arrive.

The rollup is stored as sums and counts. A corrected price changes them by its
difference from the one that it replaces, so the other facts of the month stay unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.dates import month_start
from coinlake.operators import prices as pr
from coinlake.operators.common import checked_broadcast
from coinlake.operators.facts import calendar_days, coin_names, current_facts
from coinlake.sources.partitioned import add_by_partition, running_schema
from coinlake.sources.tables import FACT_RATES
from coinlake.streaming.sinks import file_stream, start

_FACT_KEYS = T.StructType([FACT_RATES["coin_id"], FACT_RATES["date_id"]])
_FACT_VALUES = T.StructType([T.StructField("fact", T.StructType([FACT_RATES["loaded_at"], FACT_RATES["price_usd"]]))])
_ROLLUP_KEYS = T.StructType([T.StructField("full_name", T.StringType()), T.StructField("month", T.DateType())])
_ROLLUP_VALUES = T.StructType([T.StructField("s", T.DecimalType(38, 2)), T.StructField("n", T.LongType()),
                               T.StructField("n_facts", T.LongType())])


def _differences(rows: DataFrame) -> DataFrame:
    """What a batch changes per name and month: each fact as it is now, less what it was before."""
    now, before = F.col("fact.price_usd"), F.col("before.fact.price_usd")
    count = lambda price: F.when(price.isNotNull(), 1).otherwise(0)
    return rows.groupBy("full_name", "month").agg(
        F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("decimal(38,2)").alias("s"),
        F.sum(count(now) - count(before)).alias("n"), F.sum(F.when(F.col("before.fact").isNull(), 1).otherwise(0)).alias("n_facts"))


def monthly_avg_stream(spark: SparkSession, source: str, coins: DataFrame, calendar: DataFrame, tables: str, checkpoint: str,
                       trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take arriving facts into the fact and rollup tables under ``tables``.

    Of the facts of one coin and day the latest load counts, as in the batch rollup; one
    that arrives late or again changes nothing. Facts are stored by day, and a batch
    reads the days that it brings. Facts of unknown coins or days are left out.
    """
    names, days = coin_names(coins), calendar_days(calendar)

    def load(batch: DataFrame, batch_id: int) -> None:
        facts = (current_facts(batch).join(checked_broadcast(coins.select("coin_id")), "coin_id", "left_semi")
                 .join(checked_broadcast(calendar.select("date_id")), "date_id", "left_semi")
                 .select("coin_id", "date_id", F.struct("loaded_at", "price_usd").alias("fact"), F.col("date_id").alias("day")))
        add_by_partition(spark, facts, f"{tables}/facts", _FACT_KEYS, _FACT_VALUES, "day", batch_id,
                         {"fact": lambda old, new: F.greatest(old, new)})
        touched = [r[0] for r in facts.select("day").distinct().collect()]
        stored = spark.read.schema(running_schema(_FACT_KEYS, _FACT_VALUES, "day"))
        if not touched:
            return
        changed = (stored.parquet(f"{tables}/facts").where(F.col("day").isin(touched) & (F.col("batch_id") == batch_id))
                   .join(names, "coin_id").join(days, "date_id").withColumn("month", month_start("full_date")))
        add_by_partition(spark, _differences(changed).withColumn("part", F.year("month") * 100 + F.month("month")),
                         f"{tables}/rollup", _ROLLUP_KEYS, _ROLLUP_VALUES, "part", batch_id,
                         {f.name: lambda old, new, kind=f.dataType: (F.coalesce(old, F.lit(0)) + new).cast(kind)
                          for f in _ROLLUP_VALUES})

    rows = file_stream(spark, FACT_RATES, source, max_files_per_trigger)
    return start(rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), trigger)


def read_monthly_avg(spark: SparkSession, tables: str) -> DataFrame:
    """The rollup by name and month, by name, and over all facts."""
    stored = spark.read.schema(running_schema(_ROLLUP_KEYS, _ROLLUP_VALUES, "part")).parquet(f"{tables}/rollup")
    return pr.rollup_levels(stored.select("full_name", "month", "s", "n", "n_facts"))
