"""One stream from landed ticks to clean ticks, daily closes and hourly counts.

The stream keeps no state of its own. Every distinct tick is stored by quote day;
whether an arriving tick repeats one is looked up there, in the days of the batch
only. Ticks may therefore come in any order and however late. What is new in a
batch is then added to the daily closes and hourly counts, which are stored by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.dates import date_id_of, quote_date
from coinlake.functions.text import normalize_exchange, normalize_symbol
from coinlake.operators import ticks as tk
from coinlake.plans.layout import by_day_slices
from coinlake.sources.partitioned import add_by_partition, running_schema, table_exists_at
from coinlake.sources.tables import RATE_TICKS
from coinlake.streaming.sinks import file_stream, start

STORED_TICKS = T.StructType([*RATE_TICKS.fields, T.StructField("reason", T.StringType()),
                             T.StructField("quote_date", T.DateType()), T.StructField("batch_id", T.LongType())])

_CLOSE_KEYS = T.StructType([RATE_TICKS["coin_id"], T.StructField("date_id", T.IntegerType())])
_LAST_TICK = T.StructType([RATE_TICKS[c] for c in (*tk.TICK_ORDER, "price_usd")])
_CLOSE_VALUES = T.StructType([T.StructField("last", _LAST_TICK), T.StructField("n_ticks", T.LongType())])
_HOUR_KEYS = T.StructType([RATE_TICKS["exchange"], T.StructField("window_start", T.TimestampNTZType())])
_HOUR_VALUES = T.StructType([T.StructField("n_ticks", T.LongType())])

SLOT = ["quote_date", "coin_id", "exchange", "quoted_at"]


def _sum(old, new):
    return F.coalesce(old, F.lit(0)) + new


def _absent(rows: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows whose keys aren't stored; the stored rows are first cut down to the keys asked for."""
    if stored is None:
        return rows
    known = stored.select(*keys).join(rows.select(*keys).distinct(), keys, "left_semi")
    return rows.join(known, keys, "left_anti")


def _store_new_ticks(spark: SparkSession, batch: DataFrame, coins: DataFrame, path: str, batch_id: int
                     ) -> tuple[DataFrame, DataFrame | None] | None:
    """Store the batch's ticks that are new. Returns them, and those stored before on the same days."""
    landed = tk.validate_ticks(batch.dropDuplicates(["tick_id"]), coins).select(
        "tick_id", "coin_id", normalize_symbol("symbol").alias("symbol"), normalize_exchange("exchange").alias("exchange"),
        "quoted_at", "price_usd", "volume_usd", "ingested_at", F.col("_reason").alias("reason"),
        quote_date("quoted_at").alias("quote_date"), F.lit(batch_id).cast("long").alias("batch_id")).checkpoint(eager=True)
    days = [r[0] for r in landed.select("quote_date").distinct().collect()]  # a date for each, however many ticks
    if not days:
        return None
    earlier = None
    if table_exists_at(spark, path, STORED_TICKS):
        # A batch that runs again after a failure has to find itself new.
        earlier = spark.read.schema(STORED_TICKS).parquet(path).where(
            F.col("quote_date").isin(days) & (F.col("batch_id") != batch_id))
    fresh = _absent(landed, earlier, ["quote_date", "tick_id"])
    (by_day_slices(fresh, "quote_date", "tick_id", len(days)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("quote_date", "batch_id").parquet(path))
    written = spark.read.schema(STORED_TICKS).parquet(path).where(
        F.col("quote_date").isin(days) & (F.col("batch_id") == batch_id))
    return written, earlier


def _add_closes(spark: SparkSession, fresh: DataFrame, earlier: DataFrame | None, path: str, batch_id: int) -> None:
    """Move the closes of the days that got valid ticks, and count their new quotes.

    The last of all valid ticks is also the last version of its own quote, so
    corrections need no look at the others; a correction of a counted quote isn't counted.
    """
    valid = fresh.where("reason IS NULL")
    quotes = _absent(valid.select(*SLOT).distinct(), None if earlier is None else earlier.where("reason IS NULL"), SLOT)
    last = F.struct(*tk.TICK_ORDER, "price_usd")
    changes = (valid.select("coin_id", "quote_date", last.alias("last"), F.lit(0).alias("n"))
               .unionByName(quotes.select("coin_id", "quote_date", F.lit(None).cast(_LAST_TICK).alias("last"), F.lit(1).alias("n")))
               .groupBy("coin_id", date_id_of("quote_date").alias("date_id"))
               .agg(F.max("last").alias("last"), F.sum("n").alias("n_ticks"))
               .withColumn("month", F.floor(F.col("date_id") / 100).cast("int")))
    add_by_partition(spark, changes, path, _CLOSE_KEYS, _CLOSE_VALUES, "month", batch_id, {
        "last": lambda old, new: F.greatest(old, new), "n_ticks": _sum})


def _add_counts(spark: SparkSession, fresh: DataFrame, path: str, batch_id: int) -> None:
    hour = F.expr("CAST(quote_date AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(quoted_at))")  # the same in any session zone
    changes = (fresh.groupBy("exchange", hour.alias("window_start")).agg(F.count("*").alias("n_ticks"))
               .withColumn("month", (F.year("window_start") * 100 + F.month("window_start")).cast("int")))
    add_by_partition(spark, changes, path, _HOUR_KEYS, _HOUR_VALUES, "month", batch_id, {"n_ticks": _sum})


def tick_stream(spark: SparkSession, source: str, coins: DataFrame, tables: str, checkpoint: str,
                trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take arriving ticks into the tick, close and hourly tables under ``tables``.

    A tick that arrives again, in this or any other file, changes nothing. Invalid
    ticks are stored with the first rule they fail and count in the hourly table only.
    Restarts continue after the last whole batch; a batch that was cut off runs again.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        stored = _store_new_ticks(spark, batch, coins, f"{tables}/ticks", batch_id)
        if stored:
            _add_closes(spark, *stored, f"{tables}/closes", batch_id)
            _add_counts(spark, stored[0], f"{tables}/hourly", batch_id)

    ticks = file_stream(spark, RATE_TICKS, source, max_files_per_trigger)
    return start(ticks.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), trigger)


def read_clean_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """One row per valid tick; corrections are ticks of their own."""
    return spark.read.schema(STORED_TICKS).parquet(f"{tables}/ticks").where("reason IS NULL").select(*RATE_TICKS.fieldNames())


def read_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """One row per invalid tick with the first rule it fails."""
    return spark.read.schema(STORED_TICKS).parquet(f"{tables}/ticks").where("reason IS NOT NULL").select(
        "tick_id", "coin_id", "price_usd", "reason")


def read_daily_closes(spark: SparkSession, tables: str) -> DataFrame:
    """Per coin and quote day: the last clean tick's price in cents and the number of clean ticks."""
    closes = spark.read.schema(running_schema(_CLOSE_KEYS, _CLOSE_VALUES, "month")).parquet(f"{tables}/closes")
    return closes.select("coin_id", "date_id", tk.to_cents(F.col("last.price_usd")).alias("price_usd"), "n_ticks")


def read_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per exchange and hour of quote time: the number of distinct ticks, valid or not."""
    counts = spark.read.schema(running_schema(_HOUR_KEYS, _HOUR_VALUES, "month")).parquet(f"{tables}/hourly")
    return counts.select("exchange", "window_start", F.expr("window_start + INTERVAL 1 HOUR").alias("window_end"), "n_ticks")


STREAM_TICK_INGEST_SQL = """
SELECT DISTINCT t.tick_id, t.coin_id, upper(trim(t.symbol)) AS symbol, lower(trim(t.exchange)) AS exchange,
       t.quoted_at, t.price_usd, t.volume_usd, t.ingested_at
FROM rate_ticks t JOIN coins c ON t.coin_id = c.coin_id
WHERE t.price_usd IS NOT NULL AND NOT isnan(t.price_usd) AND t.price_usd > 0
"""

STREAM_TICK_COUNTS_HOURLY_SQL = """
SELECT lower(trim(exchange)) AS exchange, date_trunc('hour', quoted_at) AS window_start,
       date_trunc('hour', quoted_at) + INTERVAL 1 HOUR AS window_end, count(DISTINCT tick_id) AS n_ticks
FROM rate_ticks GROUP BY 1, 2, 3
"""
