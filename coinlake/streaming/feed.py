"""Landing of the external price feed.

A fetcher drops each ten-minute snapshot of the price feed into a folder as
JSON lines (one quote per line). This job picks new snapshot files up on a
ten-minute trigger, types the quotes and lands them as Parquet partitioned
by quote day, in the shape of the landed ticks table. The file sink's log
and the checkpoint make each snapshot land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinlake.sources.tables import RATE_TICKS
from coinlake.streaming.sinks import start

# One quote of a feed snapshot as the fetcher writes it.
FEED_QUOTE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("coin_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("quoted_at", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("fetched_at", T.StringType()),
])

FEED_INTERVAL = "10 minutes"

LANDED_SCHEMA = T.StructType(list(RATE_TICKS.fields) + [T.StructField("quote_date", T.DateType())])


def parse_feed(quotes: DataFrame) -> DataFrame:
    """Feed quotes typed into the landed-tick shape, plus the quote day."""
    quoted = F.to_timestamp_ntz("quoted_at")
    return quotes.select(
        F.col("id").alias("tick_id"), "coin_id", "symbol", "exchange",
        quoted.alias("quoted_at"), F.col("price").alias("price_usd"),
        F.col("volume").alias("volume_usd"),
        F.to_timestamp_ntz("fetched_at").alias("ingested_at"),
        F.to_date(quoted).alias("quote_date"))


def price_feed_stream(spark: SparkSession, feed_dir: str, target: str, checkpoint: str,
                      trigger: str | None = FEED_INTERVAL) -> StreamingQuery:
    """Land feed snapshots arriving in ``feed_dir`` into ``target`` every ten minutes."""
    quotes = spark.readStream.schema(FEED_QUOTE).json(feed_dir)
    writer = (parse_feed(quotes).writeStream.format("parquet").outputMode("append")
              .partitionBy("quote_date").option("path", target)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(target)
