"""Declared schemas of the warehouse tables and a reader that applies them.

Reading with a declared schema skips schema inference, makes the batch and
streaming readers agree, and lets Catalyst prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

COINS = T.StructType([
    T.StructField("coin_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

CALENDAR = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("is_weekend", T.BooleanType()),
])

RATE_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("coin_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("quoted_at", _TS),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("volume_usd", T.DoubleType()),
    T.StructField("ingested_at", _TS),
])

FEED_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("fetched_at", _TS),
    T.StructField("body", T.StringType()),
])

FACT_RATES = T.StructType([
    T.StructField("coin_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("price_usd", T.DecimalType(18, 2)),
    T.StructField("loaded_at", _TS),
])

MEASURES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("rows_count", T.IntegerType()),
    T.StructField("created_at", _TS),
])

USER_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("email", T.StringType()),
    T.StructField("extracted_at", _TS),
])

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LOG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("content", T.StringType()),
])

STAFF = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])

SCORES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("score", T.DecimalType(5, 2)),
])

NUM_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("num", T.LongType()),
])

NUMBER_LISTS = T.StructType([
    T.StructField("grp", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("num", T.LongType()),
])

WORD_PAIRS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("s", T.StringType()),
    T.StructField("t", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "coins": COINS,
    "calendar": CALENDAR,
    "rate_ticks": RATE_TICKS,
    "feed_snapshots": FEED_SNAPSHOTS,
    "fact_rates": FACT_RATES,
    "measures": MEASURES,
    "user_records": USER_RECORDS,
    "log_lines": LOG_LINES,
    "log_files": LOG_FILES,
    "staff": STAFF,
    "scores": SCORES,
    "num_log": NUM_LOG,
    "number_lists": NUMBER_LISTS,
    "word_pairs": WORD_PAIRS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
