"""Jobs that write warehouse tables: clustered fact, clean tick ingest, daily-close upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.operators import facts as fa
from coinlake.operators import snapshots as sn
from coinlake.operators import ticks as tk
from coinlake.operators.reporting import ntz_literal
from coinlake.session import new_work_path
from coinlake.sources.partitioned import finish_merge, merge_partitions, table_exists_at, upsert_by_partition
from coinlake.sources.tables import FACT_RATES, FEED_SNAPSHOTS, RATE_TICKS, Tables

CLEAN_TICKS_SCHEMA = T.StructType(
    [f for f in RATE_TICKS.fields if f.name != "ingested_at"]
    + [T.StructField("quote_date", T.DateType()), RATE_TICKS["ingested_at"]])

QUARANTINE_SCHEMA = "tick_id bigint, coin_id bigint, price_usd double, reason string"

FACT_TABLE_SCHEMA = T.StructType([
    FACT_RATES["coin_id"], FACT_RATES["date_id"], FACT_RATES["price_usd"],
    T.StructField("source", T.StringType()), FACT_RATES["loaded_at"],
    T.StructField("month", T.IntegerType())])


def _n_files(spark: SparkSession, n_files: int | None) -> int:
    return n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_clustered(df: DataFrame, path: str, keys: list[str], n_files: int | None = None
                    ) -> None:
    """Overwrite ``path`` with ``df`` range-partitioned and sorted by ``keys``.

    Each file then covers a narrow key range and, inside it, rows are in key
    order, so Parquet min/max statistics let a filter on the leading key skip
    unrelated files and row groups.
    """
    n = _n_files(df.sparkSession, n_files)
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))


def clustered_fact_write(spark: SparkSession, tables_dir: str, target: str | None = None,
                         n_files: int | None = None) -> DataFrame:
    """Rewrite the daily fact clustered by coin_id then date_id; returns the table read back."""
    target = target or new_work_path(spark, "fact_rates_clustered")
    write_clustered(Tables(spark, tables_dir).fact_rates, target, ["coin_id", "date_id"], n_files)
    return spark.read.schema(FACT_RATES).parquet(target)


def by_day_slices(df: DataFrame, day_col: str, spread_col: str, n_days: int,
                  n_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by day, each day cut into slices by ``spread_col``.

    A writer partitioning by day then opens about one file per task, and the
    ``n_days`` days that a load touches share all partitions: a load of one day
    is spread over every task. ``spread_col`` should be unique, so that no
    frequent value fills a slice.
    """
    n = _n_files(df.sparkSession, n_partitions)
    slices = -(-n // max(1, n_days))
    return df.repartition(n, F.col(day_col), F.pmod(F.xxhash64(spread_col), F.lit(slices)))


def ingest_ticks(spark: SparkSession, rate_ticks: DataFrame, coins: DataFrame, target: str,
                 quarantine: str) -> DataFrame:
    """Validate, quarantine, de-duplicate and merge clean ticks into a table by quote day.

    Ticks join those that their days already hold; of the versions of one quote
    the latest stays. Running a landing again changes nothing. The quarantine
    holds one row per tick_id that this landing rejected, with its first failed
    rule.
    """
    def merge(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        n_days = new.select("quote_date").distinct().count()
        both = new if existing is None else tk.latest_tick_versions(existing.unionByName(new))
        return by_day_slices(both, "quote_date", "tick_id", n_days)

    merge_partitions(spark, tk.clean_ticks(rate_ticks, coins), target, CLEAN_TICKS_SCHEMA, "quote_date", merge)
    tk.tick_quarantine(rate_ticks, coins).write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(CLEAN_TICKS_SCHEMA).parquet(target).select(*tk.CLEAN_TICK_COLUMNS)


def rate_tick_ingest(spark: SparkSession, tables_dir: str, target: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Load the landed ticks into a clean tick table; returns the clean ticks read back."""
    t = Tables(spark, tables_dir)
    target = target or new_work_path(spark, "clean_ticks")
    quarantine = quarantine or new_work_path(spark, "tick_quarantine")
    return ingest_ticks(spark, t.rate_ticks, t.coins, target, quarantine)


def upsert_daily_closes(spark: SparkSession, fact_table: str, closes: DataFrame,
                        merge_time: dt.datetime | None = None,
                        initial: DataFrame | None = None) -> DataFrame:
    """Merge closes into the fact table at ``fact_table`` by (coin_id, date_id).

    Closes win (source 'ticks', loaded_at = merge time); other keys keep their
    row. The table is partitioned by month and only the months the closes
    touch are rewritten. ``initial`` (raw fact rows) seeds a table that does
    not exist yet with its current versions.
    """
    merge_time = merge_time or dt.datetime.now()
    updates = closes.select("coin_id", "date_id", "price_usd", F.lit("ticks").alias("source"),
                            ntz_literal(merge_time).alias("loaded_at"), _month())
    finish_merge(spark, fact_table, FACT_TABLE_SCHEMA, "month")
    if table_exists_at(spark, fact_table, FACT_TABLE_SCHEMA):
        upsert_by_partition(spark, updates, fact_table, FACT_TABLE_SCHEMA,
                            ["coin_id", "date_id"], "month")
    elif initial is None:
        raise ValueError(f"no fact table at {fact_table!r} and no seed given")
    else:
        # first run: seed and closes are merged and written in one pass
        seed = fa.current_facts(initial.select(*fa.FACT_COLUMNS)).select(
            *fa.FACT_COLUMNS[:3], F.lit("fact").alias("source"), "loaded_at", _month())
        kept = seed.join(updates.select("coin_id", "date_id"), ["coin_id", "date_id"],
                         "left_anti")
        (kept.unionByName(updates).write.mode("overwrite").partitionBy("month")
         .parquet(fact_table))
    return spark.read.schema(FACT_TABLE_SCHEMA).parquet(fact_table).drop("month")


def _month():
    return F.floor(F.col("date_id") / 100).cast("int").alias("month")


def fact_daily_upsert(spark: SparkSession, tables_dir: str, target: str | None = None,
                      merge_time: dt.datetime | None = None) -> DataFrame:
    """Merge the tick-derived closes into a copy of the daily fact; returns the merged table."""
    t = Tables(spark, tables_dir)
    target = target or new_work_path(spark, "fact_daily")
    closes = tk.daily_close(tk.clean_ticks(t.rate_ticks, t.coins))
    return upsert_daily_closes(spark, target, closes, merge_time, initial=t.fact_rates)


CLUSTERED_FACT_WRITE_SQL = "SELECT coin_id, date_id, price_usd, loaded_at FROM fact_rates"


QUOTE_TABLE_SCHEMA = T.StructType([
    RATE_TICKS["exchange"], RATE_TICKS["coin_id"], RATE_TICKS["quoted_at"], RATE_TICKS["symbol"], RATE_TICKS["price_usd"],
    RATE_TICKS["volume_usd"], FEED_SNAPSHOTS["snapshot_id"], FEED_SNAPSHOTS["fetched_at"],
    T.StructField("nth", T.IntegerType()), T.StructField("quote_date", T.DateType())])


def merge_snapshots(spark: SparkSession, snapshots: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Merge the quotes of raw feed responses into a table by quote day; returns the table.

    Responses may come in any order and more than once; of one quote the version
    fetched last stays. What can't be read is appended to ``quarantine``.
    """
    def merge(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if existing is None else sn.latest_quotes(existing.unionByName(new)).withColumn("quote_date", F.to_date("quoted_at"))
        return rows.repartition(_n_files(spark, None), "quote_date")

    quotes, unreadable = sn.snapshot_quotes(snapshots)
    unreadable.write.mode("append").parquet(quarantine)
    merge_partitions(spark, sn.latest_quotes(quotes).withColumn("quote_date", F.to_date("quoted_at")), target, QUOTE_TABLE_SCHEMA,
                     "quote_date", merge)
    return spark.read.schema(QUOTE_TABLE_SCHEMA).parquet(target).drop("nth", "quote_date")


def feed_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw feed responses into a quotes table; returns the quotes."""
    return merge_snapshots(spark, Tables(spark, tables_dir).feed_snapshots, new_work_path(spark, "feed_quotes"),
                           new_work_path(spark, "feed_quarantine"))


# Cuts of each column in the two-way layout: bits that are interleaved per column.
LAYOUT_BITS = 8


def _cut_number(column: str, cuts: list) -> F.Column:
    """How many of the sorted ``cuts`` are below the value; nulls come first."""
    return F.coalesce(F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col(column))), F.lit(0))


def write_two_way(df: DataFrame, path: str, columns: tuple[str, str], n_files: int | None = None, bits: int = LAYOUT_BITS) -> None:
    """Overwrite ``path`` with ``df`` in an order that keeps equal values of either column close.

    Both columns are cut into 2**``bits`` parts of about equal size, and the bits of the
    two part numbers are interleaved into one sort key. A file then holds a narrow range
    of both, about the square root of the number of files on either side, so a filter on one column alone skips most
    files by their statistics.
    """
    n = _n_files(df.sparkSession, n_files)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.stat.approxQuantile(list(columns), shares, 0.25 / (1 << bits))
    numbers = [_cut_number(c, sorted(set(map(int, found)))) if found else F.lit(0) for c, found in zip(columns, cuts)]
    key = F.lit(0)
    for bit in range(bits):
        for place, number in enumerate(numbers):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), 2 * bit + 1 - place))
    (df.withColumn("_key", key).repartitionByRange(n, "_key", *columns).sortWithinPartitions("_key", *columns)
     .drop("_key").write.mode("overwrite").parquet(path))


def fact_two_way_layout(spark: SparkSession, tables_dir: str, target: str | None = None, n_files: int = 64) -> DataFrame:
    """Rewrite the daily fact for lookups by coin alone and by day alone; returns the table read back."""
    target = target or new_work_path(spark, "fact_rates_two_way")
    write_two_way(Tables(spark, tables_dir).fact_rates, target, ("coin_id", "date_id"), n_files)
    return spark.read.schema(FACT_RATES).parquet(target)
