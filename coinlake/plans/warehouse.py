"""The whole price warehouse from landed ticks: coin dimension, calendar and daily fact.

Ticks often quote a coin before the coin list has it, or a day that the calendar
lacks. Such facts get a dimension row of their own instead of being lost; a later
run fills in the name once the coin list knows the coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.dates import date_id_of
from coinlake.operators import ticks as tk
from coinlake.plans.loads import RUN_LOG_DDL, log_run
from coinlake.session import new_work_path
from coinlake.sources import catalog
from coinlake.sources.tables import Tables

# Table name (after the warehouse's prefix) and columns.
TABLES = {
    "dim_coins": "coin_id BIGINT, symbol STRING, full_name STRING, listed_on DATE, in_coins BOOLEAN",
    "dim_calendar": "date_id INT, full_date DATE, is_weekend BOOLEAN",
    "fact_daily": "coin_id BIGINT, date_id INT, price_usd DECIMAL(18,2), n_ticks BIGINT",
    "tick_quarantine": "tick_id BIGINT, coin_id BIGINT, price_usd DOUBLE, reason STRING",
    "run_log": RUN_LOG_DDL,
}


def _coin_dimension(coins: DataFrame, facts: DataFrame) -> DataFrame:
    """The coin list, and a row without name for each quoted coin that it lacks."""
    unknown = facts.select("coin_id").distinct().join(coins.select("coin_id"), "coin_id", "left_anti")
    return coins.select("coin_id", "symbol", "full_name", "listed_on", F.lit(True).alias("in_coins")).unionByName(
        unknown.select("coin_id", F.lit(False).alias("in_coins")), allowMissingColumns=True)


def _calendar_dimension(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """The calendar's days and all quoted ones, each once."""
    days = calendar.select("full_date").unionByName(facts.select("full_date")).where("full_date IS NOT NULL").distinct()
    return days.select(date_id_of("full_date").alias("date_id"), "full_date",
                       F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))


def load_warehouse(spark: SparkSession, rate_ticks: DataFrame, coins: DataFrame, calendar: DataFrame, prefix: str,
                   run_id: str = "manual", location: str | None = None) -> DataFrame:
    """Rebuild the tables ``prefix``_dim_coins, _dim_calendar, _fact_daily and _tick_quarantine.

    They are created if missing, under ``location`` if given. Dimensions are
    written before the fact, which is then checked to have a coin and a day for each
    row; the run is logged last. Running again on the same input changes nothing but
    the log. Returns the fact with both dimensions.
    """
    names = {table: f"{prefix}_{table}" for table in TABLES}
    for table, ddl in TABLES.items():
        catalog.ensure_table(spark, names[table], ddl, f"{location}/{table}" if location else None)
    reason = tk.rejection_reason()
    checked = rate_ticks.withColumn("_known", F.lit(True)).withColumn("reason", reason)
    clean = tk.latest_tick_versions(tk.normalize_ticks(checked.where("reason IS NULL")))
    facts = tk.daily_close(clean).withColumn("full_date", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
    facts = facts.checkpoint(eager=True)
    catalog.reload(spark, names["tick_quarantine"], checked.where("reason IS NOT NULL").dropDuplicates(["tick_id"])
                   .select("tick_id", "coin_id", "price_usd", "reason"))
    catalog.reload(spark, names["dim_coins"], _coin_dimension(coins, facts))
    catalog.reload(spark, names["dim_calendar"], _calendar_dimension(calendar, facts))
    catalog.reload(spark, names["fact_daily"], facts.select("coin_id", "date_id", "price_usd", "n_ticks"))

    fact, coin_dim, days = (spark.table(names[t]) for t in ("fact_daily", "dim_coins", "dim_calendar"))
    orphans = fact.join(coin_dim, "coin_id", "left_anti").unionByName(fact.join(days, "date_id", "left_anti"))
    if not orphans.isEmpty():
        raise RuntimeError(f"{names['fact_daily']} has rows without a coin or day")
    log_run(spark, names["run_log"], run_id)
    return fact.join(coin_dim, "coin_id").join(days, "date_id").select(
        "coin_id", "full_name", "in_coins", "full_date", "is_weekend", "price_usd", "n_ticks")


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a warehouse from the landed ticks under the shared work folder; returns its joined fact."""
    t = Tables(spark, tables_dir)
    location = new_work_path(spark, "warehouse")
    prefix = location.rsplit("/", 1)[-1].replace("-", "_")
    return load_warehouse(spark, t.rate_ticks, t.coins, t.calendar, prefix, location=location)


STAR_SCHEMA_LOAD_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id, lower(trim(exchange)), quoted_at
                               ORDER BY ingested_at DESC, tick_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM rate_ticks) WHERE price_usd IS NOT NULL AND NOT isnan(price_usd) AND price_usd > 0),
f AS (SELECT coin_id, CAST(quoted_at AS DATE) AS full_date, count(*) AS n_ticks,
             CAST(round(arg_max(price_usd, (quoted_at, ingested_at, tick_id)), 2) AS DECIMAL(18,2)) AS price_usd
      FROM v WHERE rn = 1 GROUP BY ALL)
SELECT f.coin_id, c.full_name, c.coin_id IS NOT NULL AS in_coins, full_date, isodow(full_date) > 5 AS is_weekend,
       price_usd, n_ticks
FROM f LEFT JOIN coins c ON f.coin_id = c.coin_id
"""
