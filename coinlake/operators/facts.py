"""The daily price fact: current versions, dimension lookups and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators.common import checked_broadcast, latest_by

FACT_COLUMNS = ["coin_id", "date_id", "price_usd", "loaded_at"]


def current_facts(fact_rates: DataFrame) -> DataFrame:
    """One row per (coin_id, date_id): the latest load, ties the highest price, NULL lowest.

    Repeats and superseded corrections drop. The pick is a combinable
    maximum, so copies collapse on the map side before the shuffle: even a
    key repeated across a third of the table reaches its reducer as a few
    rows. Downstream per-coin windows then shuffle only the de-duplicated
    facts, at most one per coin and day.
    """
    return latest_by(fact_rates.select(*FACT_COLUMNS), ["coin_id", "date_id"],
                     ["loaded_at", "price_usd"], ["price_usd", "loaded_at"])


def coin_names(coins: DataFrame) -> DataFrame:
    """coin_id -> full_name lookup, broadcast once its size is checked."""
    return checked_broadcast(coins.select("coin_id", "full_name"))


def calendar_days(calendar: DataFrame) -> DataFrame:
    """date_id -> full_date lookup (one row per day), broadcast once its size is checked."""
    return checked_broadcast(calendar.select("date_id", "full_date"))


def facts_with_dates(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts whose date_id is a calendar day, with that day's full_date."""
    return facts.join(calendar_days(calendar), "date_id")


def fact_current_version(fact_rates: DataFrame) -> DataFrame:
    """The daily fact collapsed to its current row per (coin_id, date_id)."""
    return current_facts(fact_rates).select(*FACT_COLUMNS)


def orphan_facts(fact_rates: DataFrame, coins: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows (repeats kept) whose coin or day is unknown, with the reason."""
    known_coins = checked_broadcast(coins.select("coin_id").distinct()
                                    .withColumn("_coin_known", F.lit(True)))
    known_days = checked_broadcast(calendar.select("date_id").distinct()
                                   .withColumn("_day_known", F.lit(True)))
    flagged = (fact_rates.select(*FACT_COLUMNS)
               .join(known_coins, "coin_id", "left")
               .join(known_days, "date_id", "left"))
    coin_ok = F.col("_coin_known").isNotNull()
    day_ok = F.col("_day_known").isNotNull()
    reason = (F.when(~coin_ok & ~day_ok, "unknown_coin_and_date")
              .when(~coin_ok, "unknown_coin")
              .when(~day_ok, "unknown_date"))
    return (flagged.where(~coin_ok | ~day_ok)
            .select(*FACT_COLUMNS, reason.alias("reason")))


def coin_history(fact_rates: DataFrame, coin_id: int = 1) -> DataFrame:
    """Every fact row of one coin (all versions) in date, then load order.

    The equality filter is pushed into the Parquet scan, so row groups whose
    coin_id statistics exclude the key are skipped; on a table written by
    :func:`coinlake.plans.layout.clustered_fact_write` that is most of them.
    """
    return (fact_rates.select(*FACT_COLUMNS)
            .where(F.col("coin_id") == F.lit(coin_id))
            .orderBy("date_id", "loaded_at"))


CURRENT_FACTS_SQL = """
SELECT coin_id, date_id, price_usd, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, date_id
                               ORDER BY loaded_at DESC, price_usd DESC NULLS LAST) AS rn
  FROM fact_rates) WHERE rn = 1
"""

FACT_CURRENT_VERSION_SQL = CURRENT_FACTS_SQL

ORPHAN_FACTS_SQL = """
SELECT f.coin_id, f.date_id, f.price_usd, f.loaded_at,
       CASE WHEN c.coin_id IS NULL AND k.date_id IS NULL THEN 'unknown_coin_and_date'
            WHEN c.coin_id IS NULL THEN 'unknown_coin' ELSE 'unknown_date' END AS reason
FROM fact_rates f
LEFT JOIN coins c ON f.coin_id = c.coin_id
LEFT JOIN calendar k ON f.date_id = k.date_id
WHERE c.coin_id IS NULL OR k.date_id IS NULL
"""

COIN_HISTORY_SQL = """
SELECT coin_id, date_id, price_usd, loaded_at FROM fact_rates WHERE coin_id = 1
ORDER BY date_id, loaded_at
"""
