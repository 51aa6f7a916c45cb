"""Named jobs over the daily price fact. Each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.operators import facts as fa
from coinlake.operators import prices as pr
from coinlake.operators import strings as st
from coinlake.sources.tables import Tables


def daily_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and day: price, previous observed price and change, by name then date."""
    t = Tables(spark, tables_dir)
    return (pr.price_changes(t.fact_rates, t.coins, t.calendar)
            .orderBy(F.asc_nulls_last("coin_name"), "full_date", "coin_id"))


def previous_day_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and day: price and the price exactly one calendar day earlier."""
    t = Tables(spark, tables_dir)
    return (pr.previous_day_prices(t.fact_rates, t.coins, t.calendar)
            .orderBy(F.asc_nulls_last("full_name"), "full_date", "coin_id"))


def coin_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin name: priced facts and first/last fact date, coins without facts kept."""
    t = Tables(spark, tables_dir)
    return pr.coin_coverage(t.fact_rates, t.coins, t.calendar).orderBy(
        F.asc_nulls_last("coin_name"))


def avg_price_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price per coin name plus the grand total."""
    t = Tables(spark, tables_dir)
    return pr.avg_price_rollup(t.fact_rates, t.coins)


def monthly_avg_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price per (name, month), per name and overall."""
    t = Tables(spark, tables_dir)
    return pr.monthly_avg_rollup(t.fact_rates, t.coins, t.calendar)


def coin_history(spark: SparkSession, tables_dir: str, coin_id: int = 1) -> DataFrame:
    """All fact rows of one coin in date order."""
    return fa.coin_history(Tables(spark, tables_dir).fact_rates, coin_id)


def dense_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily series per coin with carried-forward prices."""
    t = Tables(spark, tables_dir)
    return pr.dense_daily_prices(t.fact_rates, t.calendar)


def missing_price_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days without a fact inside each coin's span."""
    t = Tables(spark, tables_dir)
    return pr.missing_price_days(t.fact_rates, t.calendar)


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing from the calendar dimension."""
    return pr.calendar_gaps(Tables(spark, tables_dir).calendar)


def flat_price_runs(spark: SparkSession, tables_dir: str, min_length: int = 3) -> DataFrame:
    """Runs of three or more observed days with an unchanged price."""
    t = Tables(spark, tables_dir)
    return pr.flat_price_runs(t.fact_rates, t.calendar, min_length)


def rising_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive rising days per coin."""
    t = Tables(spark, tables_dir)
    return pr.rising_streaks(t.fact_rates, t.calendar)


def top_movers_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the coins with the largest absolute price change."""
    t = Tables(spark, tables_dir)
    return pr.top_movers_daily(t.fact_rates, t.coins, t.calendar, k)


def daily_price_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, coins ranked by price."""
    t = Tables(spark, tables_dir)
    return pr.daily_price_rank(t.fact_rates, t.coins, t.calendar)


def nth_highest_price_per_coin(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Per coin, the price at dense rank n from the top."""
    t = Tables(spark, tables_dir)
    return pr.nth_highest_price_per_coin(t.fact_rates, t.coins, n)


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows pointing to an unknown coin or day."""
    t = Tables(spark, tables_dir)
    return fa.orphan_facts(t.fact_rates, t.coins, t.calendar)


def fact_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact with one current row per (coin, day)."""
    return fa.fact_current_version(Tables(spark, tables_dir).fact_rates)


def coin_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin names shared by several coin ids."""
    return st.coin_namesakes(Tables(spark, tables_dir).coins)


def coin_monthly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and month, mean and standard deviation of daily price changes."""
    t = Tables(spark, tables_dir)
    return pr.coin_monthly_volatility(t.fact_rates, t.coins, t.calendar)


def weekend_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, mean daily change on weekends against weekdays."""
    t = Tables(spark, tables_dir)
    return pr.weekend_price_effect(t.fact_rates, t.coins, t.calendar)
