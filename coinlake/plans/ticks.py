"""Named jobs over the landed price ticks. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake.operators import facts as fa
from coinlake.operators import market, outages
from coinlake.operators import sketches as sk
from coinlake.operators import strings as st
from coinlake.operators import ticks as tk
from coinlake.sources.tables import Tables


def _clean(t: Tables) -> DataFrame:
    return tk.clean_ticks(t.rate_ticks, t.coins)


def clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated ticks without repeats or superseded corrections."""
    return _clean(Tables(spark, tables_dir))


def tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected ticks with the first failed validation rule."""
    t = Tables(spark, tables_dir)
    return tk.tick_quarantine(t.rate_ticks, t.coins)


def daily_close_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact derived from ticks: last price per coin and quote day, in cents."""
    return tk.daily_close(_clean(Tables(spark, tables_dir)))


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close, count and volume per coin and quote day."""
    return tk.daily_ohlc(_clean(Tables(spark, tables_dir)))


def tick_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean tick with the previous tick's price of the same coin."""
    return tk.tick_price_change(_clean(Tables(spark, tables_dir)))


def tick_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tick counts and quote-time span per coin and exchange."""
    return tk.tick_coverage(_clean(Tables(spark, tables_dir)))


def symbol_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks whose reported symbol differs from their coin's symbol."""
    t = Tables(spark, tables_dir)
    return tk.symbol_mismatch(t.rate_ticks, t.coins)


def orphan_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted coin ids unknown to the coin dimension."""
    t = Tables(spark, tables_dir)
    return tk.orphan_ticks(t.rate_ticks, t.coins)


def coin_has_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin flagged by whether any tick quotes it."""
    t = Tables(spark, tables_dir)
    return tk.coin_has_quotes(t.rate_ticks, t.coins)


def fact_tick_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded daily fact compared with the tick-derived close."""
    t = Tables(spark, tables_dir)
    return tk.reconcile_fact_with_closes(fa.current_facts(t.fact_rates),
                                         tk.daily_close(_clean(t)))


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reported symbols as stored."""
    return st.distinct_values(Tables(spark, tables_dir).rate_ticks, "symbol")


def symbols_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reported symbols in order of first landing."""
    return st.distinct_first_seen(Tables(spark, tables_dir).rate_ticks, "symbol", "tick_id",
                                  "first_tick_id")


def approx_daily_distinct_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct coins quoted per day."""
    return sk.approx_daily_distinct_coins(Tables(spark, tables_dir).rate_ticks)


def approx_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median clean price per coin."""
    return sk.approx_median_price(_clean(Tables(spark, tables_dir)))


def approx_heavy_coins(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Coins carrying at least the given share of distinct ticks."""
    return sk.heavy_coins(Tables(spark, tables_dir).rate_ticks, share)


def exchange_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and day, the spread between exchanges' closing prices."""
    return tk.exchange_price_spread(_clean(Tables(spark, tables_dir)))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, the stretches without quotes that need a backfill."""
    return outages.feed_outages(Tables(spark, tables_dir).rate_ticks)


def market_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the whole market per day, chained from 100."""
    return market.market_index(tk.daily_ohlc(_clean(Tables(spark, tables_dir))))
