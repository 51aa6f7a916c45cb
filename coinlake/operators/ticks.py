"""Intraday price ticks: validation, quarantine, correction handling and daily rollups.

Repeats and superseded corrections are removed by a combinable maximum per
(coin, exchange, quote time), so copies collapse on the map side before any
shuffle. The per-day rollups below group by (coin_id, quote_date): keying by
the day as well as the coin spreads the most-quoted coin over hundreds of
tasks, and their partial aggregation shrinks each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.dates import date_id_of, quote_date
from coinlake.functions.text import normalize_exchange, normalize_symbol
from coinlake.operators.common import checked_broadcast, latest_by

TICK_ORDER = ["quoted_at", "ingested_at", "tick_id"]

CLEAN_TICK_COLUMNS = ["tick_id", "coin_id", "symbol", "exchange", "quoted_at", "quote_date",
                      "price_usd", "volume_usd", "ingested_at"]


def known_coin_ids(coins: DataFrame) -> DataFrame:
    """coin_id lookup with a ``_known`` flag, broadcast once its size is checked."""
    return checked_broadcast(coins.select("coin_id").distinct().withColumn("_known", F.lit(True)))


def rejection_reason(price_col: str = "price_usd"):
    """The first validation rule a tick fails, or NULL for a valid tick.

    Rules in order: unknown coin, NULL price, NaN price, price not above zero.
    NaN is tested before the comparison because Spark orders NaN above
    every number.
    """
    price = F.col(price_col)
    return (F.when(F.col("_known").isNull(), "unknown_coin")
            .when(price.isNull(), "null_price")
            .when(F.isnan(price), "nan_price")
            .when(price <= 0, "non_positive_price"))


def validate_ticks(rate_ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Landed ticks with ``_reason``: NULL when valid, else the first failed rule."""
    return (rate_ticks.join(known_coin_ids(coins), "coin_id", "left")
            .withColumn("_reason", rejection_reason()).drop("_known"))


def tick_quarantine(rate_ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per rejected tick_id with the first failed rule."""
    return (validate_ticks(rate_ticks, coins).where(F.col("_reason").isNotNull())
            .select("tick_id", "coin_id", "price_usd", F.col("_reason").alias("reason"))
            .dropDuplicates(["tick_id"]))


def normalize_ticks(ticks: DataFrame) -> DataFrame:
    """Trimmed, case-normalised symbol and exchange, plus the quote day."""
    return ticks.select(
        "tick_id", "coin_id", normalize_symbol("symbol").alias("symbol"),
        normalize_exchange("exchange").alias("exchange"), "quoted_at",
        quote_date("quoted_at").alias("quote_date"), "price_usd", "volume_usd", "ingested_at")


def latest_tick_versions(ticks: DataFrame) -> DataFrame:
    """Per (coin, exchange, quote time): the latest landing, ties the highest tick_id.

    Repeated tick_ids are identical rows, so they collapse here too, on the
    map side. quote_date (a function of quoted_at) is carried as a key so the
    result stays addressable by day.
    """
    kept = latest_by(ticks, ["coin_id", "quote_date", "exchange", "quoted_at"],
                     ["ingested_at", "tick_id"],
                     ["tick_id", "symbol", "price_usd", "volume_usd", "ingested_at"])
    return kept.select(*CLEAN_TICK_COLUMNS)


def clean_ticks(rate_ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Valid ticks without repeats or superseded corrections, one row per kept tick.

    No partitioning is forced on the result: the per-day rollups downstream
    combine on the map side (a handful of partial rows per coin and day leave
    each task), which moves far less data than shuffling every clean tick.
    """
    valid = normalize_ticks(validate_ticks(rate_ticks, coins).where(F.col("_reason").isNull()))
    return latest_tick_versions(valid)


def _last_tick(*fields: str):
    return F.max(F.struct(*[F.col(c) for c in TICK_ORDER], *[F.col(c) for c in fields]))


def _first_tick(*fields: str):
    return F.min(F.struct(*[F.col(c) for c in TICK_ORDER], *[F.col(c) for c in fields]))


def to_cents(col) -> F.Column:
    """Round half away from zero to two decimals as DECIMAL(18,2).

    Spark rounds the shortest decimal form of a double, so a price stored as
    1.005 becomes 1.01 although its binary value lies just below the half.
    """
    return F.round(col, 2).cast("decimal(18,2)")


def daily_close(clean: DataFrame) -> DataFrame:
    """Per (coin, quote day): the last tick's price in cents and the clean tick count."""
    per_day = clean.groupBy("coin_id", "quote_date").agg(
        _last_tick("price_usd").alias("_last"), F.count(F.lit(1)).alias("n_ticks"))
    return per_day.select("coin_id", date_id_of("quote_date").alias("date_id"),
                          to_cents(F.col("_last.price_usd")).alias("price_usd"), "n_ticks")


def daily_ohlc(clean: DataFrame) -> DataFrame:
    """Per (coin, quote day): open, high, low, close, tick count and summed volume."""
    return clean.groupBy("coin_id", "quote_date").agg(
        _first_tick("price_usd").alias("_open"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        _last_tick("price_usd").alias("_close"),
        F.count(F.lit(1)).alias("n_ticks"),
        F.sum("volume_usd").alias("volume_usd"),
    ).select("coin_id", "quote_date", F.col("_open.price_usd").alias("open_price"),
             "high_price", "low_price", F.col("_close.price_usd").alias("close_price"),
             "n_ticks", "volume_usd")


def tick_price_change(clean: DataFrame) -> DataFrame:
    """Each clean tick with the previous tick's price of the same coin, across exchanges.

    A per-coin window would put the most-quoted coin in one task. Instead the
    window runs per (coin, day); the first tick of a day takes the last price
    of the coin's previous quoted day, found by a window over the small
    per-day table.
    """
    w_day = Window.partitionBy("coin_id", "quote_date").orderBy(*TICK_ORDER)
    in_day = clean.withColumn("_prev", F.lag("price_usd").over(w_day))
    day_last = clean.groupBy("coin_id", "quote_date").agg(
        _last_tick("price_usd").alias("_last"))
    carry = day_last.select(
        "coin_id", "quote_date",
        F.lag("_last.price_usd").over(Window.partitionBy("coin_id").orderBy("quote_date"))
        .alias("_carry"))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (in_day.join(carry, ["coin_id", "quote_date"], "left")
            .select("tick_id", "coin_id", "quoted_at", "price_usd", prev.alias("prev_price"),
                    (F.col("price_usd") - prev).alias("change")))


def tick_coverage(clean: DataFrame) -> DataFrame:
    """Per (coin, exchange): clean tick count, first and last quote time, quoted days.

    A first aggregation per (coin, day, exchange) is combined on the map side;
    only its small result is shuffled to the (coin, exchange) level.
    """
    per_day = clean.groupBy("coin_id", "quote_date", "exchange").agg(
        F.count(F.lit(1)).alias("n"), F.min("quoted_at").alias("lo"),
        F.max("quoted_at").alias("hi"))
    return per_day.groupBy("coin_id", "exchange").agg(
        F.sum("n").alias("n_ticks"), F.min("lo").alias("first_quoted_at"),
        F.max("hi").alias("last_quoted_at"), F.count(F.lit(1)).alias("n_days"))


def exchange_price_spread(clean: DataFrame) -> DataFrame:
    """Per (coin, quote day) quoted on two or more exchanges: the spread of their closes.

    Each exchange's close is its last clean tick of the day; the spread is
    the highest minus the lowest close, also relative to the lowest. The
    second aggregation reuses the first one's (coin_id, quote_date) keys.
    """
    closes = clean.groupBy("coin_id", "quote_date", "exchange").agg(
        _last_tick("price_usd").alias("_last")).select(
        "coin_id", "quote_date", F.col("_last.price_usd").alias("close"))
    return (closes.groupBy("coin_id", "quote_date").agg(
        F.count(F.lit(1)).alias("n_exchanges"), F.min("close").alias("low_close"),
        F.max("close").alias("high_close"))
        .where(F.col("n_exchanges") >= 2)
        .withColumn("spread", F.col("high_close") - F.col("low_close"))
        .withColumn("spread_ratio", F.col("spread") / F.col("low_close")))


def symbol_mismatch(rate_ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Ticks of known coins whose normalised symbol is NULL or differs from the coin's."""
    dim = checked_broadcast(coins.select("coin_id", F.col("symbol").alias("coin_symbol")))
    reported = normalize_symbol("symbol")
    expected = normalize_symbol("coin_symbol")
    # Copies of a tick are identical, so the mismatch test is applied first and
    # only the (few) mismatching rows are shuffled to drop repeated tick_ids.
    return (rate_ticks.select("tick_id", "coin_id", "symbol").join(dim, "coin_id")
            .where(reported.isNull() | ~reported.eqNullSafe(expected))
            .select("tick_id", "coin_id", "symbol", "coin_symbol")
            .dropDuplicates(["tick_id"]))


def orphan_ticks(rate_ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Coin ids quoted in the ticks but unknown to the dimension, with distinct tick counts."""
    unknown = rate_ticks.select("coin_id", "tick_id").join(
        checked_broadcast(coins.select("coin_id")), "coin_id", "left_anti")
    return unknown.groupBy("coin_id").agg(F.count_distinct("tick_id").alias("n_ticks"))


def coin_has_quotes(rate_ticks: DataFrame, coins: DataFrame) -> DataFrame:
    """Each coin of the dimension flagged by whether any tick quotes it."""
    quoted = rate_ticks.select("coin_id").distinct().withColumn("_q", F.lit(True))
    return (coins.select("coin_id").join(quoted, "coin_id", "left")
            .select("coin_id", F.col("_q").isNotNull().alias("has_ticks")))


def reconcile_fact_with_closes(facts: DataFrame, closes: DataFrame) -> DataFrame:
    """Full outer match of current facts and tick closes per (coin, day) with the status."""
    f = facts.select("coin_id", "date_id", F.col("price_usd").alias("fact_price"),
                     F.lit(True).alias("_in_fact"))
    c = closes.select("coin_id", "date_id", F.col("price_usd").alias("close_price"),
                      F.lit(True).alias("_in_ticks"))
    both = f.join(c, ["coin_id", "date_id"], "full")
    status = (F.when(F.col("_in_fact") & F.col("_in_ticks"), "both")
              .when(F.col("_in_fact"), "fact_only").otherwise("ticks_only"))
    return both.select("coin_id", "date_id", "fact_price", "close_price",
                       (F.col("fact_price") - F.col("close_price")).alias("diff"),
                       status.alias("status"))


_CLEAN = """clean AS (
  SELECT * FROM (
    SELECT t.tick_id, t.coin_id, upper(trim(t.symbol)) AS symbol, lower(trim(t.exchange)) AS exchange,
           t.quoted_at, CAST(t.quoted_at AS DATE) AS quote_date, t.price_usd, t.volume_usd, t.ingested_at,
           row_number() OVER (PARTITION BY t.coin_id, lower(trim(t.exchange)), t.quoted_at
                              ORDER BY t.ingested_at DESC, t.tick_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM rate_ticks) t JOIN coins c ON t.coin_id = c.coin_id
    WHERE t.price_usd IS NOT NULL AND NOT isnan(t.price_usd) AND t.price_usd > 0) WHERE rn = 1)"""

RATE_TICK_INGEST_SQL = f"""
WITH {_CLEAN}
SELECT tick_id, coin_id, symbol, exchange, quoted_at, quote_date, price_usd, volume_usd, ingested_at
FROM clean
"""

TICK_QUARANTINE_SQL = """
SELECT t.tick_id, t.coin_id, t.price_usd,
       CASE WHEN c.coin_id IS NULL THEN 'unknown_coin' WHEN t.price_usd IS NULL THEN 'null_price'
            WHEN isnan(t.price_usd) THEN 'nan_price' ELSE 'non_positive_price' END AS reason
FROM (SELECT DISTINCT * FROM rate_ticks) t LEFT JOIN coins c ON t.coin_id = c.coin_id
WHERE c.coin_id IS NULL OR t.price_usd IS NULL OR isnan(t.price_usd) OR t.price_usd <= 0
"""

DAILY_CLOSE_FACT_SQL = f"""
WITH {_CLEAN}
SELECT coin_id, CAST(strftime(quote_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(round(arg_max(price_usd, (quoted_at, ingested_at, tick_id)), 2) AS DECIMAL(18,2)) AS price_usd,
       count(*) AS n_ticks
FROM clean GROUP BY coin_id, quote_date
"""

DAILY_OHLC_SQL = f"""
WITH {_CLEAN}
SELECT coin_id, quote_date,
       arg_min(price_usd, (quoted_at, ingested_at, tick_id)) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       arg_max(price_usd, (quoted_at, ingested_at, tick_id)) AS close_price,
       count(*) AS n_ticks, sum(volume_usd) AS volume_usd
FROM clean GROUP BY coin_id, quote_date
"""

TICK_PRICE_CHANGE_SQL = f"""
WITH {_CLEAN}
SELECT tick_id, coin_id, quoted_at, price_usd,
       lag(price_usd) OVER w AS prev_price, price_usd - lag(price_usd) OVER w AS change
FROM clean WINDOW w AS (PARTITION BY coin_id ORDER BY quoted_at, ingested_at, tick_id)
"""

TICK_COVERAGE_SQL = f"""
WITH {_CLEAN}
SELECT coin_id, exchange, count(*) AS n_ticks, min(quoted_at) AS first_quoted_at,
       max(quoted_at) AS last_quoted_at, count(DISTINCT quote_date) AS n_days
FROM clean GROUP BY coin_id, exchange
"""

SYMBOL_MISMATCH_SQL = """
SELECT t.tick_id, t.coin_id, t.symbol, c.symbol AS coin_symbol
FROM (SELECT DISTINCT tick_id, coin_id, symbol FROM rate_ticks) t JOIN coins c ON t.coin_id = c.coin_id
WHERE upper(trim(t.symbol)) IS NULL
   OR upper(trim(t.symbol)) IS DISTINCT FROM upper(trim(c.symbol))
"""

ORPHAN_TICKS_SQL = """
SELECT coin_id, count(DISTINCT tick_id) AS n_ticks FROM rate_ticks
WHERE coin_id NOT IN (SELECT coin_id FROM coins) GROUP BY coin_id
"""

COIN_HAS_QUOTES_SQL = """
SELECT c.coin_id, EXISTS (SELECT 1 FROM rate_ticks t WHERE t.coin_id = c.coin_id) AS has_ticks
FROM coins c
"""

_CUR = """cur AS (
  SELECT coin_id, date_id, price_usd, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, date_id
                                 ORDER BY loaded_at DESC, price_usd DESC NULLS LAST) AS rn
    FROM fact_rates) WHERE rn = 1)"""

FACT_TICK_RECONCILE_SQL = f"""
WITH {_CLEAN}, {_CUR},
close AS (SELECT coin_id, CAST(strftime(quote_date, '%Y%m%d') AS INTEGER) AS date_id,
             CAST(round(arg_max(price_usd, (quoted_at, ingested_at, tick_id)), 2) AS DECIMAL(18,2)) AS price_usd
          FROM clean GROUP BY coin_id, quote_date)
SELECT coalesce(f.coin_id, c.coin_id) AS coin_id, coalesce(f.date_id, c.date_id) AS date_id,
       f.price_usd AS fact_price, c.price_usd AS close_price, f.price_usd - c.price_usd AS diff,
       CASE WHEN f.coin_id IS NOT NULL AND c.coin_id IS NOT NULL THEN 'both'
            WHEN f.coin_id IS NOT NULL THEN 'fact_only' ELSE 'ticks_only' END AS status
FROM cur f FULL JOIN close c ON f.coin_id = c.coin_id AND f.date_id = c.date_id
"""

EXCHANGE_PRICE_SPREAD_SQL = f"""
WITH {_CLEAN},
e AS (SELECT coin_id, quote_date, exchange,
             arg_max(price_usd, (quoted_at, ingested_at, tick_id)) AS close
      FROM clean GROUP BY 1, 2, 3)
SELECT coin_id, quote_date, count(*) AS n_exchanges, min(close) AS low_close,
       max(close) AS high_close, max(close) - min(close) AS spread,
       (max(close) - min(close)) / min(close) AS spread_ratio
FROM e GROUP BY 1, 2 HAVING count(*) >= 2
"""
