"""One index for the whole market, chained from the daily returns of all coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.operators.ticks import _CLEAN

BASE_LEVEL = 100.0


def market_index(closes: DataFrame) -> DataFrame:
    """Per calendar day: coins that count, their mean return, and the index level.

    ``closes`` has coin_id, quote_date and close_price, one row per coin and day. A
    coin counts if it also has a close on the day before. Days without any are kept:
    the return is null and the level stays. The level is a running product over
    one row per day, the only step that isn't spread.
    """
    before = Window.partitionBy("coin_id").orderBy("quote_date")
    gain = F.when(F.lag("quote_date").over(before) == F.date_sub("quote_date", 1),
                  F.col("close_price") / F.lag("close_price").over(before) - 1)
    daily = (closes.select("quote_date", gain.alias("gain")).groupBy("quote_date")
             .agg(F.count("gain").alias("n_coins"), F.avg("gain").alias("market_return")))
    span = daily.agg(F.min("quote_date").alias("lo"), F.max("quote_date").alias("hi")).where("lo IS NOT NULL")
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("quote_date"))
    growth = F.product(1 + F.coalesce("market_return", F.lit(0.0))).over(Window.orderBy("full_date"))
    return days.join(daily, "quote_date", "left").select(
        F.col("quote_date").alias("full_date"), F.coalesce("n_coins", F.lit(0)).alias("n_coins"), "market_return").select(
        "full_date", "n_coins", "market_return", (BASE_LEVEL * growth).alias("index_level"))


MARKET_INDEX_DAILY_SQL = f"""
WITH {_CLEAN},
c AS (SELECT coin_id, quote_date, arg_max(price_usd, (quoted_at, ingested_at, tick_id)) AS price FROM clean GROUP BY ALL),
r AS (SELECT a.quote_date, count(*) AS n, avg(a.price / b.price - 1) AS r
      FROM c a JOIN c b ON a.coin_id = b.coin_id AND b.quote_date = a.quote_date - 1 GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY)) AS DATE) AS full_date FROM c)
SELECT full_date, coalesce(n, 0) AS n_coins, r AS market_return,
       100 * product(1 + coalesce(r, 0)) OVER (ORDER BY full_date) AS index_level
FROM d LEFT JOIN r ON full_date = quote_date
"""
