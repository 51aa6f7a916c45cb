"""Approximate statistics from mergeable sketches (HyperLogLog++, quantile summaries).

Each sketch is built per partition and merged, so the cost is one pass with
a map-side combine and no sort, whatever the data size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.dates import quote_date
from coinlake.functions.text import strip_whitespace

# Relative standard deviation asked of HyperLogLog++ (about 1%, so a 5% error
# bound holds with a wide margin).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1 / accuracy (0.1%,
# a tenth of the 1% the reports allow). The summary, and so the per-group
# aggregation buffer, grows with the accuracy.
QUANTILE_ACCURACY = 1_000


def approx_daily_distinct_coins(rate_ticks: DataFrame) -> DataFrame:
    """Per quote day: estimated number of distinct coins quoted (unknown coins included)."""
    return rate_ticks.groupBy(quote_date("quoted_at").alias("quote_date")).agg(
        F.approx_count_distinct("coin_id", DISTINCT_RSD).cast("double").alias("est_distinct_coins"))


def approx_median_price(clean: DataFrame) -> DataFrame:
    """Per coin: an approximate median of its clean tick prices and the exact tick count."""
    return clean.groupBy("coin_id").agg(
        F.percentile_approx("price_usd", 0.5, QUANTILE_ACCURACY).alias("median_price"),
        F.count(F.lit(1)).alias("n_ticks"))


def approx_score_deciles(scores: DataFrame, col: str = "score") -> DataFrame:
    """Approximate deciles 0.1..0.9 of the non-NULL values: nine rows (value NULL if none)."""
    probs = [round(i / 10, 1) for i in range(1, 10)]
    q = scores.agg(F.percentile_approx(col, probs, QUANTILE_ACCURACY).alias("_q"))
    ps = F.array(*[F.lit(p) for p in probs])
    return (q.select(F.posexplode(ps).alias("_i", "p"), "_q")
            .select("p", F.get(F.col("_q"), F.col("_i")).alias("value")))


def approx_distinct_users(user_records: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL ids and distinct normalised e-mail addresses."""
    email = F.lower(strip_whitespace("email"))
    return user_records.agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("est_ids"),
        F.approx_count_distinct(email, DISTINCT_RSD).cast("double").alias("est_emails"))


def heavy_coins(rate_ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Coins carrying at least ``share`` of the distinct ticks, with their share.

    Shares are counted exactly: repeated tick_ids collapse in a narrow
    (coin_id, tick_id) aggregation, then a per-coin count is combined on the
    map side; the per-coin totals are small.
    """
    per_coin = (rate_ticks.select("coin_id", "tick_id").distinct()
                .groupBy("coin_id").agg(F.count(F.lit(1)).alias("_n")))
    total = per_coin.agg(F.sum("_n")).scalar()
    return (per_coin.select("coin_id", (F.col("_n") / total).cast("double").alias("est_share"))
            .where(F.col("est_share") >= F.lit(share)))
