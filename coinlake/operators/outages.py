"""Stretches in which the ten-minute price feed brought no quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.text import normalize_exchange

SLOTS_PER_DAY = 144


def _slot(time: Column) -> Column:
    """Number of a wall-clock time's ten-minute slot, counted from 1970."""
    day = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return day * SLOTS_PER_DAY + F.hour(time) * 6 + F.floor(F.minute(time) / 10)


def _slot_start(slot: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval("
                  f"CAST(floor({slot} / {SLOTS_PER_DAY}) AS INT), 0, CAST(pmod({slot}, {SLOTS_PER_DAY}) * 10 AS INT))")


def feed_outages(rate_ticks: DataFrame) -> DataFrame:
    """Per exchange, each unbroken stretch of slots without a tick that lies between two slots with one.

    Ticks are first reduced to the slots they serve, on the map side: of an exchange's
    ticks, however many, 144 slots a day are sorted. Missing slots are counted from
    the distance between served ones and never made.
    """
    served = rate_ticks.select(normalize_exchange("exchange").alias("exchange"), _slot(F.col("quoted_at")).alias("slot")).distinct()
    before = F.lag("slot").over(Window.partitionBy("exchange").orderBy("slot")) + 1
    return served.withColumn("first", before).where("slot > first").select(
        "exchange", _slot_start("first").alias("gap_start"), _slot_start("slot").alias("gap_end"),
        (F.col("slot") - F.col("first")).alias("n_slots"))


FEED_OUTAGES_SQL = """
WITH s AS (SELECT DISTINCT lower(trim(exchange)) AS exchange, time_bucket(INTERVAL 10 MINUTE, quoted_at) AS slot FROM rate_ticks),
g AS (SELECT exchange, slot, lag(slot) OVER (PARTITION BY exchange ORDER BY slot) + INTERVAL 10 MINUTE AS first FROM s)
SELECT exchange, first AS gap_start, slot AS gap_end, CAST(epoch(slot - first) / 600 AS BIGINT) AS n_slots
FROM g WHERE slot > first
"""
