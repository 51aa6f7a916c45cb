"""String matching over tables: anagram pairs and groups, shared names, symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.text import anagram_signature, is_anagram


def anagram_pairs(word_pairs: DataFrame) -> DataFrame:
    """Per pair: whether s and t hold the same code points with the same counts.

    Exact code points: case, spaces and accent forms count; NULL gives NULL.
    """
    return word_pairs.select("id", is_anagram("s", "t").alias("is_anagram"))


def anagram_groups(word_pairs: DataFrame) -> DataFrame:
    """Distinct strings of both columns grouped by their sorted code points.

    Strings are made distinct first (a combinable aggregation), then grouped
    by signature; only groups of two or more distinct strings are returned.
    """
    words = (word_pairs.select(F.explode(F.array("s", "t")).alias("word"))
             .where(F.col("word").isNotNull()).distinct())
    return (words.groupBy(anagram_signature("word").alias("signature"))
            .agg(F.count(F.lit(1)).alias("n_strings"),
                 F.array_sort(F.collect_list("word")).alias("members"))
            .where(F.col("n_strings") >= 2))


def coin_namesakes(coins: DataFrame) -> DataFrame:
    """Names held by two or more coin ids, with the ids sorted ascending."""
    return (coins.where(F.col("full_name").isNotNull())
            .groupBy("full_name")
            .agg(F.count_distinct("coin_id").alias("n_coins"),
                 F.array_sort(F.collect_set("coin_id")).alias("coin_ids"))
            .where(F.col("n_coins") >= 2))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column as stored (NULL is one value)."""
    return df.select(col).distinct()


def distinct_first_seen(df: DataFrame, col: str, order_col: str, out: str) -> DataFrame:
    """Distinct values with the smallest ``order_col`` carrying each, ordered by it."""
    return (df.groupBy(col).agg(F.min(order_col).alias(out)).orderBy(out))


ANAGRAM_PAIRS_SQL = """
SELECT id,
  CASE WHEN s IS NULL OR t IS NULL THEN NULL
       ELSE list_sort(string_split(s, '')) = list_sort(string_split(t, ''))
            AND length(s) = length(t) END AS is_anagram
FROM word_pairs
"""

ANAGRAM_GROUPS_SQL = """
WITH w AS (SELECT DISTINCT word FROM (SELECT s AS word FROM word_pairs UNION ALL
                                      SELECT t FROM word_pairs) WHERE word IS NOT NULL),
g AS (SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature, word FROM w)
SELECT signature, count(*) AS n_strings, list_sort(list(word)) AS members
FROM g GROUP BY signature HAVING count(*) >= 2
"""

COIN_NAMESAKES_SQL = """
SELECT full_name, count(DISTINCT coin_id) AS n_coins, list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM coins WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(DISTINCT coin_id) >= 2
"""

DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM rate_ticks"

SYMBOLS_FIRST_SEEN_SQL = """
SELECT symbol, min(tick_id) AS first_tick_id FROM rate_ticks GROUP BY symbol ORDER BY first_tick_id
"""
