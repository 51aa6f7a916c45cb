"""Named jobs for ranking, runs, pairs and string matching. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake.operators import ranking as rk
from coinlake.operators import sketches as sk
from coinlake.operators import strings as st
from coinlake.sources.tables import Tables


def second_highest_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest salary strictly below the maximum; one row."""
    staff = Tables(spark, tables_dir).staff.select("salary")
    return rk.second_highest(staff, "salary", "SecondHighestSalary")


def nth_highest_salary(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Salary at dense rank n from the top; one row."""
    staff = Tables(spark, tables_dir).staff.select("salary")
    return rk.nth_highest(staff, "salary", n, "nth_highest_salary")


def salaries_below_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows paid below the maximum salary."""
    return rk.below_max(Tables(spark, tables_dir).staff.select("id", "salary"), "salary")


def score_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score dense-ranked from the highest, ordered by rank then id."""
    scores = Tables(spark, tables_dir).scores.select("id", "score")
    return rk.dense_rank_desc(scores, "score", "rank").select("id", "score", "rank") \
        .orderBy("rank", "id")


def consecutive_nums_lag(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Values held by k adjacent rows in id order (gaps in ids ignored)."""
    log = Tables(spark, tables_dir).num_log
    return rk.consecutive_values_by_order(log, "id", "num", k).withColumnRenamed(
        "num", "ConsecutiveNums")


def consecutive_nums_ids(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Values held by k rows with ids i, i+1, ..., i+k-1."""
    log = Tables(spark, tables_dir).num_log
    return rk.consecutive_values(log, "id", "num", k).withColumnRenamed(
        "num", "ConsecutiveNums")


def pair_sum_first(spark: SparkSession, tables_dir: str, target: int = 9) -> DataFrame:
    """Per list, the first pair of positions whose values add up to the target."""
    return rk.first_pair_with_sum(Tables(spark, tables_dir).number_lists, target)


def anagram_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per string pair, whether the two strings are anagrams."""
    return st.anagram_pairs(Tables(spark, tables_dir).word_pairs)


def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct strings grouped into sets of mutual anagrams."""
    return st.anagram_groups(Tables(spark, tables_dir).word_pairs)


def approx_score_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of all scores."""
    return sk.approx_score_deciles(Tables(spark, tables_dir).scores)
