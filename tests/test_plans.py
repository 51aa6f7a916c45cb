"""Physical plans and cross-query identities on the sample tables."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinlake.operators import ranking as rk
from coinlake.plans import logs, prices, ranking, ticks, users
from coinlake.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import spark_rows

SF = data_dir("sf0.01")

BATCH_JOBS = [
    prices.daily_price_change, prices.previous_day_price, prices.coin_coverage,
    prices.avg_price_rollup, prices.monthly_avg_rollup, prices.dense_daily_prices,
    prices.missing_price_days, prices.flat_price_runs, prices.rising_streaks,
    prices.top_movers_daily, prices.daily_price_rank, prices.nth_highest_price_per_coin,
    ticks.daily_close_fact, ticks.daily_ohlc, ticks.tick_price_change, ticks.tick_coverage,
    ticks.symbol_mismatch, ticks.fact_tick_reconcile, ticks.approx_median_price,
    ranking.score_dense_rank, ranking.consecutive_nums_lag, ranking.consecutive_nums_ids,
    ranking.pair_sum_first, ranking.anagram_groups, logs.error_lines_first_seen,
    users.latest_users,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_batch_plans(spark, job):
    plan = plan_of(job(spark, SF))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("job", [ranking.score_dense_rank, ranking.consecutive_nums_lag,
                                 ranking.consecutive_nums_ids],
                         ids=lambda j: j.__name__)
def test_orderings_avoid_a_single_partition(spark, job):
    assert "SinglePartition" not in plan_of(job(spark, SF))


def test_filters_reach_the_scan(spark):
    plan = plan_of(prices.coin_history(spark, SF, 7))
    assert "PushedFilters: [IsNotNull(coin_id), EqualTo(coin_id,7)]" in plan
    errs = plan_of(logs.error_lines(spark, SF))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in errs


def test_fact_scan_reads_only_needed_columns(spark):
    plan = plan_of(prices.coin_coverage(spark, SF))
    assert "ReadSchema: struct<coin_id:bigint,date_id:int,price_usd:decimal(18,2)," \
           "loaded_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<coin_id:bigint,full_name:string>" in plan


def test_second_highest_equals_rank_two(spark):
    a = ranking.second_highest_salary(spark, SF).first()[0]
    b = ranking.nth_highest_salary(spark, SF, 2).first()[0]
    assert a == b and a is not None


def test_run_detectors_agree_on_gap_free_ids(spark):
    log = read_table(spark, SF, "num_log")
    # renumbered 1..n so that adjacent rows are also adjacent ids (a small table)
    gap_free = log.select(F.row_number().over(Window.orderBy("id")).alias("id"), "num")
    by_ids = {r[0] for r in rk.consecutive_values(gap_free, "id", "num").collect()}
    by_rows = {r[0] for r in rk.consecutive_values_by_order(gap_free, "id", "num").collect()}
    assert by_ids == by_rows and by_ids


def test_distinct_and_first_seen_hold_the_same_symbols(spark):
    a = {r[0] for r in ticks.distinct_symbols(spark, SF).collect()}
    b = {r[0] for r in ticks.symbols_first_seen(spark, SF).collect()}
    assert a == b


def test_price_change_equals_previous_day_on_consecutive_days(spark):
    change = prices.daily_price_change(spark, SF).select(
        "coin_id", "full_date", "prev_price").alias("a")
    prev_day = prices.previous_day_price(spark, SF).select(
        "coin_id", "full_date", F.col("prev_price").alias("exact")).alias("b")
    both = change.join(prev_day, ["coin_id", "full_date"])
    lagged = both.where(F.col("exact").isNotNull())
    assert lagged.count() > 0
    assert lagged.where(~F.col("prev_price").eqNullSafe(F.col("exact"))).count() == 0


@pytest.mark.parametrize("job", [ranking.score_dense_rank, prices.daily_price_rank,
                                 ranking.consecutive_nums_lag, ticks.tick_price_change],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(spark_rows(job(spark, SF)), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(spark_rows(job(spark, SF)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_top_movers_limit_before_the_shuffle(spark):
    plan = plan_of(prices.top_movers_daily(spark, SF))
    lines = [ln for ln in plan.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    kinds = ["partial" if "Partial" in ln else "final" if "Final" in ln else "exchange"
             for ln in lines]
    assert kinds.index("final") < kinds.index("exchange") < kinds.index("partial")
