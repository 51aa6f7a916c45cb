"""The tick stream under any order of arrival, restarts and batches that run twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coinlake.operators import ticks as tk
from coinlake.sources.tables import read_table
from coinlake.streaming import ticks as st
from coinlake.streaming.jobs import wait
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def _check(spark, tables, folder):
    assert_same_rows(st.read_clean_ticks(spark, tables), st.STREAM_TICK_INGEST_SQL, folder)
    assert_same_rows(st.read_quarantine(spark, tables), tk.TICK_QUARANTINE_SQL, folder)
    assert_same_rows(st.read_daily_closes(spark, tables), tk.DAILY_CLOSE_FACT_SQL, folder)
    assert_same_rows(st.read_hourly_counts(spark, tables), st.STREAM_TICK_COUNTS_HOURLY_SQL, folder)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_newest_ticks_first_across_restarts(spark, tmp_path, name):
    folder = data_dir(name)
    coins, ticks = read_table(spark, folder, "coins"), read_table(spark, folder, "rate_ticks")
    landing, tables = f"{tmp_path}/landing", f"{tmp_path}/tables"
    newest = F.col("quoted_at") >= F.lit("2026-07-01").cast("timestamp_ntz")
    for part in (newest, ~newest & (F.col("tick_id") % 2 == 0), F.col("tick_id") % 3 > 0, F.lit(True)):  # with many repeats
        ticks.where(part).coalesce(2).write.mode("append").parquet(landing)
        wait(st.tick_stream(spark, landing, coins, tables, f"{tmp_path}/checkpoint"))
    _check(spark, tables, folder)


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    coins, ticks = read_table(spark, folder, "coins"), read_table(spark, folder, "rate_ticks")
    landing, tables = f"{tmp_path}/landing", f"{tmp_path}/tables"
    run = lambda: wait(st.tick_stream(spark, landing, coins, tables, f"{tmp_path}/checkpoint"))
    ticks.where("tick_id % 2 = 0").write.mode("append").parquet(landing)
    run()
    ticks.write.mode("append").parquet(landing)
    add = st._add_counts

    def fail_late(*args):
        add(*args)
        raise RuntimeError("cut off")

    monkeypatch.setattr(st, "_add_counts", fail_late)
    with pytest.raises(Exception, match="cut off"):
        run()
    monkeypatch.setattr(st, "_add_counts", add)
    run()
    _check(spark, tables, folder)


def test_results_do_not_depend_on_the_session_zone(spark, tmp_path):
    folder = data_dir("sf0.001")
    coins, ticks = read_table(spark, folder, "coins"), read_table(spark, folder, "rate_ticks")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ticks.write.parquet(f"{tmp_path}/landing")
        wait(st.tick_stream(spark, f"{tmp_path}/landing", coins, f"{tmp_path}/tables", f"{tmp_path}/checkpoint"))
        _check(spark, f"{tmp_path}/tables", folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
