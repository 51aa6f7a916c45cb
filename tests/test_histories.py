"""Results that depend on order or gaps in time, worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from coinlake.operators import incidents, market, outages
from coinlake.operators import users as us
from coinlake.plans import loads, users, warehouse
from coinlake.sources.tables import MEASURES, RATE_TICKS, USER_RECORDS, read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_late_row_splits_a_period_in_any_order(spark, tmp_path):
    a, b = ("Ann", 30, "a@example.com"), ("Ann", 31, None)
    rows = [(1, *a, at("2026-01-05")), (1, *a, at("2026-03-07")), (1, *b, at("2026-02-06")), (None, *a, at("2026-01-01"))]
    want = [(1, *a, at("2026-01-05"), at("2026-02-06"), False), (1, *b, at("2026-02-06"), at("2026-03-07"), False),
            (1, *a, at("2026-03-07"), None, True)]
    for nth, order in enumerate([*itertools.permutations(rows[:3])][::2]):
        path, bad = f"{tmp_path}/history{nth}", f"{tmp_path}/bad{nth}"
        for row in [*order, order[0]]:
            users.merge_history(spark, spark.createDataFrame([row, rows[3]], USER_RECORDS), path, bad)
        assert sorted(map(tuple, users.read_history(spark, path).collect()), key=lambda r: r[4]) == want
        assert spark.read.schema(USER_RECORDS).parquet(bad).count() == 4


def test_history_in_batches_equals_one_load(spark, tmp_path):
    folder = data_dir("odd")
    records = read_table(spark, folder, "user_records")
    for part in range(3):
        users.merge_history(spark, records.where(F.pmod(F.hash("extracted_at"), F.lit(3)) >= part), f"{tmp_path}/h", f"{tmp_path}/q",
                            ids_per_range=100)
    assert_same_rows(users.read_history(spark, f"{tmp_path}/h"), us.USER_HISTORY_SQL, folder)


def test_incidents_over_chunks_and_backward_clocks(spark, monkeypatch):
    content = "\r\n".join([  # a log made up for the test
        "error before any entry", "2026-01-01 10:00:00 INFO start", "  2026-01-01 10:05:00 WARN retry", "trace", "caused by terror",
        "2026-02-30 10:06:00 error on a day that isn't one", "2026-01-01 10:15:00 ERROR x", "2026-01-01 10:25:01 ErRoR y",
        "2026-01-01 10:14:00 error z", "2026-01-01 10:14:00 error z", "2026-01-02 00:01:00 fine"])
    files = spark.createDataFrame([(1, content), (2, ""), (3, "2026-01-01 00:00:00 ok"), (4, "2026-01-01 00:00:00 errors")],
                                  "file_id long, content string")
    want = [(1, at("2026-01-01 10:05:00"), at("2026-01-01 10:15:00"), 4), (1, at("2026-01-01 10:25:01"), at("2026-01-01 10:25:01"), 1),
            (4, at("2026-01-01"), at("2026-01-01"), 1)]
    for lines_per_chunk in (10_000, 2, 1):
        monkeypatch.setattr(incidents, "LINES_PER_CHUNK", lines_per_chunk)
        assert sorted(map(tuple, incidents.log_incidents(incidents.split_lines(files)).collect())) == want


def test_outages_lie_between_served_slots(spark):
    times = ["2026-01-01 23:59:59", "2026-01-02 00:09:00", "2026-01-01 23:40:00", "2026-01-03 00:00:00"]
    ticks = spark.createDataFrame([(i, 1, "X", " Kraken" if i % 2 else "kraken", at(t), None, None, at(t)) for i, t in enumerate(times)], RATE_TICKS)
    assert [tuple(r) for r in outages.feed_outages(ticks).orderBy("gap_start").collect()] == [
        ("kraken", at("2026-01-02 00:10:00"), at("2026-01-03 00:00:00"), 143)]


def test_index_chains_over_days_without_quotes(spark):
    rows = [(1, 1, 10.0), (1, 2, 11.0), (2, 1, 4.0), (2, 2, 3.0), (1, 4, 50.0), (1, 5, 100.0)]
    closes = spark.createDataFrame([(c, dt.date(2026, 1, d), p) for c, d, p in rows], "coin_id long, quote_date date, close_price double")
    found = [(r.full_date.day, r.n_coins, r.market_return and round(r.market_return, 12), round(r.index_level, 9))
             for r in market.market_index(closes).orderBy("full_date").collect()]
    assert found == [(1, 0, None, 100), (2, 2, -0.075, 92.5), (3, 0, None, 92.5), (4, 0, None, 92.5), (5, 1, 1.0, 185)]
    assert market.market_index(closes.limit(0)).collect() == []


def test_warehouse_keeps_ticks_of_unknown_coins(spark, tmp_path):
    folder, prefix = data_dir("odd"), f"wh_{tmp_path.name}"
    ticks, coins, calendar = (read_table(spark, folder, t) for t in ("rate_ticks", "coins", "calendar"))
    load = lambda known: warehouse.load_warehouse(spark, ticks, known, calendar.where("date_id % 3 > 0"), prefix, location=f"{tmp_path}/wh")
    assert load(coins.where("coin_id > 5")).where("NOT in_coins AND coin_id <= 5").count() > 0  # coins that arrive late
    for runs in (2, 3):
        assert_same_rows(load(coins), warehouse.STAR_SCHEMA_LOAD_SQL, folder)
        assert spark.table(f"{prefix}_run_log").count() == runs
    quarantined = spark.table(f"{prefix}_tick_quarantine")
    assert quarantined.count() == quarantined.select("tick_id").distinct().count() > 0


def test_ledger_keeps_earlier_runs(spark, tmp_path):
    rows = [(1, 5, at("2026-01-01 08:00:00")), (2, None, at("2026-01-01 09:00:00")), (3, None, at("2026-01-04 00:00:00"))]
    measures, name = spark.createDataFrame(rows, MEASURES), f"ledger_{tmp_path.name}"
    day = lambda d: dt.date(2026, 1, d)
    want = [(day(1), 2, 5), (day(2), 0, None), (day(3), 0, None), (day(4), 1, None)]
    for run in range(2):
        new = loads.record_daily_loads(spark, measures, name, location=f"{tmp_path}/ledger").orderBy("load_day").collect()
        assert [tuple(r)[1:4] for r in new] == want and [r.id for r in new] == list(range(4 * run + 1, 4 * run + 5))
    assert loads.record_daily_loads(spark, measures.limit(0), name).count() == 0
    assert spark.table(name).count() == 8
