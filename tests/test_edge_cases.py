"""Small hand-built inputs with odd rows (NULLs, ties, gaps, repeats), checked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinlake.functions.text import is_anagram
from coinlake.functions.numeric import scale_double, scale_truncate, scaled_fits_int
from coinlake.operators import logs as lg
from coinlake.operators import ranking as rk
from coinlake.operators import strings as st
from coinlake.sources.tables import CALENDAR, COINS, FACT_RATES

D = Decimal
T0 = dt.datetime(2026, 7, 2, 1, 0)


@pytest.fixture(scope="module")
def star(spark):
    # made-up star schema: coins A, B, C (C has no facts); days 2026-07-01..04
    coins = spark.createDataFrame([(1, "A1", "A", None), (2, "B1", "B", None),
                                   (3, "C1", "C", None)], COINS)
    cal = spark.createDataFrame([(20260700 + d, dt.date(2026, 7, d), False) for d in range(1, 5)],
                                CALENDAR)
    facts = spark.createDataFrame([
        (1, 20260701, D("100.00"), T0), (1, 20260702, D("110.00"), T0),
        (1, 20260704, D("90.00"), T0), (2, 20260701, D("20.00"), T0),
        (2, 20260702, None, T0),
        # an older version of coin 1 day 2, superseded by the later load above
        (1, 20260702, D("999.00"), T0 - dt.timedelta(hours=5)),
        # an exact repeat
        (2, 20260701, D("20.00"), T0),
    ], FACT_RATES)
    return facts, coins, cal


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v) for v in t))


def _num_log(spark, pairs):
    return spark.createDataFrame(pairs, "id bigint, num bigint")


@pytest.mark.parametrize("pairs,lag,ids", [
    ([(1, 7), (2, 7), (4, 7)], [7], []),
    ([(1, 7), (2, 7), (3, None), (4, 7)], [], []),
    ([(1, 7), (2, 7), (3, 7), (4, 7)], [7], [7]),
    ([], [], []),
])
def test_consecutive_values(spark, pairs, lag, ids):
    df = _num_log(spark, pairs)
    assert sorted(r[0] for r in rk.consecutive_values_by_order(df, "id", "num").collect()) == lag
    assert sorted(r[0] for r in rk.consecutive_values(df, "id", "num").collect()) == ids


def test_second_and_nth_highest(spark):
    df = spark.createDataFrame([(300,), (300,), (200,), (None,)], "salary int")
    assert rk.second_highest(df, "salary", "s").collect()[0]["s"] == 200
    assert rk.nth_highest(df, "salary", 2, "s").collect()[0]["s"] == 200
    assert rk.nth_highest(df, "salary", 1, "s").collect()[0]["s"] == 300
    assert rk.nth_highest(df, "salary", 3, "s").collect()[0]["s"] is None
    tied = spark.createDataFrame([(100,), (100,)], "salary int")
    assert rk.second_highest(tied, "salary", "s").collect()[0]["s"] is None
    empty = tied.limit(0)
    assert [r["s"] for r in rk.second_highest(empty, "salary", "s").collect()] == [None]
    assert [r["s"] for r in rk.nth_highest(empty, "salary", 2, "s").collect()] == [None]
    assert rk.below_max(df, "salary").count() == 1


def test_dense_rank_with_nulls(spark):
    df = spark.createDataFrame([(1, D("4")), (2, D("4")), (3, D("3.5")), (4, D("3")), (5, None)],
                               "id bigint, score decimal(5,2)")
    got = rows(rk.dense_rank_desc(df, "score"), "id", "rank")
    assert got == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_scale_functions(spark):
    df = spark.createDataFrame([(3,), (None,), (5,), (-5,), (10,), (19,), (1952257861,),
                                (1952257862,), (-1952257863,), (-1952257862,)], "v int")
    got = df.select(scale_double("v").alias("d"), scale_truncate("v").alias("t"),
                    scaled_fits_int("v").alias("ok")).collect()
    assert got[0]["d"] == 3.3000000000000003
    assert got[1]["d"] is None and got[1]["t"] is None and got[1]["ok"]
    assert [r["t"] for r in got[2:7]] == [5, -5, 11, 20, 2147483647]
    assert [r["ok"] for r in got[7:]] == [False, False, True]
    assert got[9]["t"] == -2147483648


@pytest.mark.parametrize("nums,target,expected", [
    ([2, 7, 11, 15], 9, (0, 1)),
    ([1, 1, 5], 6, (1, 2)),
    ([3, 3], 6, (0, 1)),
    ([3], 6, None),
    ([1, 2, 4, 5], 6, (1, 2)),
    ([None, 3, 3], 6, (1, 2)),
])
def test_first_pair_with_sum(spark, nums, target, expected):
    df = spark.createDataFrame([(7, i, v) for i, v in enumerate(nums)],
                               "grp bigint, pos bigint, num bigint")
    got = [(r.i, r.j) for r in rk.first_pair_with_sum(df, target).collect()]
    assert got == ([expected] if expected else [])


def test_anagrams(spark):
    # made-up string pairs covering case, empties, NULL and a decomposed accent
    df = spark.createDataFrame([
        (1, "anagram", "nagaram"), (2, "rat", "car"), (3, "a", "ab"), (4, "Ab", "ab"),
        (5, "aab", "abb"), (6, "", ""), (7, None, "a"), (8, "\u00e9", "e\u0301"),
        (9, "\U0001F600a", "a\U0001F600")], "id bigint, s string, t string")
    got = dict((r.id, r.is_anagram) for r in st.anagram_pairs(df).collect())
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: None, 8: False,
                   9: True}
    groups = {r.signature: (r.n_strings, list(r.members)) for r in st.anagram_groups(df).collect()}
    assert groups["aaagmnr"] == (2, ["anagram", "nagaram"])
    assert "" not in groups


def test_error_lines_strip_and_match(spark):
    # made-up log lines
    df = spark.createDataFrame([
        ("f", 1, "\tError: x "), ("f", 2, "terror"), ("f", 3, "ERR_RATE_LIMIT"), ("f", 4, ""),
        ("f", 5, "\u3000ErRoR\u200b"), ("f", 6, "no errors\x1c"), ("g", 1, "INFO ok")],
        "file_name string, line_no bigint, value string")
    got = rows(lg.error_lines(df), "line_no", "line")
    assert got == [(1, "Error: x"), (2, "terror"), (5, "ErRoR\u200b"), (6, "no errors")]
    counts = rows(lg.error_counts_per_file(df), "file_name", "n_lines", "n_error_lines")
    assert counts == [("f", 6, 4), ("g", 1, 0)]


def test_distinct_first_seen(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(
        ["btc", "eth", "btc", "sol", "eth", "btc"])], "pos bigint, token string")
    got = [(r.token, r.first) for r in st.distinct_first_seen(df, "token", "pos", "first")
           .collect()]
    assert got == [("btc", 0), ("eth", 1), ("sol", 3)]


def test_scaled_ids_helpers_cover_null_measure(spark):
    df = spark.createDataFrame([(None,)], "v int").select(F.col("v"))
    assert df.select(scale_truncate("v")).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_instants_ignore_the_session_zone(spark, zone):
    from coinlake.functions.dates import instant_as_ntz, ntz_as_instant
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # the repeated and the skipped hour of New York's 2026 daylight-saving changes
        values = [dt.datetime(2026, 11, 1, 1, 30, 5, 123456), dt.datetime(2026, 3, 8, 2, 30),
                  dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
        df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
        got = df.select(F.unix_micros(ntz_as_instant("ts")).alias("m"),
                        instant_as_ntz(ntz_as_instant("ts")).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(1970, 1, 1)
    assert [r.m for r in got] == [(v - epoch) // dt.timedelta(microseconds=1) for v in values]
    assert [r.back for r in got] == values


def test_anagrams_compare_whole_code_points(spark):
    pairs = [("\U0001F600", "\U0001F601", False), ("a\U0001F600", "\U0001F600a", True), ("ab\n", "ba\n", True)]
    df = spark.createDataFrame(pairs, "s string, t string, want boolean")
    assert [r[0] == r[1] for r in df.select("want", is_anagram("s", "t")).collect()] == [True] * 3
