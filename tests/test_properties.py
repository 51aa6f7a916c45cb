"""Distributed operators against brute-force Python versions on random inputs.

Bucket counts are forced small so that runs, ranks and ids cross bucket and
partition borders.
"""

from __future__ import annotations

import random

import pytest

from coinlake.operators import ranking as rk
from coinlake.operators.keys import assign_consecutive_ids


def _runs_by_position(pairs, k):
    """Values held by k rows whose positions are p, p+1, ..., p+k-1."""
    by_pos = dict(pairs)
    out = set()
    for p, v in pairs:
        if v is not None and all(by_pos.get(p + j, object()) == v for j in range(1, k)):
            out.add(v)
    return out


def _runs_adjacent(pairs, k):
    vals = [v for _, v in sorted(pairs)]
    out = set()
    for i in range(len(vals) - k + 1):
        window = vals[i:i + k]
        if window[0] is not None and all(x == window[0] for x in window):
            out.add(window[0])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("k", [2, 3, 4])
def test_consecutive_values_match_brute_force(spark, seed, k):
    rnd = random.Random(seed)
    ids, pairs, next_id = [], [], 1
    for _ in range(400):
        next_id += rnd.choice([1, 1, 1, 2, 5])
        ids.append(next_id)
    value = None
    for i in ids:
        if rnd.random() < 0.45:
            value = rnd.choice([7, 7, 3, 5, None, 10 ** 12])
        pairs.append((i, value))
    df = spark.createDataFrame(pairs, "id bigint, num bigint").repartition(5)
    got_ids = {r[0] for r in rk.consecutive_values(df, "id", "num", k, n_buckets=6).collect()}
    got_lag = {r[0] for r in rk.consecutive_values_by_order(df, "id", "num", k, n_buckets=6)
               .collect()}
    assert got_ids == _runs_by_position(pairs, k)
    assert got_lag == _runs_adjacent(pairs, k)


@pytest.mark.parametrize("seed", [4, 5])
def test_dense_rank_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([None] + list(range(40))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, v bigint").repartition(7)
    got = {r.id: r.rank for r in rk.dense_rank_desc(df, "v", n_buckets=5).collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    want = {i: (distinct.index(v) + 1 if v is not None else len(distinct) + 1)
            for i, v in enumerate(values)}
    assert got == want


def _first_pair(nums, target):
    """Check every pair: the smallest second position, then the largest first one."""
    pairs = [(j, -i) for j in range(len(nums)) for i in range(j)
             if None not in (nums[i], nums[j]) and nums[i] + nums[j] == target]
    return (-min(pairs)[1], min(pairs)[0]) if pairs else None


@pytest.mark.parametrize("seed", [6, 7])
def test_first_pair_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    lists = {g: [rnd.choice([None] + list(range(-5, 15))) for _ in range(rnd.randint(0, 30))]
             for g in range(60)}
    rows = [(g, p, v) for g, nums in lists.items() for p, v in enumerate(nums)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "grp bigint, pos bigint, num bigint").repartition(4)
    got = {r.grp: (r.i, r.j) for r in rk.first_pair_with_sum(df, 9).collect()}
    want = {g: p for g, nums in lists.items() if (p := _first_pair(nums, 9)) is not None}
    assert got == want


def test_consecutive_ids_cover_the_range(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x")
    numbered, n = assign_consecutive_ids(df, 41)
    ids = sorted(r.new_id for r in numbered.collect())
    assert n == 1000 and ids == list(range(42, 1042))
    reserved = []
    numbered, n = assign_consecutive_ids(df.limit(0), lambda count: reserved.append(count) or 5)
    assert n == 0 and reserved == [0] and numbered.count() == 0


def test_first_pair_across_position_buckets(spark):
    rnd = random.Random(11)
    lists = {g: [rnd.choice([None] + list(range(-3, 12))) for _ in range(rnd.randint(0, 80))]
             for g in range(40)}
    lists[99] = [5] * 300 + [4]  # a long list whose only pair spans many buckets
    rows = [(g, p, v) for g, nums in lists.items() for p, v in enumerate(nums)]
    df = spark.createDataFrame(rows, "grp bigint, pos bigint, num bigint").repartition(3)
    got = {r.grp: (r.i, r.j) for r in rk.first_pair_with_sum(df, 9, bucket_size=7).collect()}
    want = {g: p for g, nums in lists.items() if (p := _first_pair(nums, 9)) is not None}
    assert got == want and got[99] == (299, 300)


def test_partitioned_dense_rank_matches_brute_force(spark):
    rnd = random.Random(12)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.choice([None] + list(range(25))))
            for i in range(600)]
    df = spark.createDataFrame(rows, "id bigint, day string, v bigint").repartition(5)
    got = {r.id: r.rank for r in rk.dense_rank_desc(df, "v", "rank", ["day"], n_buckets=4)
           .collect()}
    want = {}
    for i, day, v in rows:
        distinct = sorted({w for _, d, w in rows if d == day and w is not None}, reverse=True)
        want[i] = distinct.index(v) + 1 if v is not None else len(distinct) + 1
    assert got == want


def test_nth_highest_through_buckets(spark, monkeypatch):
    rnd = random.Random(13)
    values = [rnd.randint(0, 300) for _ in range(2000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(4)
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    monkeypatch.setattr(rk, "TOP_N_LIMIT", 0)
    for n in (1, 2, 57, len(distinct), len(distinct) + 1):
        got = rk.nth_highest(df, "v", n, "x", n_buckets=5).collect()
        assert [r.x for r in got] == [distinct[n - 1] if n <= len(distinct) else None]


def test_number_of_buckets_changes_no_result(spark):
    rnd = random.Random(14)
    pairs, next_id, value = [], 0, 7
    for _ in range(500):
        next_id += rnd.choice([1, 1, 2])
        if rnd.random() < 0.4:
            value = rnd.choice([7, 3, None])
        pairs.append((next_id, value))
    df = spark.createDataFrame(pairs, "id bigint, num bigint").repartition(3)
    ranks = set()
    for n in (1, 2, 20, 400):
        assert {r[0] for r in rk.consecutive_values(df, "id", "num", 3, n_buckets=n).collect()} == _runs_by_position(pairs, 3)
        assert {r[0] for r in rk.consecutive_values_by_order(df, "id", "num", 3, n_buckets=n).collect()} == _runs_adjacent(pairs, 3)
        ranks.add(tuple(sorted((r.id, r.rank) for r in rk.dense_rank_desc(df, "num", n_buckets=n).collect())))
    assert len(ranks) == 1


def test_null_positions_do_not_break_numbering(spark):
    df = spark.createDataFrame([(None, 1)] + [(i, i % 3) for i in range(1, 200)],
                               "id bigint, num bigint")
    numbered, _ = rk.number_rows(df, "id", n_buckets=6)
    assert numbered.count() == 200


def test_ids_survive_another_split_of_the_files(spark, tmp_path):
    spark.range(0, 20_000, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    numbered, n = assign_consecutive_ids(rows, 0)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = numbered.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert n == 20_000 and sorted(r.new_id for r in found) == list(range(1, 20_001))
    assert {r.id for r in found} == set(range(20_000))


def test_salary_runs_and_coverage_by_hand(spark, tmp_path):
    from coinlake.plans import prices, ranking
    import datetime as dt
    from decimal import Decimal

    from coinlake.sources.tables import CALENDAR, COINS, FACT_RATES, NUM_LOG, STAFF
    day, now = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
    tables = {
        "staff": (STAFF, [(1, "a", None, 900), (2, "b", None, 900), (3, "c", None, 700), (4, "d", None, None)]),
        "num_log": (NUM_LOG, [(1, 5), (2, 5), (4, 5), (5, 8), (6, 8), (7, 8)]),
        "coins": (COINS, [(1, "A", "Alpha", None), (2, "B", "Beta", None)]),
        "calendar": (CALENDAR, [(20260101, day, False)]),
        "fact_rates": (FACT_RATES, [(1, 20260101, Decimal("2.00"), now)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    where = str(tmp_path)
    assert [r[0] for r in ranking.second_highest_salary(spark, where).collect()] == [700]
    assert sorted(r[0] for r in ranking.consecutive_nums_lag(spark, where).collect()) == [5, 8]
    assert [r[0] for r in ranking.consecutive_nums_ids(spark, where).collect()] == [8]
    assert sorted(tuple(r) for r in prices.coin_coverage(spark, where).collect()) == [
        ("Alpha", 1, day, day), ("Beta", 0, None, None)]


def test_as_many_buckets_as_asked_for(spark):
    from coinlake.operators.ranking import cut_points, with_bucket
    df = spark.range(200_000)
    cuts = cut_points(df, "id", 5_000)
    sizes = [r["count"] for r in with_bucket(df, "id", cuts).groupBy("_b").count().collect()]
    assert 4_500 <= len(sizes) <= 5_000 and max(sizes) <= 80
