"""Table writes (clustered fact, clean ticks, upserts), streams with a restart, and sketches."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from coinlake.operators import logs as lg
from coinlake.operators import ticks as tk
from coinlake.operators import users as us
from coinlake.plans import layout
from coinlake.plans.users import read_users
from coinlake.sources.tables import FACT_RATES, read_table
from coinlake.streaming import feed
from coinlake.streaming import jobs as sj
from coinlake.streaming.sinks import read_batches
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows, normalize_rows

SF = data_dir("sf0.01")


@pytest.fixture()
def work(scratch):
    path = os.path.join(scratch, uuid.uuid4().hex[:10])
    os.makedirs(path)
    return path


def _plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_clustered_fact_write_keeps_rows_and_skips_files(spark, work):
    target = os.path.join(work, "fact")
    back = layout.clustered_fact_write(spark, SF, target, n_files=8)
    assert_same_rows(back, layout.CLUSTERED_FACT_WRITE_SQL, SF)
    files = spark.read.schema(FACT_RATES).parquet(target).select(
        F.input_file_name().alias("f"), "coin_id").groupBy("f").agg(
        F.min("coin_id").alias("lo"), F.max("coin_id").alias("hi")).collect()
    assert len(files) > 1
    overlapping = [r for r in files if r.lo <= 1 <= r.hi]
    assert len(overlapping) <= 2
    lookup = spark.read.schema(FACT_RATES).parquet(target).where(F.col("coin_id") == 1)
    assert "PushedFilters: [IsNotNull(coin_id), EqualTo(coin_id,1)]" in _plan_text(lookup)
    again = layout.clustered_fact_write(spark, SF, target, n_files=8)
    assert again.count() == spark.read.schema(FACT_RATES).parquet(
        os.path.join(SF, "fact_rates.parquet")).count()


def test_rate_tick_ingest_writes_day_partitions(spark, work):
    target, quarantine = os.path.join(work, "clean"), os.path.join(work, "quarantine")
    back = layout.rate_tick_ingest(spark, SF, target, quarantine)
    assert_same_rows(back, tk.RATE_TICK_INGEST_SQL, SF)
    assert any(name.startswith("quote_date=") for name in os.listdir(target))
    assert_same_rows(spark.read.parquet(quarantine), tk.TICK_QUARANTINE_SQL, SF)
    again = layout.rate_tick_ingest(spark, SF, target, quarantine)
    assert_same_rows(again, tk.RATE_TICK_INGEST_SQL, SF)


def test_fact_daily_upsert_merges_and_repeats(spark, work):
    target = os.path.join(work, "fact")
    merged = layout.fact_daily_upsert(spark, SF, target, dt.datetime(2027, 1, 1))
    want = duck_rows(f"""
        WITH r AS ({tk.FACT_TICK_RECONCILE_SQL})
        SELECT coin_id, date_id, CASE WHEN status = 'fact_only' THEN fact_price ELSE close_price END,
               CASE WHEN status = 'fact_only' THEN 'fact' ELSE 'ticks' END FROM r""", SF)
    got = [tuple(r) for r in merged.select("coin_id", "date_id", "price_usd", "source").collect()]
    assert sorted(normalize_rows(got), key=str) == sorted(want, key=str)
    assert merged.where("source = 'ticks'").where(
        F.col("loaded_at") != F.lit("2027-01-01 00:00:00").cast("timestamp_ntz")).count() == 0
    t = tk.clean_ticks(read_table(spark, SF, "rate_ticks"), read_table(spark, SF, "coins"))
    again = layout.upsert_daily_closes(spark, target, tk.daily_close(t), dt.datetime(2027, 2, 1))
    got2 = [tuple(r) for r in again.select("coin_id", "date_id", "price_usd", "source").collect()]
    assert sorted(normalize_rows(got2), key=str) == sorted(want, key=str)


def _land(spark, table, landing, parts, n_parts=4, folder=SF):
    df = read_table(spark, folder, table).withColumn("_seq", F.monotonically_increasing_id())
    cuts = df.approxQuantile("_seq", [i / n_parts for i in range(1, n_parts)], 0.0)
    edges = [None] + cuts + [None]
    for p in parts:
        cond = F.lit(True)
        if edges[p] is not None:
            cond = cond & (F.col("_seq") > edges[p])
        if edges[p + 1] is not None:
            cond = cond & (F.col("_seq") <= edges[p + 1])
        df.where(cond).drop("_seq").coalesce(1).write.mode("append").parquet(landing)


def _run_with_restart(spark, table, work, start, folder=SF):
    landing = os.path.join(work, "landing")
    _land(spark, table, landing, [0, 1], folder=folder)
    sj.wait(start(landing))
    _land(spark, table, landing, [2, 3], folder=folder)
    sj.wait(start(landing))
    sj.wait(start(landing))  # nothing new: a further restart adds nothing


def test_stream_error_lines(spark, work):
    sink = os.path.join(work, "sink")
    _run_with_restart(spark, "log_lines", work, lambda land: sj.error_lines_stream(
        spark, land, sink, os.path.join(work, "ck"), max_files_per_trigger=1))
    assert_same_rows(spark.read.schema(sj.ERROR_LINE_SCHEMA).parquet(sink), lg.ERROR_LINES_SQL, SF)


def test_incremental_transform_load(spark, work):
    from coinlake.plans.loads import INCREMENTAL_TRANSFORM_LOAD_SQL
    target = os.path.join(work, "target")
    _run_with_restart(spark, "measures", work, lambda land: sj.incremental_transform_stream(
        spark, land, target, os.path.join(work, "q"), os.path.join(work, "ck"),
        max_files_per_trigger=1))
    assert_same_rows(read_batches(spark, target, sj.TRANSFORMED_SCHEMA),
                     INCREMENTAL_TRANSFORM_LOAD_SQL, SF)


def test_stream_user_upsert(spark, work):
    users = os.path.join(work, "users")
    _run_with_restart(spark, "user_records", work, lambda land: sj.user_upsert_stream(
        spark, land, users, os.path.join(work, "q"), os.path.join(work, "ck"),
        max_files_per_trigger=1))
    assert_same_rows(read_users(spark, users), us.USER_LATEST_UPSERT_SQL, SF)


def test_price_feed_lands_every_quote_once(spark, work):
    ticks = read_table(spark, SF, "rate_ticks")
    ticks.select(F.col("tick_id").alias("id"), "coin_id", "symbol", "exchange",
                 F.date_format("quoted_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("quoted_at"),
                 F.col("price_usd").alias("price"), F.col("volume_usd").alias("volume"),
                 F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("fetched_at")
                 ).write.json(os.path.join(work, "feed"))
    for _ in range(2):
        sj.wait(feed.price_feed_stream(spark, os.path.join(work, "feed"),
                                       os.path.join(work, "landed"), os.path.join(work, "ck"),
                                       trigger=None))
    landed = feed.read_landed(spark, os.path.join(work, "landed")).drop("quote_date")
    assert_same_rows(landed, "SELECT * FROM rate_ticks", SF)


def _exact(sql):
    return duck_rows(sql, SF)


def test_approximate_counts_within_bounds(spark):
    from coinlake.plans import ticks as pt
    from coinlake.plans import users as pu
    est = {r.quote_date: r.est_distinct_coins
           for r in pt.approx_daily_distinct_coins(spark, SF).collect()}
    exact = dict(_exact("SELECT CAST(quoted_at AS DATE), count(DISTINCT coin_id) FROM rate_ticks "
                        "GROUP BY 1"))
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    row = pu.approx_distinct_users(spark, SF).first()
    ids, emails = _exact("SELECT count(DISTINCT id), count(DISTINCT lower(trim(email))) "
                         "FROM user_records")[0]
    assert abs(row.est_ids - ids) <= 0.05 * ids and abs(row.est_emails - emails) <= 0.05 * emails


def test_approximate_quantiles_within_rank_error(spark):
    from coinlake.plans import ranking as pr
    from coinlake.plans import ticks as pt
    scores = sorted(float(v[0]) for v in _exact("SELECT score FROM scores WHERE score IS NOT NULL"))
    n = len(scores)
    for r in pr.approx_score_deciles(spark, SF).collect():
        v = float(r.value)
        lo = sum(1 for s in scores if s < v)
        hi = sum(1 for s in scores if s <= v)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
    clean = {}
    for coin, price in duck_rows(f"WITH {tk._CLEAN} SELECT coin_id, price_usd FROM clean", SF):
        clean.setdefault(coin, []).append(price)
    for r in pt.approx_median_price(spark, SF).collect():
        prices = clean[r.coin_id]
        assert r.n_ticks == len(prices)
        below = sum(1 for p in prices if p <= r.median_price) / len(prices)
        above = sum(1 for p in prices if p >= r.median_price) / len(prices)
        assert below >= 0.49 and above >= 0.49


def test_heavy_coins_exact_share(spark):
    from coinlake.plans import ticks as pt
    got = {r.coin_id: r.est_share for r in pt.approx_heavy_coins(spark, SF).collect()}
    shares = dict(_exact("SELECT coin_id, count(DISTINCT tick_id) * 1.0 / "
                         "(SELECT count(DISTINCT tick_id) FROM rate_ticks) FROM rate_ticks "
                         "GROUP BY coin_id"))
    assert {c for c, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[c] >= 0.009 and abs(float(shares[c]) - s) <= 0.001 for c, s in got.items())
