"""Load jobs: overwrite and read-back, audited appends, summaries, keys, staging, upserts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from coinlake.operators import users as us
from coinlake.plans import layout, loads, users
from coinlake.sources import catalog
from coinlake.sources.tables import COINS, MEASURES, RATE_TICKS, USER_RECORDS, Tables, table_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

SF = data_dir("sf0.01")


def _name(prefix):
    return f"t_{prefix}_{uuid.uuid4().hex[:8]}"


def test_measures_total_and_preview(spark):
    assert_same_rows(loads.measures_total(spark, SF), loads.MEASURES_TOTAL_SQL, SF)
    preview = loads.preview_first_rows(spark, SF)
    assert_same_rows(preview, loads.PREVIEW_FIRST_ROWS_SQL, SF, ordered=True)
    empty = spark.createDataFrame([], MEASURES)
    assert empty.agg(F.sum("rows_count").cast("bigint")).first()[0] is None


def test_scale_overwrite_reads_back_and_repeats(spark):
    target = _name("scaled")
    first = loads.scale_overwrite_readback(spark, SF, target)
    assert_same_rows(first, loads.SCALE_OVERWRITE_READBACK_SQL, SF)
    n_first = first.count()
    again = loads.scale_overwrite_readback(spark, SF, target)
    assert again.count() == n_first
    assert again.columns == ["id", "rows_count", "created_at", "rows_count_transformed"]


def test_scale_overwrite_rejects_the_source(spark):
    source = Tables(spark, SF).measures
    own = _name("src")
    source.write.saveAsTable(own)
    with pytest.raises(ValueError):
        loads.scale_overwrite(spark, spark.table(own), own, own)
    assert spark.table(own).count() == source.count()
    with pytest.raises(ValueError):
        loads.scale_overwrite(spark, source, table_path(SF, "measures"), _name("x"),
                              location=table_path(SF, "measures"))


def _load_tables(spark):
    names = (_name("target"), _name("runlog"), _name("quarantine"))
    loads.ensure_load_tables(spark, *names)
    return names


def test_audited_append_grows_and_keeps_ids_unique(spark):
    target, run_log, quarantine = _load_tables(spark)
    source = Tables(spark, SF).measures
    first = loads.audited_append(spark, source, target, run_log, quarantine, "run-1")
    n = first.rows_count
    ids_first = [r.id for r in first.appended.collect()]
    assert len(ids_first) == n > 0
    catalog.truncate(spark, target)
    second = loads.audited_append(spark, source, target, run_log, quarantine)
    ids_second = [r.id for r in second.appended.collect()]
    assert min(ids_second) > max(ids_first)
    assert len(set(ids_second)) == len(ids_second) == n
    log = spark.table(run_log).orderBy("id").collect()
    assert [(r.run_id, r.status) for r in log] == [("run-1", "success"), ("manual", "success")]
    assert_same_rows(second.appended.select("original_id", "original_rows_count",
                                            "transformed_rows_count"),
                     loads.INCREMENTAL_TRANSFORM_LOAD_SQL, SF)


def test_audited_append_quarantines_and_skips_empty(spark):
    target, run_log, quarantine = _load_tables(spark)
    # made-up measures: one row whose 1.1-times value leaves INT, one NULL measure
    source = spark.createDataFrame([(1, 1952257862, dt.datetime(2026, 1, 1)),
                                    (2, None, dt.datetime(2026, 1, 1)),
                                    (3, 19, dt.datetime(2026, 1, 1))], MEASURES)
    result = loads.audited_append(spark, source, target, run_log, quarantine)
    got = sorted((r.original_id, r.transformed_rows_count) for r in result.appended.collect())
    assert got == [(2, None), (3, 20)]
    assert result.quarantined == 1 and result.total_sum == 20
    assert (result.sample_original, result.sample_transformed) == (None, None)
    assert [r.original_id for r in spark.table(quarantine).collect()] == [1]
    empty = loads.audited_append(spark, source.limit(0), target, run_log, quarantine)
    assert empty.skipped and empty.rows_count == 0
    assert spark.table(target).count() == 2
    assert spark.table(run_log).count() == 2


def test_load_summary_and_message(spark):
    assert_same_rows(loads.load_summary(spark, SF), loads.LOAD_SUMMARY_SQL, SF)
    at = dt.datetime(2026, 3, 4, 5, 6, 7)
    row = loads.run_status_message(spark, SF, at).first()
    summary = loads.load_summary(spark, SF).first()
    assert row.status == "loaded" and row.rows_count == summary.rows_count
    assert str(summary.rows_count) in row.message and "05:06:07" in row.message
    assert f"{summary.sample_original} -> {summary.sample_transformed}" in row.message
    assert str(summary.total_sum) in row.message


def test_status_message_variants(spark):
    from coinlake.operators.reporting import status_message
    at = dt.datetime(2026, 1, 1, 23, 59, 1)
    empty = spark.createDataFrame([(0, None, None, None)],
                                  "rows_count bigint, total_sum bigint, sample_original int, "
                                  "sample_transformed int")
    row = status_message(spark, empty, False, at).first()
    assert row.status == "no data" and "23:59:01" in row.message
    failed = status_message(spark, None, True, at).first()
    assert failed.status == "failed" and failed.rows_count is None and "23:59:01" in failed.message


def test_surrogate_keys_continue_the_mark(spark):
    table = _name("keys")
    catalog.ensure_table(spark, table, loads.KEYS_DDL)
    catalog.set_high_water_mark(spark, table, 100)
    rows = Tables(spark, SF).measures
    keyed = loads.assign_keys(spark, rows, table)
    n = rows.count()
    assert sorted(r.new_id for r in keyed.collect()) == list(range(101, 101 + n))
    assert catalog.get_high_water_mark(spark, table) == 100 + n
    catalog.truncate(spark, table)
    spark.sql(f"INSERT OVERWRITE {table} SELECT 1, 1")
    assert catalog.get_high_water_mark(spark, table) == 100 + n
    fresh = loads.surrogate_key_assign(spark, SF)
    assert sorted(r.new_id for r in fresh.collect()) == list(range(1, n + 1))


def test_staging_full_refresh_is_repeatable(spark, scratch):
    table = _name("staging")
    records = Tables(spark, SF).user_records
    q = os.path.join(scratch, _name("stq"))
    first = users.full_refresh_staging(spark, records, table, q).count()
    second = users.full_refresh_staging(spark, records, table, q)
    bad = us.staging_length_check(records).count()
    assert second.count() == first == records.count() - bad
    assert second.where(F.col("loaded_at").isNull()).count() == 0
    assert spark.read.parquet(q).count() == bad


def test_user_upsert_is_order_insensitive(spark, scratch):
    assert_same_rows(users.user_latest_upsert(spark, SF), us.USER_LATEST_UPSERT_SQL, SF)
    records = Tables(spark, SF).user_records.withColumn("_h", F.abs(F.hash("id", "email")) % 2)
    a = records.where("_h = 0").drop("_h")
    b = records.where("_h = 1 OR _h IS NULL").drop("_h")
    path = os.path.join(scratch, _name("users"))
    users.merge_users(spark, b, path, None)
    users.merge_users(spark, a, path, None)
    once = users.merge_users(spark, a, path, None)
    assert_same_rows(once, us.USER_LATEST_UPSERT_SQL, SF)


def test_users_table_is_bucketed(spark, scratch):
    path = os.path.join(scratch, _name("users"))
    users.merge_users(spark, Tables(spark, SF).user_records.where("id % 5 = 0"), path, None,
                      n_buckets=8)
    first = {n for n in os.listdir(path) if n.startswith("bucket=")}
    assert len(first) > 1
    assert [f.name for f in USER_RECORDS.fields] == users.read_users(spark, path).columns


def test_reload_and_sum_keeps_ids_growing(spark):
    from coinlake.sources.series import int_series
    table = _name("numbers")
    first = loads.reload_and_sum(spark, table, int_series(spark, 1, 100, "rows_count"))
    assert first.first().total_sum == 5050
    five = int_series(spark, 1, 5, "rows_count")
    assert loads.reload_and_sum(spark, table, five).first().total_sum == 15
    assert sorted(r.id for r in spark.table(table).collect()) == list(range(101, 106))
    empty = loads.reload_and_sum(spark, table, five.limit(0))
    assert empty.first().total_sum is None


def test_seed_append_grows_and_matches_by_name(spark):
    table = _name("seed")
    seed = spark.createDataFrame([(99999,)], "rows_count int")
    loads.seed_append(spark, table, seed)
    rows = loads.seed_append(spark, table, seed).orderBy("id").collect()
    assert [(r.id, r.rows_count) for r in rows] == [(1, 99999), (2, 99999)]
    assert all(r.created_at is not None for r in rows)
    catalog.append_by_name(spark, table, spark.createDataFrame([(7, 3)], "rows_count int, id long"))
    assert spark.table(table).where("id = 3").first().rows_count == 7
    catalog.insert_select(spark, table, ["id", "rows_count"], "SELECT 4, 8")
    assert spark.table(table).count() == 4


def test_target_may_not_be_the_source_however_it_is_written(spark, tmp_path):
    path = str(tmp_path / "measures.parquet")
    spark.createDataFrame([(1, 10)], "id bigint, rows_count int").write.parquet(path)
    source = spark.read.parquet(path)
    for place in (f"file:{path}", f"file://{path}/", f"{path}//", str(tmp_path)):
        with pytest.raises(ValueError):
            loads.scale_overwrite(spark, source, path, "never_written", location=place)
    assert spark.read.parquet(path).count() == 1


def test_late_tick_joins_its_day(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    tick = lambda i, day, hour: (i, 1, "A", "x", at(day, hour), 1.0 + i, 1.0, at(day, hour))
    coins = spark.createDataFrame([(1, "A", "Alpha", None)], COINS)
    target, rejected = str(tmp_path / "ticks"), str(tmp_path / "rejected")
    load = lambda *rows: layout.ingest_ticks(
        spark, spark.createDataFrame(list(rows), RATE_TICKS), coins, target, rejected)
    load(tick(1, 1, 1), tick(2, 1, 2))
    for _ in range(2):
        found = load(tick(3, 1, 3), tick(4, 2, 1))
        assert sorted(r.tick_id for r in found.collect()) == [1, 2, 3, 4]
