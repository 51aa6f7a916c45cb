"""Quotes from raw feed responses against a plain reading of their JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from coinlake.plans import layout
from coinlake.sources.tables import FEED_SNAPSHOTS, read_table
from tests.conftest import data_dir


def number(value):
    if isinstance(value, str):
        try:
            value = json.loads(value) if value == value.strip() else None
        except ValueError:
            return None
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) and value == value else None


def plain(rows) -> set:
    """The quotes of all responses, each once, as the latest response has it."""
    best = {}
    for row in rows:
        try:
            quotes = json.loads(row.body)["quotes"]
        except (ValueError, KeyError, TypeError):
            continue
        for nth, q in enumerate(quotes if isinstance(quotes, list) else []):
            try:
                time = dt.datetime.fromisoformat(q["at"])
                coin = q["id"]
            except (ValueError, KeyError, TypeError):
                continue
            if time.tzinfo is None or isinstance(coin, (bool, str)) or coin is None or coin != int(coin):
                continue
            key = (row.exchange, int(coin), time.astimezone(dt.timezone.utc).replace(tzinfo=None))
            rank = (row.fetched_at, row.snapshot_id, nth)
            if key not in best or rank > best[key][0]:
                best[key] = rank, (q.get("symbol"), number(q.get("price")), number(q.get("volume")), row.snapshot_id, row.fetched_at)
    return {key + values for key, (_, values) in best.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_quotes_equal_a_plain_reading(spark, tmp_path, name):
    snapshots = read_table(spark, data_dir(name), "feed_snapshots")
    parts = [snapshots] if name == "sf0.01" else [snapshots.where(F.col("snapshot_id") % 3 > 0), snapshots.where("snapshot_id % 2 = 0"), snapshots]
    for part in parts:
        found = layout.merge_snapshots(spark, part, f"{tmp_path}/quotes", f"{tmp_path}/bad")
    rows = found.collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == plain(snapshots.collect())


def test_odd_responses(spark, tmp_path):
    time = dt.datetime(2026, 1, 1)
    ok = '{"id": %s, "at": "%s", "price": %s}'
    quotes = [ok % (1, "2026-01-01T01:00:00+01:00", '"1e3"'), ok % (1, "2026-01-01T00:00:00Z", 7), ok % (2.0, "2026-01-01T00:00:00.5-0330", "true"),
              ok % ('"3"', "2026-01-01T00:00:00Z", 1), ok % (4, "2026-01-01T00:00:00", 1), ok % (5, "2026-02-30T00:00:00Z", 1), "6", "null",
              ok % (7, "2026-01-01T00:00:00Z", '" 5"'), ok % (8, "2026-01-01T00:00:00Z", '"NaN"')]
    bodies = ['{"quotes": [%s], "more": {"quotes": "]"}}' % ", ".join(quotes), "[1]", '{"quotes": {}}', '{"quotes": []} x', '{"quotes": []}', ""]
    df = spark.createDataFrame([(i, "x", time, b) for i, b in enumerate(bodies)], FEED_SNAPSHOTS)
    rows = layout.merge_snapshots(spark, df, f"{tmp_path}/quotes", f"{tmp_path}/bad").orderBy("coin_id").collect()
    assert [(r.coin_id, r.price_usd) for r in rows] == [(1, 7.0), (2, None), (7, None), (8, None)]
    assert rows[1].quoted_at == dt.datetime(2026, 1, 1, 3, 30, 0, 500_000)
    assert {(r.reason, r["count"]) for r in spark.read.parquet(f"{tmp_path}/bad").groupBy("reason").count().collect()} == {
        ("unreadable_response", 4), ("no_id_or_time", 5)}
