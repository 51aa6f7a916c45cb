"""Merges into partitioned tables, also after one was cut off."""

from __future__ import annotations

import shutil
import uuid

import pytest
from pyspark.sql import types as T

from coinlake.sources import partitioned

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType()),
                       T.StructField("month", T.IntegerType())])


def _upsert(spark, path, *rows):
    partitioned.upsert_by_partition(spark, spark.createDataFrame(list(rows), SCHEMA), path, SCHEMA, ["id"], "month")


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("id", "value", "month").collect())


@pytest.mark.parametrize("next_update", [(1, "new", 1), (3, "new", 2)])
def test_a_merge_cut_off_while_replacing_loses_nothing(spark, scratch, monkeypatch, next_update):
    path = f"{scratch}/merge-{uuid.uuid4().hex}"
    _upsert(spark, path, (1, "a", 1), (2, "b", 1), (3, "c", 2))

    def cut_off(rows, path, partition_col):
        shutil.rmtree(f"{path}/month=1")  # the old files go before the new ones come
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "_replace", cut_off)
        with pytest.raises(RuntimeError, match="stopped"):
            _upsert(spark, path, (1, "new", 1))
    assert _rows(spark, path) == [(3, "c", 2)]

    _upsert(spark, path, next_update)
    third = "new" if next_update[0] == 3 else "c"
    assert _rows(spark, path) == [(1, "new", 1), (2, "b", 1), (3, third, 2)]


def test_only_a_missing_folder_counts_as_no_table(spark, scratch):
    assert not partitioned.table_exists_at(spark, f"{scratch}/{uuid.uuid4().hex}", SCHEMA)
    with pytest.raises(Exception):
        partitioned.table_exists_at(spark, "nosuchstore://host/table", SCHEMA)
