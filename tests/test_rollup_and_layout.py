"""The running monthly rollup after every batch, and lookups on the two-way layout."""

from __future__ import annotations

from pyspark.sql import functions as F
from coinlake.plans import layout
from coinlake.sources.tables import FACT_RATES, read_table
from coinlake.streaming import rollup
from coinlake.streaming.jobs import wait
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def test_either_column_alone_skips_most_files(spark, tmp_path):
    folder = data_dir("sf0.01")
    facts = read_table(spark, folder, "fact_rates")
    for _ in range(2):  # writing again leaves one copy
        layout.write_two_way(facts, f"{tmp_path}/facts", ("coin_id", "date_id"), 64)
    stored = spark.read.schema(FACT_RATES).parquet(f"{tmp_path}/facts")
    assert_same_rows(stored, layout.CLUSTERED_FACT_WRITE_SQL, folder)
    columns = ("coin_id", "date_id")
    files = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{n}_{c}") for c in columns for n, f in (("lo", F.min), ("hi", F.max))]).collect()
    assert len(files) > 32
    for column in columns:
        values = [r[0] for r in facts.select(column).distinct().collect()]
        read = [sum(f[f"lo_{column}"] <= v <= f[f"hi_{column}"] for f in files) / len(files) for v in values]
        assert sum(read) / len(read) < 0.3
    assert layout.write_two_way(facts.limit(0), f"{tmp_path}/none", columns) is None
