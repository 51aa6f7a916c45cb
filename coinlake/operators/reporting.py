"""Load summaries and one-line run reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ntz_literal(ts: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall-clock value of ``ts``."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def summary_exprs(original: str = "original_rows_count",
                  transformed: str = "transformed_rows_count", key: str = "original_id"):
    """Row count, summed transformed value and the before/after sample of the lowest key."""
    sample = F.min_by(F.struct(F.col(original).alias("o"), F.col(transformed).alias("t")),
                      F.col(key))
    return [F.count(F.lit(1)).alias("rows_count"),
            F.sum(transformed).cast("bigint").alias("total_sum"),
            sample.alias("_sample")]


def load_summary(appended: DataFrame) -> DataFrame:
    """One row: rows loaded, sum of transformed values, sample of the lowest original_id."""
    return appended.agg(*summary_exprs()).select(
        "rows_count", "total_sum",
        F.col("_sample.o").alias("sample_original"),
        F.col("_sample.t").alias("sample_transformed"))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def status_message(spark: SparkSession, summary: DataFrame | None, failed: bool,
                   report_time: dt.datetime) -> DataFrame:
    """One row: status ('loaded', 'no data' or 'failed'), figures and a readable message.

    ``summary`` is a load_summary row; it is ignored (and may be None) when the
    run failed. The message always carries the report time as HH:mm:ss.
    """
    clock = F.date_format(ntz_literal(report_time), "HH:mm:ss")
    if failed or summary is None:
        return spark.range(1).select(
            F.lit("failed").alias("status"), F.lit(None).cast("bigint").alias("rows_count"),
            F.lit(None).cast("bigint").alias("total_sum"),
            F.concat(F.lit("Load failed at "), clock).alias("message"))
    status = F.when(F.col("rows_count") == 0, "no data").otherwise("loaded")
    loaded = F.concat(F.lit("Loaded "), _text(F.col("rows_count")), F.lit(" rows at "), clock,
                      F.lit("; sample "), _text(F.col("sample_original")), F.lit(" -> "),
                      _text(F.col("sample_transformed")), F.lit("; total "),
                      _text(F.col("total_sum")))
    empty = F.concat(F.lit("No data to load at "), clock)
    return summary.select(status.alias("status"), F.col("rows_count").cast("bigint"),
                          F.col("total_sum").cast("bigint"),
                          F.when(F.col("rows_count") == 0, empty).otherwise(loaded)
                          .alias("message"))
