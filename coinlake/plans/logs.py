"""Named jobs over application log lines. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake.operators import incidents
from coinlake.operators import logs as lg
from coinlake.sources.tables import Tables


def error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines, stripped, ordered by file and line number."""
    return lg.error_lines(Tables(spark, tables_dir).log_lines).orderBy("file_name", "line_no")


def error_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and error lines per log file."""
    return lg.error_counts_per_file(Tables(spark, tables_dir).log_lines)


def error_lines_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct error lines in order of first appearance."""
    return lg.error_lines_first_seen(Tables(spark, tables_dir).log_lines).orderBy(
        "first_file", "first_line_no")


def log_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of failures in raw log files, one row for each."""
    return incidents.log_incidents(incidents.split_lines(Tables(spark, tables_dir).log_files))


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures in raw log files grouped by what they say."""
    return incidents.failure_causes(incidents.split_lines(Tables(spark, tables_dir).log_files))
