"""Log filtering: error lines, per-file counts, first appearance of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.text import is_error_line, strip_whitespace


def error_lines(log_lines: DataFrame) -> DataFrame:
    """Lines whose upper-case form contains ERROR, stripped of white space; repeats kept.

    A substring test, so 'terror' and 'errors' match and 'ERR_' does not. The
    filter and the strip are built-in expressions inside whole-stage codegen.
    """
    return (log_lines.where(is_error_line("value"))
            .select("file_name", "line_no", strip_whitespace("value").alias("line")))


def error_counts_per_file(log_lines: DataFrame) -> DataFrame:
    """Per file: number of lines and of error lines (files without errors give 0)."""
    return log_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_error_line("value"), 1)).alias("n_error_lines"))


def error_lines_first_seen(log_lines: DataFrame) -> DataFrame:
    """Distinct stripped error lines with their first (file, line) and occurrence count.

    One combinable aggregation: the minimum of (file_name, line_no) is
    reduced on the map side, so a line repeated everywhere is still cheap.
    """
    first = F.min(F.struct("file_name", "line_no"))
    return (error_lines(log_lines).groupBy("line")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("n_occurrences"))
            .select("line", F.col("_f.file_name").alias("first_file"),
                    F.col("_f.line_no").alias("first_line_no"), "n_occurrences"))


_WS_SQL = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||"
           "chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||"
           "chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||"
           "chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")

ERROR_LINES_SQL = f"""
SELECT file_name, line_no, trim(value, {_WS_SQL}) AS line FROM log_lines
WHERE upper(value) LIKE '%ERROR%' ORDER BY file_name, line_no
"""

ERROR_COUNTS_PER_FILE_SQL = """
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE upper(value) LIKE '%ERROR%') AS n_error_lines
FROM log_lines GROUP BY file_name
"""

ERROR_LINES_FIRST_SEEN_SQL = f"""
WITH e AS (SELECT file_name, line_no, trim(value, {_WS_SQL}) AS line FROM log_lines
           WHERE upper(value) LIKE '%ERROR%')
SELECT line, arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line_no, count(*) AS n_occurrences
FROM e GROUP BY line ORDER BY first_file, first_line_no
"""
