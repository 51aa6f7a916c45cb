"""Raw text log files as a table of (file_name, line_no, value).

``spark.read.text`` splits large files into byte ranges read in parallel and
drops line numbers. They are restored without a single-partition pass: each
split's lines are counted once (one small row per split), every split gets
the number of lines before it in its file, and each line adds its position
inside the split. The tagged lines are written to the shared folder first, so
both passes see the same splits.

The reader drops a byte order mark at the start of a file. A file whose lines are
three bytes shorter than the file had one, and its first line gets it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.operators.common import checked_broadcast


_COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"  # their sizes say nothing about their lines


def text_columns(lines: DataFrame) -> DataFrame:
    """What ``number_lines`` needs of a text scan, batch or stream."""
    return lines.select("value", F.col("_metadata.file_size").alias("file_size"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of a text read: ``text_columns`` of a file scan that splits at LF."""
    parts = F.posexplode(F.split(F.regexp_replace("value", r"\r\z", ""), "\r")).alias("_part", "value")
    size = F.octet_length("value") + F.lit(1)
    tagged = lines.select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_start"),
        F.col("file_size").alias("_size"), size.alias("_bytes"), "value",
    ).select("file_name", "_start", "_size", "_bytes", parts).select(
        "file_name", "_start", "_size", F.when(F.col("_part") == 0, F.col("_bytes")).otherwise(0).alias("_bytes"),
        F.monotonically_increasing_id().alias("_mid"), "value").checkpoint(eager=True)
    splits = tagged.groupBy("file_name", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"), F.sum("_bytes").alias("_bytes"), F.first("_size").alias("_size"))
    before = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_start")
                              .rowsBetween(Window.unboundedPreceding, -1))
    missing = F.col("_size") - F.sum("_bytes").over(Window.partitionBy("file_name"))  # one less if the last line has no end
    offsets = splits.select("file_name", "_start", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                            (missing.isin(2, 3) & ~F.col("file_name").rlike(_COMPRESSED)).alias("_marked"))
    line_no = F.col("_before") + F.col("_mid") - F.col("_first") + 1
    return (tagged.select("file_name", "_start", "_mid", "value").join(checked_broadcast(offsets), ["file_name", "_start"])
            .select("file_name", line_no.alias("line_no"),
                    F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value")).alias("value")))


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of UTF-8 text files (split on LF, CRLF or CR) with 1-based line numbers.

    Large files are read in parallel where they have LF or CRLF.
    """
    return number_lines(text_columns(spark.read.text(paths, lineSep="\n")))
