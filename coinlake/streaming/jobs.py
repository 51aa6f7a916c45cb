"""Continuous versions of the loads, written with Structured Streaming.

Every job takes the folder files land in, its sink folder(s) and a
checkpoint folder. The checkpoint records which files were processed and
the operator state, so a stopped job restarts where it left off; the sinks
(see :mod:`coinlake.streaming.sinks`) make replayed batches harmless.
``trigger=None`` processes everything available and stops (backfills,
tests); a processing-time interval such as "10 minutes" runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinlake.functions.numeric import DEFAULT_FACTOR, scale_truncate, scaled_fits_int
from coinlake.operators import logs as lg
from coinlake.operators import users as us
from coinlake.plans.users import merge_users
from coinlake.sources.text import number_lines, text_columns
from coinlake.sources.tables import LOG_LINES, MEASURES, USER_RECORDS
from coinlake.streaming.sinks import file_stream, start, write_batch

ERROR_LINE_SCHEMA = T.StructType([LOG_LINES["file_name"], LOG_LINES["line_no"],
                                  T.StructField("line", T.StringType())])
TRANSFORMED_SCHEMA = T.StructType([
    T.StructField("original_id", T.LongType()),
    T.StructField("original_rows_count", T.IntegerType()),
    T.StructField("transformed_rows_count", T.IntegerType())])
LOAD_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("original_id", T.LongType()),
    T.StructField("original_rows_count", T.IntegerType()),
    T.StructField("reason", T.StringType())])


def error_lines_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       trigger: str | None = None, max_files_per_trigger: int | None = None
                       ) -> StreamingQuery:
    """Filter arriving log files to their error lines and append them to a Parquet sink.

    The file sink's own log makes the output exactly-once across restarts.
    """
    lines = file_stream(spark, LOG_LINES, source, max_files_per_trigger)
    writer = (lg.error_lines(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return start(writer, trigger)


def error_lines_text_stream(spark: SparkSession, log_dir: str, sink: str, checkpoint: str,
                            trigger: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Error lines of plain-text log files as they arrive in ``log_dir``.

    Each micro-batch holds whole files; their lines are numbered as in
    :func:`coinlake.sources.text.read_log_files`, filtered and stripped, and
    written to a per-batch folder of ``sink`` (a replay rewrites it). Like
    any file stream it sees new files, not lines appended to old ones.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = text_columns(reader.text(log_dir, lineSep="\n"))

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(lg.error_lines(number_lines(batch)), sink, batch_id)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def incremental_transform_stream(spark: SparkSession, source: str, target: str, quarantine: str,
                                 checkpoint: str, factor: float = DEFAULT_FACTOR,
                                 trigger: str | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load each arriving measures row once: scaled and truncated, or quarantined if outside INT."""
    rows = file_stream(spark, MEASURES, source, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        fits = scaled_fits_int("rows_count", factor)
        write_batch(batch.where(fits).select(
            F.col("id").alias("original_id"), F.col("rows_count").alias("original_rows_count"),
            scale_truncate("rows_count", factor).alias("transformed_rows_count")),
            target, batch_id)
        write_batch(batch.where(~fits).select(
            F.col("id").alias("original_id"), F.col("rows_count").alias("original_rows_count"),
            F.lit("transformed_out_of_int_range").alias("reason")), quarantine, batch_id)

    writer = rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def user_upsert_stream(spark: SparkSession, source: str, users: str, quarantine: str,
                       checkpoint: str, trigger: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge each arriving batch of user extracts into the users table by id."""
    records = file_stream(spark, USER_RECORDS, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(us.users_without_id(batch), quarantine, batch_id)
        merge_users(spark, batch.where(F.col("id").isNotNull()), users, None)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def wait(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until an available-now query has drained its input, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
