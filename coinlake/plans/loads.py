"""Load jobs over the measures table: totals, previews, scaled overwrite, audited append.

Write targets are catalog tables. The registered jobs create fresh,
uniquely named tables under the shared work folder, so repeated runs never
collide; library callers pass their own table names and locations.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinlake.functions.numeric import DEFAULT_FACTOR, scale_double, scale_truncate, scaled_fits_int
from coinlake.operators import reporting
from coinlake.operators.keys import assign_consecutive_ids
from coinlake.session import new_work_path
from coinlake.sources import catalog, jdbc
from coinlake.sources.series import int_series
from coinlake.sources.tables import Tables, table_path

TRANSFORMED_DDL = ("id BIGINT, original_id BIGINT, original_rows_count INT, "
                   "transformed_rows_count INT, created_at TIMESTAMP_NTZ")
RUN_LOG_DDL = "id BIGINT, run_id STRING, start_time TIMESTAMP_NTZ, status STRING"
QUARANTINE_DDL = "original_id BIGINT, original_rows_count INT, reason STRING, created_at TIMESTAMP_NTZ"
KEYS_DDL = "id BIGINT, new_id BIGINT"


def fresh_table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A unique table name and a location for it under the shared work folder."""
    name = f"coinlake_{purpose}_{uuid.uuid4().hex[:10]}"
    return name, new_work_path(spark, f"tables/{name}")


def measures_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of rows_count over all measures as BIGINT; NULL when no value is present."""
    return Tables(spark, tables_dir).measures.agg(
        F.sum("rows_count").cast("bigint").alias("total_sum"))


def preview_first_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n measures rows with the smallest id, ordered by id (a repeatable preview)."""
    return Tables(spark, tables_dir).measures.orderBy("id").limit(n)


def multiset_fingerprint(df: DataFrame) -> tuple:
    """Row count plus two order-insensitive sums of 64-bit row hashes (one pass, no shuffle)."""
    cols = [F.col(c) for c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
                 F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2")).first()
    return tuple(row)


def _plain_path(path: str) -> str:
    """A path without scheme, host, doubled and trailing slashes, for comparing places.

    Equal paths in different stores compare equal, which errs on the safe side.
    """
    path = unquote(re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", path.strip(), flags=re.IGNORECASE))
    return posixpath.normpath(re.sub("/+", "/", path))


def scale_overwrite(spark: SparkSession, source: DataFrame, source_ref: str, target: str,
                    factor: float = DEFAULT_FACTOR, location: str | None = None) -> DataFrame:
    """Add rows_count x factor as a double, overwrite ``target`` (schema included), verify.

    The target is rejected before anything is written when it names the
    source, since overwriting a table from a lazy read of itself empties it.
    The read-back must carry the same multiset of rows as the written frame.
    """
    places = [location] if location else []
    if catalog.table_exists(spark, target):
        places += [r[0] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {catalog.quote_name(target)}")
                   .where("col_name = 'Location'").select("data_type").collect()]
    read = [_plain_path(f) for f in [source_ref, *source.inputFiles()]]
    if target == source_ref or any(f"{f}/".startswith(f"{_plain_path(p)}/") for p in places for f in read):
        raise ValueError(f"target {target!r} is the source {source_ref!r}")
    written = source.withColumn("rows_count_transformed", scale_double("rows_count", factor))
    writer = written.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(target)
    back = spark.table(target)
    if back.columns != written.columns or \
            multiset_fingerprint(back) != multiset_fingerprint(written):
        raise RuntimeError(f"read-back of {target!r} differs from the written rows")
    return back


def scale_overwrite_readback(spark: SparkSession, tables_dir: str, target: str | None = None,
                             factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Read measures, add the scaled double, overwrite a target table and read it back."""
    location = None
    if target is None:
        target, location = fresh_table(spark, "measures_scaled")
    source = Tables(spark, tables_dir).measures
    return scale_overwrite(spark, source, table_path(tables_dir, "measures"), target, factor,
                           location)


def scale_overwrite_jdbc(spark: SparkSession, url: str, source_table: str, target_table: str,
                         properties: dict[str, str], factor: float = DEFAULT_FACTOR,
                         partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                         num_partitions: int | None = None) -> DataFrame:
    """The scaled overwrite between two database tables, verified by reading the target back.

    Overwriting a table from a lazy read of itself would empty it, so equal
    source and target names are rejected before anything is read.
    """
    if source_table.strip().lower() == target_table.strip().lower():
        raise ValueError(f"target {target_table!r} is the source")
    lo, hi = bounds if bounds else (None, None)
    source = jdbc.jdbc_scan(spark, url, source_table, properties, partition_column, lo, hi,
                            num_partitions)
    written = source.withColumn("rows_count_transformed", scale_double("rows_count", factor))
    jdbc.jdbc_overwrite(written, url, target_table, properties)
    back = jdbc.jdbc_scan(spark, url, target_table, properties, partition_column, lo, hi,
                          num_partitions)
    if multiset_fingerprint(back) != multiset_fingerprint(written):
        raise RuntimeError(f"read-back of {target_table!r} differs from the written rows")
    return back


@dataclass
class LoadResult:
    """What one audited load did: the appended rows and its summary figures."""
    appended: DataFrame
    rows_count: int
    total_sum: int | None
    sample_original: int | None
    sample_transformed: int | None
    quarantined: int
    skipped: bool


def ensure_load_tables(spark: SparkSession, target: str, run_log: str, quarantine: str,
                       locations: dict[str, str] | None = None) -> None:
    locations = locations or {}
    catalog.ensure_table(spark, target, TRANSFORMED_DDL, locations.get(target))
    catalog.ensure_table(spark, run_log, RUN_LOG_DDL, locations.get(run_log))
    catalog.ensure_table(spark, quarantine, QUARANTINE_DDL, locations.get(quarantine))


def log_run(spark: SparkSession, run_log: str, run_id: str) -> None:
    """Append one row for a finished run to the run log."""
    log_id = catalog.reserve_ids(spark, run_log, 1) + 1
    spark.createDataFrame([(log_id, run_id)], "id bigint, run_id string").select(
        "id", "run_id", reporting.ntz_literal(dt.datetime.now()).alias("start_time"),
        F.lit("success").alias("status")).write.insertInto(run_log)


def audited_append(spark: SparkSession, source: DataFrame, target: str, run_log: str,
                   quarantine: str, run_id: str = "manual", load_time: dt.datetime | None = None,
                   factor: float = DEFAULT_FACTOR) -> LoadResult:
    """Extract (id, rows_count), scale by ``factor`` truncated toward zero, append with new ids.

    Rows whose result leaves INT go to ``quarantine``. Ids continue the
    target's stored high-water mark and are reserved before the write. The
    summary is observed while the rows are written (no second pass). Empty
    input skips the append; the run still logs success. Every run appends
    another copy: the load is deliberately not idempotent.
    """
    load_time = load_time or dt.datetime.now()
    stamp = reporting.ntz_literal(load_time)
    extracted = source.select(F.col("id").alias("original_id"),
                              F.col("rows_count").alias("original_rows_count"))
    fits = scaled_fits_int("original_rows_count", factor)
    rows = extracted.where(fits).select(
        "original_id", "original_rows_count",
        scale_truncate("original_rows_count", factor).alias("transformed_rows_count"))
    keyed, n = assign_consecutive_ids(
        rows, lambda count: catalog.reserve_ids(spark, target, count), id_col="id")
    first_id = catalog.get_high_water_mark(spark, target) - n
    obs = Observation("audited_load")
    summary = {"rows_count": 0, "total_sum": None, "_sample": None}
    if n > 0:
        observed = keyed.select("id", "original_id", "original_rows_count",
                                "transformed_rows_count", stamp.alias("created_at")) \
            .observe(obs, *reporting.summary_exprs())
        observed.write.insertInto(target)
        summary = obs.get
    bad = extracted.where(~fits).select("original_id", "original_rows_count",
                                        F.lit("transformed_out_of_int_range").alias("reason"),
                                        stamp.alias("created_at"))
    quarantined = 0
    if not bad.isEmpty():
        obs_bad = Observation("quarantine")
        bad.observe(obs_bad, F.count(F.lit(1)).alias("n")).write.insertInto(quarantine)
        quarantined = obs_bad.get["n"]
    log_run(spark, run_log, run_id)
    appended = spark.table(target).where(F.col("id").between(first_id + 1, first_id + n))
    sample = summary.get("_sample")
    return LoadResult(appended, summary["rows_count"], summary.get("total_sum"),
                      sample["o"] if sample else None, sample["t"] if sample else None,
                      quarantined, n == 0)


def _fresh_load_tables(spark: SparkSession) -> tuple[str, str, str]:
    names = {}
    for purpose in ("measures_transformed", "run_log", "load_quarantine"):
        name, loc = fresh_table(spark, purpose)
        names[name] = loc
    target, run_log, quarantine = names
    ensure_load_tables(spark, target, run_log, quarantine, names)
    return target, run_log, quarantine


def audited_append_load(spark: SparkSession, tables_dir: str, run_id: str = "manual",
                        load_time: dt.datetime | None = None) -> DataFrame:
    """One audited load of measures into a fresh transformed table; returns the appended rows."""
    target, run_log, quarantine = _fresh_load_tables(spark)
    result = audited_append(spark, Tables(spark, tables_dir).measures, target, run_log,
                            quarantine, run_id, load_time)
    return result.appended


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of one audited load of measures, computed from the appended rows."""
    return reporting.load_summary(audited_append_load(spark, tables_dir))


def run_status_message(spark: SparkSession, tables_dir: str,
                       report_time: dt.datetime | None = None) -> DataFrame:
    """Run one audited load and render its outcome as a one-line report."""
    report_time = report_time or dt.datetime.now()
    try:
        summary = load_summary(spark, tables_dir)
        # one summary row: run the load now so a failure is reported here
        summary = spark.createDataFrame([summary.first()], summary.schema)
        failed = False
    except Exception:  # the report covers failed runs too
        logging.getLogger(__name__).exception("the audited load failed")
        summary, failed = None, True
    return reporting.status_message(spark, summary, failed, report_time)


def assign_keys(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append ``rows`` (id) to ``table`` with new ids continuing its stored high-water mark."""
    keyed, n = assign_consecutive_ids(
        rows.select("id"), lambda count: catalog.reserve_ids(spark, table, count))
    first = catalog.get_high_water_mark(spark, table) - n
    keyed.select("id", "new_id").write.insertInto(table)
    return spark.table(table).where(F.col("new_id").between(first + 1, first + n))


def surrogate_key_assign(spark: SparkSession, tables_dir: str, high_water_mark: int = 0
                         ) -> DataFrame:
    """Key every measures row with ids h+1..h+n into a fresh key table; returns (id, new_id)."""
    table, location = fresh_table(spark, "measure_keys")
    catalog.ensure_table(spark, table, KEYS_DDL, location)
    catalog.set_high_water_mark(spark, table, high_water_mark)
    return assign_keys(spark, Tables(spark, tables_dir).measures, table)


NUMBERS_DDL = "id BIGINT, rows_count INT, created_at TIMESTAMP_NTZ"


def reload_and_sum(spark: SparkSession, table: str, values: DataFrame,
                   load_time: dt.datetime | None = None, location: str | None = None
                   ) -> DataFrame:
    """Create the table if missing, replace its rows with ``values`` and sum them.

    ``values`` holds one column ``rows_count``. New rows get ids continuing
    the table's stored mark (a reload does not restart them) and the load
    time. Returns one row: ``n_rows`` of the table, and ``total_sum``, NULL when
    no value is present.
    """
    load_time = load_time or dt.datetime.now()
    catalog.ensure_table(spark, table, NUMBERS_DDL, location)
    keyed, _ = assign_consecutive_ids(
        values.select(F.col("rows_count").cast("int").alias("rows_count")),
        lambda count: catalog.reserve_ids(spark, table, count), id_col="id")
    catalog.reload(spark, table, keyed.select("id", "rows_count",
                                              reporting.ntz_literal(load_time).alias("created_at")))
    return spark.table(table).agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.sum("rows_count").cast("bigint").alias("total_sum"))


def measures_reload_sum(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Reload a numbers table from measures with new ids; returns its row count and sum."""
    location = None
    if table is None:
        table, location = fresh_table(spark, "numbers")
    return reload_and_sum(spark, table, Tables(spark, tables_dir).measures.select("rows_count"),
                          location=location)


LEDGER_DDL = "id BIGINT, load_day DATE, n_rows BIGINT, total_sum BIGINT, recorded_at TIMESTAMP_NTZ"


def record_daily_loads(spark: SparkSession, measures: DataFrame, ledger: str, run_time: dt.datetime | None = None,
                       location: str | None = None) -> DataFrame:
    """Append one row per day to ``ledger``: how many measures were created on it, and their sum.

    The days run from the first to the last with measures, those without included.
    The table is created if missing and earlier rows stay. Ids continue the table's
    mark. Returns the rows of this run; empty input appends none.
    """
    catalog.ensure_table(spark, ledger, LEDGER_DDL, location)
    daily = measures.groupBy(F.to_date("created_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rows_count").cast("bigint").alias("total_sum")).checkpoint(eager=True)
    first, last = daily.agg(F.min("load_day"), F.max("load_day")).first()
    n_days = (last - first).days + 1 if first else 0
    start = catalog.reserve_ids(spark, ledger, n_days)
    if n_days:
        days = int_series(spark, 1, n_days, "nth").withColumn("load_day", F.date_add(F.lit(first), F.col("nth").cast("int") - 1))
        view = f"daily_loads_{uuid.uuid4().hex[:10]}"
        days.join(daily, "load_day", "left").createOrReplaceTempView(view)
        stamp = (run_time or dt.datetime.now()).isoformat(" ")
        catalog.insert_select(spark, ledger, ["id", "load_day", "n_rows", "total_sum", "recorded_at"], f"""
            SELECT {start} + nth, load_day, coalesce(n_rows, 0), total_sum, TIMESTAMP_NTZ '{stamp}' FROM {view}""")
        spark.catalog.dropTempView(view)
    return spark.table(ledger).where(F.col("id").between(start + 1, start + n_days))


def daily_load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the measures per day in a fresh ledger; returns the rows of the run."""
    ledger, location = fresh_table(spark, "load_ledger")
    return record_daily_loads(spark, Tables(spark, tables_dir).measures, ledger, location=location)


def seed_append(spark: SparkSession, table: str, rows: DataFrame,
                load_time: dt.datetime | None = None, location: str | None = None) -> DataFrame:
    """Create the table if missing and append ``rows`` (by column name) with new ids.

    Not idempotent by design: every run appends the seed rows again. Returns
    the table.
    """
    load_time = load_time or dt.datetime.now()
    catalog.ensure_table(spark, table, NUMBERS_DDL, location)
    keyed, _ = assign_consecutive_ids(
        rows, lambda count: catalog.reserve_ids(spark, table, count), id_col="id")
    catalog.append_by_name(spark, table, keyed.withColumn(
        "created_at", reporting.ntz_literal(load_time)))
    return spark.table(table)


MEASURES_TOTAL_SQL = "SELECT CAST(sum(rows_count) AS BIGINT) AS total_sum FROM measures"

MEASURES_RELOAD_SUM_SQL = """
SELECT count(*) AS n_rows, CAST(sum(rows_count) AS BIGINT) AS total_sum FROM measures
"""

PREVIEW_FIRST_ROWS_SQL ="SELECT id, rows_count, created_at FROM measures ORDER BY id LIMIT 20"

SCALE_OVERWRITE_READBACK_SQL = """
SELECT id, rows_count, created_at, CAST(rows_count AS DOUBLE) * CAST(1.1 AS DOUBLE) AS rows_count_transformed
FROM measures
"""

_SCALED = """t AS (SELECT id, rows_count, trunc(CAST(rows_count AS DOUBLE) * CAST(1.1 AS DOUBLE)) AS tr
                FROM measures),
a AS (SELECT * FROM t WHERE tr IS NULL OR tr BETWEEN -2147483648 AND 2147483647)"""

LOAD_SUMMARY_SQL = f"""
WITH {_SCALED}
SELECT count(*) AS rows_count, CAST(sum(tr) AS BIGINT) AS total_sum,
       arg_min(rows_count, id) AS sample_original, CAST(arg_min(tr, id) AS INTEGER) AS sample_transformed
FROM a
"""

INCREMENTAL_TRANSFORM_LOAD_SQL = f"""
WITH {_SCALED}
SELECT id AS original_id, rows_count AS original_rows_count, CAST(tr AS INTEGER) AS transformed_rows_count
FROM a
"""
