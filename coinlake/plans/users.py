"""Named jobs over the user extract. Each takes (spark, tables_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlake.operators import sketches as sk
from coinlake.operators import users as us
from coinlake.operators.common import latest_by
from coinlake.operators.reporting import ntz_literal
from coinlake.plans.loads import fresh_table
from coinlake.session import new_work_path
from coinlake.sources import catalog
from coinlake.sources.partitioned import merge_partitions
from coinlake.sources.tables import USER_RECORDS, Tables


def latest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest version from the extract."""
    return us.latest_user_versions(Tables(spark, tables_dir).user_records)


def staging_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows breaking the staging table's declared lengths."""
    return us.staging_length_check(Tables(spark, tables_dir).user_records)


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids and e-mail addresses."""
    return sk.approx_distinct_users(Tables(spark, tables_dir).user_records)


STAGING_DDL = ("id BIGINT, name VARCHAR(100), age INT, email VARCHAR(150), "
               "loaded_at TIMESTAMP_NTZ")


def full_refresh_staging(spark: SparkSession, records: DataFrame, table: str, quarantine: str,
                         load_time=None, location: str | None = None) -> DataFrame:
    """Empty and reload the staging table from the extract, stamping the load time.

    Rows over the declared VARCHAR lengths go to ``quarantine`` (a Parquet
    folder, overwritten per run) instead of failing the insert. The reload is
    one INSERT OVERWRITE, so running it again never accumulates rows.
    """
    load_time = load_time or dt.datetime.now()
    catalog.ensure_table(spark, table, STAGING_DDL, location)
    us.staging_length_check(records).write.mode("overwrite").parquet(quarantine)
    rows = us.staging_rows(records).select("id", "name", "age", "email",
                                           ntz_literal(load_time).alias("loaded_at"))
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table)


def staging_full_refresh(spark: SparkSession, tables_dir: str, table: str | None = None,
                         load_time=None) -> DataFrame:
    """Fully refresh a staging users table from the extract; returns its content."""
    location = None
    if table is None:
        table, location = fresh_table(spark, "staging_users")
    return full_refresh_staging(spark, Tables(spark, tables_dir).user_records, table,
                                new_work_path(spark, "staging_quarantine"), load_time, location)


# Hash buckets of the users table: a merge rewrites only the buckets its ids fall in.
USER_BUCKETS = 64

USERS_TABLE = T.StructType(list(USER_RECORDS.fields) + [T.StructField("bucket", T.IntegerType())])


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int").alias("bucket")


def read_users(spark: SparkSession, users_path: str) -> DataFrame:
    """The users table (one row per id) without its bucket column."""
    return spark.read.schema(USERS_TABLE).parquet(users_path).select(*us.USER_COLUMNS)


def merge_users(spark: SparkSession, batch: DataFrame, users_path: str,
                quarantine_path: str | None, n_buckets: int = USER_BUCKETS) -> DataFrame:
    """Merge a batch of extracted users into the users table at ``users_path`` by id.

    Rows without id are appended to ``quarantine_path`` when one is given.
    The table is stored in hash buckets of id; only the buckets the batch
    touches are read and rewritten. Each id keeps its latest version (see
    :func:`latest_user_versions`), so merging the same batch twice, or
    batches in any order, gives the same table.
    """
    if quarantine_path:
        us.users_without_id(batch).write.mode("append").parquet(quarantine_path)
    incoming = batch.where(F.col("id").isNotNull()).select(*us.USER_COLUMNS, _bucket(n_buckets))

    def keep_latest(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if existing is None else existing.unionByName(new)
        return us.latest_user_versions(rows).withColumn("bucket", _bucket(n_buckets))

    merge_partitions(spark, incoming, users_path, USERS_TABLE, "bucket", keep_latest)
    return read_users(spark, users_path)


def user_latest_upsert(spark: SparkSession, tables_dir: str, users_path: str | None = None
                       ) -> DataFrame:
    """Merge the user extract into a users table keyed by id; returns the table."""
    users_path = users_path or new_work_path(spark, "users")
    return merge_users(spark, Tables(spark, tables_dir).user_records, users_path,
                       new_work_path(spark, "users_quarantine"))


# Users of one history partition. Ids are given in order, so new users fill new
# partitions and a merge rewrites those of the users it names.
IDS_PER_RANGE = 1_000_000

USER_HISTORY = T.StructType([*USER_RECORDS.fields, T.StructField("starts", T.BooleanType()),
                             T.StructField("valid_to", T.TimestampNTZType()), T.StructField("id_range", T.LongType())])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every user with the period in which it held."""
    rows = spark.read.schema(USER_HISTORY).parquet(path).where("starts")
    return rows.select("id", "name", "age", "email", F.col("extracted_at").alias("valid_from"), "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))


def merge_history(spark: SparkSession, batch: DataFrame, path: str, quarantine_path: str,
                  ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Merge a batch of extracted users into the history table at ``path``; returns all versions.

    Batches may come in any order and more than once: a late row splits the period
    it falls into. Rows without id are appended to ``quarantine_path``.
    """
    id_range = F.floor(F.col("id") / ids_per_range).cast("long").alias("id_range")

    def place(existing: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if existing is None else existing.unionByName(new)
        return us.user_versions(rows.select(*us.USER_COLUMNS)).withColumn("id_range", id_range)

    us.users_without_id(batch).write.mode("append").parquet(quarantine_path)
    incoming = latest_by(batch.where(F.col("id").isNotNull()), ["id", "extracted_at"], ["email", "name", "age"],
                            ["name", "age", "email"])
    merge_partitions(spark, incoming.select(*us.USER_COLUMNS, F.lit(None).cast("boolean").alias("starts"),
                                            F.lit(None).cast("timestamp_ntz").alias("valid_to"), id_range),
                     path, USER_HISTORY, "id_range", place)
    return read_history(spark, path)


def user_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load the user extract into a history table; returns every version with its period."""
    path = path or new_work_path(spark, "user_history")
    return merge_history(spark, Tables(spark, tables_dir).user_records, path, new_work_path(spark, "users_quarantine"))
