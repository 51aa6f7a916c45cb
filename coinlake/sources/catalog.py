"""Catalog tables for the load jobs: create-if-missing, truncate, stored id high-water marks.

Tables are Parquet datasource tables. A table may be given an explicit
location (a shared folder on a cluster); otherwise it lives in the session's
warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

HIGH_WATER_MARK = "coinlake.id_high_water_mark"


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_table(spark: SparkSession, name: str, columns_ddl: str,
                 location: str | None = None, partitioned_by: list[str] | None = None) -> None:
    """Create a typed Parquet table unless it already exists."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns_ddl}) "
              f"USING parquet{parts}{loc}")


def truncate(spark: SparkSession, name: str) -> None:
    """Empty a table, keeping its schema and properties."""
    spark.sql(f"TRUNCATE TABLE {quote_name(name)}")


def get_high_water_mark(spark: SparkSession, name: str) -> int:
    """The largest id the table has ever handed out (0 for a new table)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)} ('{HIGH_WATER_MARK}')").collect()
    if not rows:
        return 0
    value = rows[0]["value"]
    return int(value) if value and value.lstrip("-").isdigit() else 0


def set_high_water_mark(spark: SparkSession, name: str, value: int) -> None:
    """Store the id high-water mark as a table property (survives truncate and overwrite)."""
    spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES "
              f"('{HIGH_WATER_MARK}' = '{int(value)}')")


def reserve_ids(spark: SparkSession, name: str, n: int) -> int:
    """Reserve ``n`` ids after the table's mark and return the first id minus one.

    The mark moves before any row is written: a job that fails afterwards
    leaves a gap, never a duplicate id. One writer per table is assumed.
    """
    start = get_high_water_mark(spark, name)
    set_high_water_mark(spark, name, start + n)
    return start


def append_by_name(spark: SparkSession, name: str, df: DataFrame, view: str | None = None
                   ) -> None:
    """Append ``df`` into the table's columns of the same names; the others take defaults.

    Runs ``INSERT INTO t (c1, c2, ...) SELECT ...``, so columns are matched by
    name, not position, and table columns missing from ``df`` get their
    declared DEFAULT (or NULL).
    """
    view = view or f"_append_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{c}`" for c in df.columns)
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {quote_name(name)} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert_select(spark: SparkSession, name: str, columns: list[str], query: str) -> None:
    """Append the result of a SQL query into the named columns of a table."""
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {quote_name(name)} ({cols}) {query}")


def reload(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Replace the table's rows with ``df`` (schema, properties and id mark are kept)."""
    df.write.insertInto(name, overwrite=True)
