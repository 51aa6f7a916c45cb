"""Run one job over a tables folder and write its result as Parquet.

    spark-submit --py-files coinlake.zip coinlake/__main__.py \\
        prices.daily_price_change /data/warehouse /data/out/daily_price_change

or locally ``python -m coinlake prices.daily_price_change ...``. The job is
``<module>.<function>`` of ``coinlake.plans``; it must take (spark,
tables_dir) and return a DataFrame.
The session is the one spark-submit configures (``local[*]`` when run alone).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from coinlake.session import SESSION_DEFAULTS


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"job must look like <module>.<function>, got {job!r}")
    fn = getattr(importlib.import_module(f"coinlake.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r} in coinlake.plans")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coinlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="e.g. prices.daily_price_change")
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("output", help="Parquet folder for the result (overwritten)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    builder = SparkSession.builder.appName(f"coinlake {args.job}")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
