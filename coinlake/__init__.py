"""coinlake: Spark jobs for a crypto-price warehouse and its load pipelines.

The package is organised by what the code does:

- ``sources``    read the warehouse tables, text logs, JDBC tables and generated series
- ``functions``  column expressions (text cleaning, scaling, date keys)
- ``operators``  DataFrame -> DataFrame transformations, free of I/O
- ``plans``      named jobs: read tables, apply operators, write and verify
- ``streaming``  Structured Streaming versions of the loads

Every job is expressed with the DataFrame API so that Catalyst prunes
columns, pushes filters into the Parquet scans and plans the shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
