"""Incidents in log files: entries of several lines, and bursts of failures among them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.text import WHITESPACE, is_error_line, strip_whitespace
from coinlake.operators.common import last_known
from coinlake.operators.logs import _WS_SQL

LINES_PER_CHUNK = 10_000
QUIET_SECONDS = 600


def split_lines(files: DataFrame) -> DataFrame:
    """Lines (file_id, line_no from 1, value) of whole texts (file_id, content), cut at LF, CR LF or CR."""
    lines = F.posexplode(F.split("content", r"\r\n|\r|\n"))
    return files.select("file_id", lines.alias("at", "value")).select(
        "file_id", (F.col("at") + 1).cast("long").alias("line_no"), "value")


def _entry_time(line: F.Column) -> F.Column:
    """The time that starts a log entry, or null for a line that starts none."""
    return F.when(line.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
                  F.substring(line, 1, 19).try_cast("timestamp_ntz"))


def failures(lines: DataFrame) -> DataFrame:
    """Entries with ERROR, in any letter case, in any of their lines: (file_id, line_no, time) of their first lines.

    An entry starts with a line that begins with an existing time, yyyy-mm-dd
    hh:mm:ss, and reaches to the next one. Lines before a file's first entry belong to
    none. Lines lose their text before they are shuffled; of a large file's lines,
    each task gets ``LINES_PER_CHUNK``.
    """
    marked = lines.select("file_id", "line_no", _entry_time(strip_whitespace("value")).alias("time"),
                          is_error_line("value").alias("failed"))
    start = F.when(F.col("time").isNotNull(), F.struct("line_no", "time"))
    entries = last_known(marked, ["file_id"], F.floor(F.col("line_no") / LINES_PER_CHUNK), [F.col("line_no")], start, "entry")
    return entries.where("failed AND entry IS NOT NULL").select("file_id", "entry.*").distinct()


def failure_causes(lines: DataFrame) -> DataFrame:
    """What failures say, numbers aside: (cause, n_failures, n_files, first_at, last_at).

    The cause is an entry's first line without its time, each run of digits as ``#`` and
    each run of white space as one space. A cause that fills a third of all logs is
    counted per file first.
    """
    line = strip_whitespace("value")
    said = F.regexp_replace(F.regexp_replace(F.substring(line, 20, 1 << 30), "[0-9]+", "#"), f"[{WHITESPACE}]+", " ")
    starts = lines.where(_entry_time(line).isNotNull()).select("file_id", "line_no", F.btrim(said).alias("cause"))
    per_file = failures(lines).join(starts, ["file_id", "line_no"]).groupBy("cause", "file_id").agg(
        F.count("*").alias("n"), F.min("time").alias("first_at"), F.max("time").alias("last_at"))
    return per_file.groupBy("cause").agg(F.sum("n").alias("n_failures"), F.count("*").alias("n_files"),
                                         F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def log_incidents(lines: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Bursts of failures: (file_id, started_at, ended_at, n_failures).

    Failures are taken by time, wherever they stand in the file. One that follows
    the one before it by more than ``quiet_seconds`` starts a new incident. Files without
    failures have no row.
    """
    day = F.to_date("time")
    found = failures(lines).groupBy("file_id", "time").agg(F.count("*").alias("n")).checkpoint(eager=True)
    found = last_known(found, ["file_id"], day, [F.col("time")], F.col("time"), "before", inclusive=False)
    starts = F.col("before").isNull() | (F.col("time") - F.col("before") > F.expr(f"make_dt_interval(0, 0, 0, {quiet_seconds})"))
    found = last_known(found, ["file_id"], day, [F.col("time")], F.when(starts, F.col("time")), "started_at")
    return found.groupBy("file_id", "started_at").agg(F.max("time").alias("ended_at"), F.sum("n").alias("n_failures"))


_FAILURES = f"""l AS (SELECT file_id, string_split_regex(content, '\\r\\n|\\r|\\n') AS lines FROM log_files),
n AS (SELECT file_id, unnest(lines) AS value, generate_subscripts(lines, 1) AS line_no FROM l),
t AS (SELECT *, CASE WHEN regexp_matches(trim(value, {_WS_SQL}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     THEN try_cast(substr(trim(value, {_WS_SQL}), 1, 19) AS TIMESTAMP) END AS time FROM n),
e AS (SELECT *, count(time) OVER (PARTITION BY file_id ORDER BY line_no) AS entry FROM t),
f AS (SELECT file_id, entry, max(time) AS time, arg_min(trim(value, {_WS_SQL}), line_no) AS first_line FROM e WHERE entry > 0 GROUP BY ALL HAVING bool_or(upper(value) LIKE '%ERROR%'))"""

LOG_INCIDENTS_SQL = f"""
WITH {_FAILURES},
g AS (SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 600 SECOND, true) AS starts FROM f
      WINDOW w AS (PARTITION BY file_id ORDER BY time, entry)),
i AS (SELECT *, sum(starts::INT) OVER (PARTITION BY file_id ORDER BY time, entry) AS incident FROM g)
SELECT file_id, min(time) AS started_at, max(time) AS ended_at, count(*) AS n_failures FROM i GROUP BY file_id, incident
"""

FAILURE_CAUSES_SQL = f"""
WITH {_FAILURES},
c AS (SELECT *, trim(regexp_replace(regexp_replace(substr(first_line, 20), '[0-9]+', '#', 'g'),
                                    '[' || {_WS_SQL} || ']+', ' ', 'g')) AS cause FROM f)
SELECT cause, count(*) AS n_failures, count(DISTINCT file_id) AS n_files, min(time) AS first_at, max(time) AS last_at
FROM c GROUP BY cause
"""
