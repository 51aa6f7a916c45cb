"""User extract: latest version per id, staging column-length checks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.dates import ntz_as_instant
from coinlake.functions.text import code_point_length
from coinlake.operators.common import last_known, latest_by

USER_COLUMNS = ["id", "name", "age", "email", "extracted_at"]

# Declared lengths of the staging table's VARCHAR columns (code points).
NAME_MAX_LENGTH = 100
EMAIL_MAX_LENGTH = 150


def latest_user_versions(records: DataFrame) -> DataFrame:
    """One row per non-NULL id: the latest extracted_at, ties the greatest email, name, age.

    The pick is a maximum over a struct, which is commutative and associative:
    merging batches in any order, or the same batch twice, gives the same row.
    """
    return latest_by(records.where(F.col("id").isNotNull()), ["id"],
                     ["extracted_at", "email", "name", "age"],
                     ["name", "age", "email", "extracted_at"]).select(*USER_COLUMNS)


def user_versions(observed: DataFrame) -> DataFrame:
    """Every state a user was seen in, with ``starts`` and ``valid_to``.

    ``observed`` may hold rows of one id and time more than once; the greatest by
    email, name and age counts. ``starts`` marks rows that differ from the one before, a
    version's first; it holds until ``valid_to``, the start of the next, or still if that
    is null. The other rows are kept because a late row may come to lie before them.
    Long histories are sorted by month, not as a whole.
    """
    state = ["name", "age", "email"]
    seen = latest_by(observed, ["id", "extracted_at"], ["email", "name", "age"], state)
    at = ntz_as_instant("extracted_at")
    month = F.year("extracted_at") * 12 + F.month("extracted_at")
    seen = last_known(seen, ["id"], month, [F.col("extracted_at")], F.struct(*state), "earlier", inclusive=False)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"earlier.{c}")) for c in state])
    seen = seen.withColumn("starts", F.col("earlier").isNull() | ~same).drop("earlier")
    first = F.when(F.col("starts"), F.col("extracted_at"))
    seen = last_known(seen, ["id"], -month, [-F.unix_micros(at)], first, "valid_to", inclusive=False)
    return seen.withColumn("valid_to", F.when(F.col("starts"), F.col("valid_to")))


def users_without_id(records: DataFrame) -> DataFrame:
    """Rows that cannot be keyed and go to quarantine."""
    return records.where(F.col("id").isNull())


def length_violation(name_col: str = "name", email_col: str = "email"):
    """Which declared length a row breaks, or NULL; NULL values never break a length."""
    name_long = F.coalesce(code_point_length(name_col) > NAME_MAX_LENGTH, F.lit(False))
    email_long = F.coalesce(code_point_length(email_col) > EMAIL_MAX_LENGTH, F.lit(False))
    return (F.when(name_long & email_long, "name_and_email_too_long")
            .when(name_long, "name_too_long").when(email_long, "email_too_long"))


def staging_length_check(records: DataFrame) -> DataFrame:
    """Rows (repeats kept) whose name or email exceeds the staging table's lengths."""
    return (records.withColumn("reason", length_violation())
            .where(F.col("reason").isNotNull())
            .select("id", "name", "email", "reason"))


def staging_rows(records: DataFrame) -> DataFrame:
    """Rows that fit the staging table's declared lengths, values unchanged."""
    return records.where(length_violation().isNull()).select("id", "name", "age", "email")


USER_LATEST_UPSERT_SQL = """
SELECT id, name, age, email, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, email DESC NULLS LAST,
                               name DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM user_records WHERE id IS NOT NULL) WHERE rn = 1
"""

STAGING_LENGTH_CHECK_SQL = """
SELECT id, name, email,
       CASE WHEN length(name) > 100 AND length(email) > 150 THEN 'name_and_email_too_long'
            WHEN length(name) > 100 THEN 'name_too_long' ELSE 'email_too_long' END AS reason
FROM user_records WHERE length(name) > 100 OR length(email) > 150
"""

USER_HISTORY_SQL = """
WITH o AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, extracted_at ORDER BY email DESC NULLS LAST, name DESC NULLS LAST,
                                 age DESC NULLS LAST) AS rn FROM user_records WHERE id IS NOT NULL) WHERE rn = 1),
s AS (SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w
                OR email IS DISTINCT FROM lag(email) OVER w AS starts
      FROM o WINDOW w AS (PARTITION BY id ORDER BY extracted_at))
SELECT id, name, age, email, extracted_at AS valid_from, lead(extracted_at) OVER v AS valid_to,
       lead(extracted_at) OVER v IS NULL AS is_current
FROM s WHERE starts WINDOW v AS (PARTITION BY id ORDER BY extracted_at)
"""
