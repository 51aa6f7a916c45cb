"""Numeric column expressions for the load transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

# Factor of the "add ten percent" transforms of the load jobs.
DEFAULT_FACTOR = 1.1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_double(c, factor: float = DEFAULT_FACTOR) -> Column:
    """The measure as a double times the double factor (3 -> 3.3000000000000003)."""
    return _col(c).cast("double") * F.lit(float(factor))


def scaled_fits_int(c, factor: float = DEFAULT_FACTOR) -> Column:
    """Whether scaling and truncating toward zero stays inside INT (NULL counts as fitting)."""
    scaled = scale_double(c, factor)
    return scaled.isNull() | ((scaled > F.lit(INT_MIN - 1)) & (scaled < F.lit(INT_MAX + 1)))


def scale_truncate(c, factor: float = DEFAULT_FACTOR) -> Column:
    """Measure times factor, truncated toward zero into INT (5 -> 5, 19 -> 20, -5 -> -5).

    NULL propagates. Values outside INT become NULL here; callers quarantine
    them with :func:`scaled_fits_int` before loading.
    """
    scaled = scale_double(c, factor)
    return F.when(scaled_fits_int(c, factor), scaled.cast("int"))
