"""Date key expressions: yyyymmdd integers and days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_id_of(c) -> Column:
    """yyyymmdd as INT for a DATE or TIMESTAMP column."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def quote_date(c) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(c))


def previous_day(c) -> Column:
    return F.date_sub(_col(c), 1)


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


_MICROS_PER_DAY = 86_400_000_000
_EPOCH = "1970-01-01"


def ntz_as_instant(c) -> Column:
    """The instant whose UTC wall clock is the TIMESTAMP_NTZ value.

    Watermarks and time windows need instants. The value is turned into
    microseconds since the epoch by calendar arithmetic, so no time zone (and
    no daylight-saving gap or overlap) is involved: one-hour and one-day
    windows fall on the wall-clock hours and days of the data.
    """
    ts = _col(c)
    micros = (F.datediff(F.to_date(ts), F.lit(_EPOCH).cast("date")).cast("long") * _MICROS_PER_DAY
              + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
              + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long"))
    return F.timestamp_micros(micros)


def instant_as_ntz(c) -> Column:
    """The UTC wall clock of an instant as TIMESTAMP_NTZ (inverse of :func:`ntz_as_instant`)."""
    micros = F.unix_micros(_col(c))
    days = F.floor(micros / _MICROS_PER_DAY)
    rest = micros - days * _MICROS_PER_DAY
    day = F.date_add(F.lit(_EPOCH).cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / 3_600_000_000).cast("int"),
        F.floor((rest % 3_600_000_000) / 60_000_000).cast("int"),
        ((rest % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)"))
