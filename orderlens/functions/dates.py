"""Date and time expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read from its fields.

    Built from the calendar fields, so the result is the same in every
    session time zone; casting a zone-less value to an instant would pass it
    through the session zone and shift differences across daylight-saving
    changes.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(c).cast("bigint") * 3600 + F.minute(c).cast("bigint") * 60
    micros_in_minute = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(MICROS_PER_DAY) + seconds * F.lit(1_000_000) + micros_in_minute


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return ntz_micros(end) - ntz_micros(start)


def floored_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, rounded down.

    Six hours early gives -1 and two hours across midnight gives 0, unlike
    calendar-day differences. Null when either side is null.
    """
    return F.floor(_micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Exact fractional hours from ``start`` to ``end``."""
    return _micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def late_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """True when delivered strictly after the estimate; false when either is missing."""
    return F.coalesce(_col(delivered) > _col(estimated), F.lit(False))


def month_bucket(ts: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_of_year(ts: Column | str) -> Column:
    return F.month(_col(ts))


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(ts))


def seconds_since_midnight(ts: Column | str) -> Column:
    c = _col(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
