"""Date and time Column helpers with warehouse SQL semantics.

Timestamps are zone-naive (``TIMESTAMP_NTZ``).  Spark's ``date_trunc``
returns a zoned timestamp, so the helpers cast back to keep columns naive.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_UNITS = {"second", "minute", "hour", "day", "week", "month", "quarter", "year"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unit(part: str) -> str:
    part = part.lower()
    if part not in _UNITS:
        raise ValueError(f"unsupported date part {part!r}")
    return part.upper()


def dateadd(part: str, amount: int | Column, value: Column | str) -> Column:
    """``value`` plus ``amount`` units; a month step clamps to the month's end.

    Works on dates and naive timestamps alike; NULL in gives NULL.
    """
    amount_col = amount if isinstance(amount, Column) else F.lit(amount)
    return F.timestamp_add(_unit(part), amount_col, _col(value))


def add_months_to_date(months: int, value: Column | str) -> Column:
    """Date plus whole months, clamped to the last day of the target month."""
    return F.add_months(_col(value), months)


def datediff(part: str, first: Column | str, second: Column | str) -> Column:
    """Whole ``part`` units elapsed from ``first`` to ``second``, toward zero.

    Unlike counting calendar boundaries, 4 days is 0 weeks and 1h01m is 61
    minutes.  Negative when ``second`` is earlier.
    """
    return F.timestamp_diff(_unit(part), _col(first), _col(second))


def date_trunc_naive(part: str, value: Column | str) -> Column:
    """Start of the ``part`` containing ``value`` as a naive timestamp."""
    return F.date_trunc(part.lower(), _col(value)).cast("timestamp_ntz")


def last_day_of(part: str, value: Column | str) -> Column:
    """Last calendar date of the month, quarter or year holding ``value``."""
    value = _col(value).cast("date")
    part = part.lower()
    if part == "month":
        return F.last_day(value)
    if part in ("quarter", "year"):
        start = F.trunc(value, part)
        months = 3 if part == "quarter" else 12
        return F.date_sub(F.add_months(start, months), 1)
    raise ValueError(f"unsupported date part {part!r}")


def intervals_between(part: str, start: Column | str, end: Column | str) -> Column:
    """Number of whole periods from ``start`` to ``end`` (dates or timestamps)."""
    return F.timestamp_diff(_unit(part), _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def local_now() -> Column:
    """The session's local wall time, zone-naive."""
    return F.localtimestamp()


def utc_now() -> Column:
    """The current UTC wall time, zone-naive."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())


def naive_ts(value) -> Column:
    """A zone-naive timestamp literal.

    Built from text, so its wall-clock value never depends on the session or
    process time zone (a plain Python datetime literal is zoned).  Dates and
    Columns pass through unchanged.
    """
    import datetime as _dt
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value)
