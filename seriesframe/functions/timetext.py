"""Time values: request text forms and Python-side bounds.

Request bounds are written ``ddMMyyyyHH:mm`` in UTC, or ``*`` for an open bound.
Parsing here is strict and independent of the session time zone: impossible dates
such as ``3102202600:00`` give null rather than rolling over.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesframe.functions.binary import col_of

# The request date form: day, month, year, hour, colon, minute.
REQUEST_DATE_PATTERN = r"^[0-9]{10}:[0-9]{2}\z"
OPEN_BOUND = "*"


def request_date_ms(c: Column | str) -> Column:
    """Epoch milliseconds of a ``ddMMyyyyHH:mm`` UTC text, or null when it is not a real date."""
    s = col_of(c)
    ts = F.try_make_timestamp(
        s.substr(5, 4).cast("int"),
        s.substr(3, 2).cast("int"),
        s.substr(1, 2).cast("int"),
        s.substr(9, 2).cast("int"),
        s.substr(12, 2).cast("int"),
        F.lit(0).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(s.rlike(REQUEST_DATE_PATTERN), F.unix_millis(ts))


def bound_is_valid(c: Column | str) -> Column:
    """A bound is exactly ``*`` or a real ``ddMMyyyyHH:mm`` date; null text is invalid."""
    s = col_of(c)
    return F.coalesce((s == OPEN_BOUND) | request_date_ms(s).isNotNull(), F.lit(False))


def bound_ms(c: Column | str) -> Column:
    """Milliseconds of a valid bound, null for ``*`` (open) or an invalid text."""
    s = col_of(c)
    return F.when(s != OPEN_BOUND, request_date_ms(s))


def to_epoch_ms(value) -> int | None:
    """Normalise a bound given as epoch ms, a datetime (naive means UTC) or ISO text."""
    if value is None:
        return None
    if isinstance(value, bool):
        raise TypeError("a time bound cannot be a boolean")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        if value == OPEN_BOUND:
            return None
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000
    raise TypeError(f"unsupported time bound: {value!r}")


def utc_day(ts_ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond time, as a DATE, whatever the session zone."""
    return F.date_from_unix_date(F.floor(col_of(ts_ms) / 86_400_000).cast("int"))
