"""Scalar column expressions.

All of them are plain Spark expressions, so they stay inside whole-stage
code generation. Timestamps are wall-clock values without a zone
(``timestamp_ntz``); the arithmetic here never goes through the session time
zone, so results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MICROS_PER_HOUR",
    "month_start",
    "next_month_start",
    "month_bounds",
    "lookback_bounds",
    "hour_key",
    "hour_key_of",
    "ym_of_key",
    "day_of_key",
    "month_label",
    "shift_type",
    "weekday_name",
    "first_of_month",
    "epoch_micros",
    "from_epoch_micros",
    "elapsed_micros",
    "elapsed_hours",
    "minute_boundaries",
    "int_div",
    "round_half_even_2",
    "ratio_1dp",
    "days_in_month",
]

MICROS_PER_HOUR = 3_600_000_000
_EPOCH = "1970-01-01 00:00:00"


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def month_start(month: str | dt.date) -> dt.date:
    """First day of the month named by ``'yyyy-MM'``, ``'yyyy-MM-dd'`` or a date."""
    if isinstance(month, dt.date):
        return month.replace(day=1)
    parts = str(month).strip().split("-")
    return dt.date(int(parts[0]), int(parts[1]), 1)


def next_month_start(month: str | dt.date) -> dt.date:
    first = month_start(month)
    return dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)


def month_bounds(month: str | dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(first day, last day, first day of the next month) of a month."""
    first = month_start(month)
    nxt = next_month_start(first)
    return first, nxt - dt.timedelta(days=1), nxt


def _add_months(day: dt.date, n: int) -> dt.date:
    idx = day.year * 12 + day.month - 1 + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def previous_month(as_of: str | dt.date | None = None) -> dt.date:
    """First day of the calendar month before ``as_of``, which defaults to today."""
    return _add_months(month_start(as_of or dt.date.today()), -1)


def lookback_bounds(as_of: str | dt.date, months_back: int = 3) -> tuple[int, int]:
    """Hour-key bounds ``[start, end)`` of the indicator lookback.

    The window starts at hour 00 of the month ``months_back`` months before the
    month of ``as_of`` and ends before hour 00 of the month after it, so it
    covers ``months_back`` whole months plus the current one.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    first = as_of.replace(day=1)
    start = _add_months(first, -months_back)
    end = _add_months(first, 1)
    return (start.year * 1000000 + start.month * 10000 + start.day * 100,
            end.year * 1000000 + end.month * 10000 + end.day * 100)


def hour_key(year: int, month: int, day: int = 1, hour: int = 0) -> int:
    return year * 1000000 + month * 10000 + day * 100 + hour


def hour_key_of(ts: Column) -> Column:
    """``yyyyMMddHH`` integer of a timestamp."""
    return (F.year(ts) * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100 + F.hour(ts)).cast("int")


def ym_of_key(key: Column) -> Column:
    """Year and month (``yyyyMM``) of an hour key: ``key div 10000``."""
    return _trunc_div(key.cast("long"), F.lit(10000)).cast("int")


def day_of_key(key: Column) -> Column:
    """``yyyyMMdd`` of an hour key: ``key div 100``."""
    return _trunc_div(key.cast("long"), F.lit(100)).cast("int")


def month_label(ym: Column) -> Column:
    """``yyyyMM`` integer to the ``'yyyy-MM'`` label of the report."""
    s = ym.cast("string")
    return F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2))


def shift_type(start: Column) -> Column:
    """``'AM'`` for a start before noon, else ``'PM'``."""
    return F.when(F.hour(start) < 12, F.lit("AM")).otherwise(F.lit("PM"))


def weekday_name(ts: Column) -> Column:
    """Full English day name."""
    return F.date_format(ts, "EEEE")


def first_of_month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, _epoch())


def elapsed_micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def _floor_minute(ts: Column) -> Column:
    us = epoch_micros(ts)
    return (us - F.pmod(us, F.lit(60_000_000))) / F.lit(60_000_000)


def minute_boundaries(start: Column, end: Column) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end``.

    ``08:00:59 -> 08:01:00`` counts 1 and ``08:00:00 -> 08:00:59`` counts 0.
    """
    return (_floor_minute(end) - _floor_minute(start)).cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; NULL for a zero divisor."""
    return F.when(b.cast("long") != 0, _trunc_div(a.cast("long"), b.cast("long")))


def _trunc_div(a: Column, b: Column) -> Column:
    q = F.abs(a) - F.pmod(F.abs(a), F.abs(b))
    return (F.signum(a) * F.signum(b) * (q / F.abs(b))).cast("long")


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 places, halves to even on the scaled value."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def ratio_1dp(num: Column, den: Column) -> Column:
    """``num / den`` rounded to 1 place, halves away from zero, as ``decimal(9,1)``.

    Integer arithmetic keeps it exact: ``floor((20|a| + |b|) / (2|b|)) / 10``
    with the sign of the quotient. A zero or NULL divisor gives NULL.
    """
    a = num.cast("long")
    b = den.cast("long")
    absa, absb = F.abs(a), F.abs(b)
    tenths = ((F.lit(20) * absa + absb) - F.pmod(F.lit(20) * absa + absb, F.lit(2) * absb)) / (F.lit(2) * absb)
    signed = F.signum(a) * F.signum(b) * tenths
    return F.when(b != 0, (signed.cast("long").cast("decimal(20,0)") / F.lit(10)).cast("decimal(9,1)"))


def days_in_month(ts: Column) -> Column:
    return F.dayofmonth(F.last_day(F.to_date(ts)))
