"""Scalar column expressions shared by the jobs.

All are built from Spark's own functions, so they compile into whole-stage code generation and no
row ever enters a Python worker.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MIB = 1048576.0
BYTES_PER_GIB = 1073741824.0


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd(d: date) -> int:
    """A date as the integer yyyyMMdd."""
    return d.year * 10000 + d.month * 100 + d.day


def batch_bounds(start: date, end: date) -> tuple[int, int]:
    """Inclusive ``batchno`` bounds (yyyyMMddHHmm) of the days ``start`` to ``end``.

    Comparing the raw column with two literals lets the range reach the Parquet reader; a cast or a
    substring around the column would hide it.
    """
    return yyyymmdd(start) * 10000, yyyymmdd(end) * 10000 + 2359


def batch_day(c) -> Column:
    """Day of a 12-digit ``batchno`` already known to hold a real date, by integer arithmetic."""
    b = col_(c)
    return F.make_date(
        (b / F.lit(100000000)).cast("int"),
        ((b / F.lit(1000000)).cast("bigint") % 100).cast("int"),
        ((b / F.lit(10000)).cast("bigint") % 100).cast("int"),
    )


def batch_day_checked(c) -> Column:
    """Day in the first 8 digits of a 12-digit ``batchno``; null for other lengths or impossible dates."""
    text = col_(c).cast("string")
    return F.when(
        (F.length(text) == 12) & text.rlike("^[0-9]{12}$"),
        F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd"),
    )


def epoch_day(c) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_(c) / F.lit(86400)).cast("int"))


def bytes_to_gib(c) -> Column:
    return col_(c) / F.lit(BYTES_PER_GIB)


def bytes_to_mib(c) -> Column:
    return col_(c) / F.lit(BYTES_PER_MIB)


def zero_filled_bytes(ul="l4_ul_throughput", dw="l4_dw_throughput") -> Column:
    """Uplink plus downlink bytes with a missing side read as zero."""
    return F.coalesce(col_(ul), F.lit(0.0)) + F.coalesce(col_(dw), F.lit(0.0))


def both_sides_bytes(ul="l4_ul_throughput", dw="l4_dw_throughput") -> Column:
    """Uplink plus downlink bytes; null when either side is missing, so such a record adds nothing to a sum."""
    return col_(ul) + col_(dw)


def percent(numerator, denominator, places: int = 2) -> Column:
    """``round(100 * numerator / denominator, places)`` as double; null when the denominator is 0 or null.

    Counts and money are exact decimals of 2 places here; the quotient then keeps 10 places before the
    final half-away-from-zero rounding, so no binary fraction decides a tie.
    """
    num = col_(numerator).cast("decimal(24,2)") * F.lit(100)
    den = col_(denominator).cast("decimal(24,2)")
    return F.round(F.try_divide(num, den), places).cast("double")


def ratio(numerator, denominator) -> Column:
    """Unrounded fraction as double; null when the denominator is 0 or null."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_(c), "month")


def weekday_num(c) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(col_(c)) + 1).cast("int")


def weekday_name(c) -> Column:
    """English three-letter weekday name, e.g. 'Mon'."""
    return F.date_format(col_(c), "EEE")


def week_start(c) -> Column:
    """The Monday of the week of a date."""
    return F.date_trunc("week", col_(c)).cast("date")


def after_time_of_day(c, hour: int, minute: int, second: int = 0) -> Column:
    """True when a wall-clock timestamp's time of day is strictly later than hour:minute:second."""
    ts = col_(c)
    cutoff = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(hour), F.lit(minute), F.lit(second)
    )
    return ts > cutoff


def decode(c, labels: dict, default=None) -> Column:
    """Map codes to labels by exact match, like SQL CASE; ``default`` (null if None) otherwise."""
    expr = None
    for code, label in labels.items():
        cond = col_(c) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
