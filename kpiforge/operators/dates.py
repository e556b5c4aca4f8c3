"""Generated calendars, used as the date dimension of reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import weekday_name, weekday_num


#: The levels a date rolls up to.
LEVELS = ("month", "quarter", "year")


def calendar_table(df: DataFrame, date_col: str) -> DataFrame:
    """One row per day of the whole years that the dates of ``df[date_col]`` touch, with year, month number, month name,
    quarter ('Q1'..'Q4'), weekday name and ISO weekday number (Monday 1). Without dates there are no rows.

    The days come from a one-row aggregate of the bounds, so the calendar never depends on which days have data."""
    bounds = df.agg(F.min(F.to_date(date_col)).alias("_lo"), F.max(F.to_date(date_col)).alias("_hi"))
    last = F.make_date(F.year("_hi"), F.lit(12), F.lit(31))
    days = bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence(F.trunc("_lo", "year"), last)).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month_number"),
        F.date_format("date", "MMMM").alias("month"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        weekday_name("date").alias("weekday"),
        weekday_num("date").alias("weekday_num"),
    )


def by_level(c, levels: Sequence[str] = LEVELS) -> Column:
    """An array of the periods a date lies in: structs of ``level`` and ``period``, the period's first day."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.trunc(c, level).alias("period")) for level in levels])
