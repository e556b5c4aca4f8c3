"""Field technician attendance from clock scans.

Input ``clock``: one row per scan with ``company, account, name, site_name, clock_time`` (local
wall-clock ``timestamp_ntz``) and ``direction`` ('Clock in' or 'Clock out', compared ignoring
case). Input ``teams``: ``team_date, qty_teams`` per reported day.
Technicians are counted by name, as the report does, not by account; a null name is not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions import after_time_of_day, ratio, weekday_name, weekday_num

CLOCK_IN = "clock in"
CLOCK_OUT = "clock out"
LATE_AFTER = (9, 30, 0)
DAILY_KEYS = ["company", "account", "name", "site_name", "day"]


def is_direction(direction: str, col: str = "direction") -> F.Column:
    return F.lower(F.col(col)) == F.lit(direction)


def roster(clock: DataFrame) -> DataFrame:
    """Distinct ``company, account, name``."""
    return clock.select("company", "account", "name").distinct()


def company_headcount(roster_df: DataFrame) -> DataFrame:
    """Roster rows per company (no day dimension)."""
    return roster_df.groupBy("company").agg(F.count(F.lit(1)).alias("technicians"))


def daily(clock: DataFrame) -> DataFrame:
    """First clock-in and last clock-out per technician, site and calendar day; shifts are not paired
    across midnight."""
    return clock.groupBy(
        "company", "account", "name", "site_name", F.to_date("clock_time").alias("day")
    ).agg(
        F.min(F.when(is_direction(CLOCK_IN), F.col("clock_time"))).alias("first_in"),
        F.max(F.when(is_direction(CLOCK_OUT), F.col("clock_time"))).alias("last_out"),
    )


def late_arrivals(daily_df: DataFrame, cutoff: tuple[int, int, int] = LATE_AFTER) -> DataFrame:
    """``is_late`` when the first clock-in's time of day is after the cutoff (the cutoff itself is on
    time); null without a clock-in."""
    return daily_df.select(*DAILY_KEYS, "first_in", after_time_of_day("first_in", *cutoff).alias("is_late"))


def punctuality_rate(late: DataFrame, by: str = "company") -> DataFrame:
    """On-time first clock-ins over rows with a clock-in, per ``by``."""
    return (
        late.where(F.col("is_late").isNotNull())
        .groupBy(by)
        .agg(ratio(F.count_if(~F.col("is_late")), F.count("is_late")).alias("punctuality_rate"))
    )


def active_technicians(clock: DataFrame) -> DataFrame:
    """Distinct names with a clock-in, per calendar day; scans without a time belong to no day."""
    return (
        clock.where(is_direction(CLOCK_IN) & F.col("clock_time").isNotNull())
        .groupBy(F.to_date("clock_time").alias("day"))
        .agg(F.count_distinct("name").alias("technicians"))
    )


def by_weekday(clock: DataFrame) -> DataFrame:
    """Distinct names over all scans (in or out) per weekday, across all weeks."""
    day = F.to_date("clock_time")
    return (
        clock.where(F.col("clock_time").isNotNull())
        .groupBy(weekday_name(day).alias("weekday"), weekday_num(day).alias("weekday_num"))
        .agg(F.count_distinct("name").alias("technicians"))
    )


def avg_teams(teams: DataFrame) -> DataFrame:
    """Mean teams over reported days; missing days are not zeros, and a count without a day is no report."""
    return teams.where(F.col("team_date").isNotNull()).agg(F.avg("qty_teams").cast("double").alias("avg_teams"))


def site_visits(clock: DataFrame, max_hours: int = 24) -> DataFrame:
    """One row per clock-in at a site, with the clock-out that ends the visit and the hours between them.

    The next scan of the account at the site ends the visit if it is a clock-out at most ``max_hours`` later, also
    across midnight; otherwise the visit stays open. Repeated scans count once, and a clock-out comes before a clock-in
    of the same moment.
    """
    scans = (
        clock.where(F.col("site_name").isNotNull() & F.col("clock_time").isNotNull())
        .select("account", "site_name", "clock_time", F.lower("direction").alias("direction"))
        .where(F.col("direction").isin(CLOCK_IN, CLOCK_OUT)).distinct()
    )
    in_order = Window.partitionBy("account", "site_name").orderBy("clock_time", F.desc("direction"))
    following = F.lead(F.struct("clock_time", "direction")).over(in_order)
    hours = F.timestamp_diff("MICROSECOND", F.col("clock_time"), F.col("next.clock_time")) / F.lit(3_600_000_000.0)
    ends = (F.col("next.direction") == CLOCK_OUT) & (hours <= max_hours)
    return scans.withColumn("next", following).where(F.col("direction") == CLOCK_IN).select(
        "account", "site_name", F.col("clock_time").alias("clock_in"),
        F.when(ends, F.col("next.clock_time")).alias("clock_out"), F.when(ends, hours).alias("hours"),
    )
