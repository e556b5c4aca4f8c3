"""Rollout milestones together with the people in the field: which subcontractors are behind, and the report week by week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import after_time_of_day, ratio, week_start
from kpiforge.operators.relational import attach_scalars, running_total
from kpiforge.rollout.attendance import CLOCK_IN, DAILY_KEYS, LATE_AFTER, is_direction
from kpiforge.rollout.milestones import MAIN_STAGES, MILESTONES_CTE, REPORT_DATE, delayed_sites


def teams_behind(ms: DataFrame, clock: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Overdue milestones at the sites where each subcontractor works: ``company, sites, behind_sites, overdue_milestones,
    behind_share, max_days_delayed``.

    Companies and sites are linked by the scans at the site, each pair once however many scans there are. A site where several
    companies work counts fully for each of them. Site names are matched ignoring case; scans at other places count nowhere."""
    overdue = delayed_sites(ms, as_of).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("overdue"), F.max("days_delayed").alias("days")
    )
    sites = ms.select("site_id").distinct().join(overdue, "site_id", "left").withColumn("_name", F.lower("site_id"))
    works_at = clock.where(F.col("company").isNotNull()).select("company", F.lower("site_name").alias("_name")).distinct()
    return works_at.join(sites, "_name").groupBy("company").agg(
        F.count(F.lit(1)).alias("sites"), F.count("overdue").alias("behind_sites"),
        F.coalesce(F.sum("overdue"), F.lit(0)).alias("overdue_milestones"),
        ratio(F.count("overdue"), F.count(F.lit(1))).alias("behind_share"), F.max("days").alias("max_days_delayed"),
    )


TEAMS_BEHIND_SQL = f"""WITH {MILESTONES_CTE},
overdue AS (SELECT site_id, CAST(DATE '2024-02-15' - plan_date AS INTEGER) AS days
            FROM ms WHERE plan_date < DATE '2024-02-15' AND actual_date IS NULL),
works AS (SELECT DISTINCT c.company, s.site_id FROM clock_scans c JOIN sites s ON lower(s.site_id) = lower(c.site_name)
          WHERE c.company IS NOT NULL)
SELECT w.company, count(DISTINCT w.site_id) AS sites, count(DISTINCT o.site_id) AS behind_sites, count(o.site_id) AS overdue_milestones,
       count(DISTINCT o.site_id) / CAST(count(DISTINCT w.site_id) AS DOUBLE) AS behind_share, max(o.days) AS max_days_delayed
FROM works w LEFT JOIN overdue o ON o.site_id = w.site_id GROUP BY w.company"""


def weekly_report(ms: DataFrame, clock: DataFrame, teams: DataFrame) -> DataFrame:
    """The whole rollout report per week (its Monday): ``planned`` and ``done`` milestones of the main stages, ``progress`` and
    ``pending_swaps`` at the week's end, ``technicians`` and ``companies`` that clocked in, ``punctuality_rate`` of first
    clock-ins, and ``avg_teams`` deployed.

    ``clock`` has the scans and ``teams`` one row per reported ``day`` with ``qty_teams``. Every source is reduced to one row
    per week before these meet, so the running sums see no more rows than there are weeks."""
    main = ms.where(F.col("stage").isin(list(MAIN_STAGES)))
    swap = (F.col("stage") == "Swap").cast("int")
    event = lambda day, planned, done, swapped: F.struct(
        F.col(day).alias("day"), F.lit(planned).alias("planned"), F.lit(done).alias("done"), swapped.alias("swapped")
    )
    moved = (
        main.select(F.inline(F.array(event("plan_date", 1, 0, F.lit(0)), event("actual_date", 0, 1, swap))))
        .where(F.col("day").isNotNull()).groupBy(week_start("day").alias("week"))
        .agg(*[F.sum(c).alias(c) for c in ("planned", "done", "swapped")])
    )
    first_in = (
        clock.where(is_direction(CLOCK_IN) & F.col("clock_time").isNotNull())
        .groupBy(*DAILY_KEYS[:-1], F.to_date("clock_time").alias("day")).agg(F.min("clock_time").alias("first_in"))
    )
    people = first_in.groupBy(week_start("day").alias("week")).agg(
        F.count_distinct("name").alias("technicians"), F.count_distinct("company").alias("companies"),
        ratio(F.count_if(~after_time_of_day("first_in", *LATE_AFTER)), F.count(F.lit(1))).alias("punctuality_rate"),
    )
    deployed = teams.where(F.col("day").isNotNull()).groupBy(week_start("day").alias("week")).agg(F.avg("qty_teams").alias("avg_teams"))
    counts, others = ("planned", "done", "swapped", "technicians", "companies"), ("punctuality_rate", "avg_teams")
    weekly = moved.unionByName(people, allowMissingColumns=True).unionByName(deployed, allowMissingColumns=True)
    weekly = weekly.groupBy("week").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts], *[F.max(c).alias(c) for c in others]
    )
    weekly = running_total(running_total(weekly, "done", "_done", ["week"]), "swapped", "_swapped", ["week"])
    totals = main.agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("stage") == "Swap").alias("_swaps"))
    return attach_scalars(weekly, totals).select(
        "week", "planned", "done", ratio("_done", "_all").alias("progress"), (F.col("_swaps") - F.col("_swapped")).alias("pending_swaps"),
        "technicians", "companies", *others,
    )


WEEKLY_REPORT_SQL = f"""WITH {MILESTONES_CTE},
main AS (SELECT * FROM ms WHERE stage IN ('MOS', 'Swap', 'QC', 'ATP')),
ins AS (SELECT company, account, name, site_name, CAST(clock_time AS DATE) AS day, min(clock_time) AS first_in
        FROM clock_scans WHERE lower(direction) = 'clock in' AND clock_time IS NOT NULL GROUP BY ALL),
weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week
  FROM (SELECT plan_date AS day FROM main UNION ALL SELECT actual_date FROM main UNION ALL SELECT day FROM ins
        UNION ALL SELECT day FROM team_counts) d WHERE day IS NOT NULL)
SELECT w.week,
  (SELECT count(*) FROM main WHERE date_trunc('week', plan_date) = w.week) AS planned,
  (SELECT count(*) FROM main WHERE date_trunc('week', actual_date) = w.week) AS done,
  (SELECT count(*) FILTER (WHERE actual_date < w.week + 7) / CAST(count(*) AS DOUBLE) FROM main) AS progress,
  (SELECT count(*) FILTER (WHERE actual_date IS NULL OR actual_date >= w.week + 7) FROM main WHERE stage = 'Swap') AS pending_swaps,
  (SELECT count(DISTINCT name) FROM ins WHERE date_trunc('week', day) = w.week) AS technicians,
  (SELECT count(DISTINCT company) FROM ins WHERE date_trunc('week', day) = w.week) AS companies,
  (SELECT count(*) FILTER (WHERE CAST(first_in AS TIME) <= TIME '09:30:00') / CAST(nullif(count(*), 0) AS DOUBLE)
   FROM ins WHERE date_trunc('week', day) = w.week) AS punctuality_rate,
  (SELECT avg(qty_teams) FROM team_counts WHERE date_trunc('week', day) = w.week) AS avg_teams
FROM weeks w"""
