"""Site replacement rollout: plan against actual milestone dates.

The rollout report is wide: one row per site with a plan and an actual date for each stage. It is
turned into one row per site and stage (``milestones``), so that every measure is a grouped,
conditional count over one long table instead of one hand-written measure per stage.
Ratios are unrounded; a zero denominator gives null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import month_start, ratio, week_start
from kpiforge.operators.quantiles import percentiles_by_group
from kpiforge.operators.relational import attach_scalars, running_total

# stage order, label and column prefix in the wide report
STAGES = [(1, "MOS", "mos"), (2, "Swap", "swap"), (3, "QC", "qc"), (4, "ATP", "atp"), (5, "Rev Logistic", "rev_logistic")]
MAIN_STAGES = ("MOS", "Swap", "QC", "ATP")

REPORT_DATE = date(2024, 2, 15)


def rollout_milestones(sites: DataFrame, stages=STAGES) -> DataFrame:
    """``site_id, stage_order, stage, plan_date, actual_date``; rows with both dates null are kept.

    ``inline`` of an array of structs is a narrow per-row expansion: no shuffle.
    """
    rows = F.array(*[
        F.struct(
            F.lit(order).cast("int").alias("stage_order"),
            F.lit(label).alias("stage"),
            F.col(f"{prefix}_plan_date").alias("plan_date"),
            F.col(f"{prefix}_actual_date").alias("actual_date"),
        )
        for order, label, prefix in stages
    ])
    return sites.select("site_id", F.inline(rows))


MILESTONES_CTE = """ms AS (
  SELECT site_id, 1 AS stage_order, 'MOS' AS stage, mos_plan_date AS plan_date, mos_actual_date AS actual_date FROM sites
  UNION ALL SELECT site_id, 2, 'Swap', swap_plan_date, swap_actual_date FROM sites
  UNION ALL SELECT site_id, 3, 'QC', qc_plan_date, qc_actual_date FROM sites
  UNION ALL SELECT site_id, 4, 'ATP', atp_plan_date, atp_actual_date FROM sites
  UNION ALL SELECT site_id, 5, 'Rev Logistic', rev_logistic_plan_date, rev_logistic_actual_date FROM sites)"""

MILESTONES_SQL = f"WITH {MILESTONES_CTE} SELECT site_id, CAST(stage_order AS INTEGER) AS stage_order, stage, plan_date, actual_date FROM ms"


def stage_pivot(ms: DataFrame, stages=STAGES) -> DataFrame:
    """The inverse of ``rollout_milestones``: back to one row per site with a column pair per stage."""
    aggs = []
    for order, _, prefix in stages:
        aggs.append(F.max(F.when(F.col("stage_order") == order, F.col("plan_date"))).alias(f"{prefix}_plan_date"))
        aggs.append(F.max(F.when(F.col("stage_order") == order, F.col("actual_date"))).alias(f"{prefix}_actual_date"))
    return ms.groupBy("site_id").agg(*aggs)


def _stages(ms: DataFrame, stages: Sequence[str] | None) -> DataFrame:
    return ms if stages is None else ms.where(F.col("stage").isin(list(stages)))


def plan_count(ms: DataFrame, period: tuple[date, date] | None = None) -> DataFrame:
    """Sites per stage dated by plan; without a period every row counts (no blank test)."""
    counted = F.count(F.lit(1)) if period is None else F.count_if(F.col("plan_date").between(*period))
    return ms.groupBy("stage").agg(counted.alias("planned_sites"))


PLAN_COUNT_SQL = f"WITH {MILESTONES_CTE} SELECT stage, count(*) AS planned_sites FROM ms GROUP BY stage"


def actual_count(ms: DataFrame, period: tuple[date, date] | None = None) -> DataFrame:
    """Sites per stage with an actual date (inside ``period`` when given)."""
    done = F.col("actual_date").isNotNull()
    if period is not None:
        done = done & F.col("actual_date").between(*period)
    return ms.groupBy("stage").agg(F.count_if(done).alias("done_sites"))


ACTUAL_COUNT_SQL = f"WITH {MILESTONES_CTE} SELECT stage, count(actual_date) AS done_sites FROM ms GROUP BY stage"


def stage_completion(ms: DataFrame, stages: Sequence[str] = MAIN_STAGES) -> DataFrame:
    """Done over planned per stage."""
    return _stages(ms, stages).groupBy("stage").agg(
        ratio(F.count("actual_date"), F.count(F.lit(1))).alias("completion")
    )


STAGE_COMPLETION_SQL = f"""WITH {MILESTONES_CTE}
SELECT stage, CAST(count(actual_date) AS DOUBLE) / count(*) AS completion FROM ms
WHERE stage IN ('MOS', 'Swap', 'QC', 'ATP') GROUP BY stage"""


def overall_progress(ms: DataFrame, stages: Sequence[str] = MAIN_STAGES, as_of: date | None = None) -> DataFrame:
    """Done over planned across ``stages``; with ``as_of``, only actual dates up to it count as done."""
    done = F.col("actual_date").isNotNull()
    if as_of is not None:
        done = done & (F.col("actual_date") <= F.lit(as_of))
    return _stages(ms, stages).agg(ratio(F.count_if(done), F.count(F.lit(1))).alias("overall_progress"))


OVERALL_PROGRESS_SQL = f"""WITH {MILESTONES_CTE}
SELECT CAST(count(actual_date) AS DOUBLE) / NULLIF(count(*), 0) AS overall_progress FROM ms
WHERE stage IN ('MOS', 'Swap', 'QC', 'ATP')"""


def pending_sites(ms: DataFrame, stage: str = "Swap") -> DataFrame:
    """Planned minus done for one stage (every site counts as planned)."""
    return ms.where(F.col("stage") == stage).agg(
        (F.count(F.lit(1)) - F.count("actual_date")).alias("pending_sites")
    )


PENDING_SITES_SQL = f"""WITH {MILESTONES_CTE}
SELECT count(*) - count(actual_date) AS pending_sites FROM ms WHERE stage = 'Swap'"""


def on_time(plan: str = "plan_date", actual: str = "actual_date") -> F.Column:
    """Done on or before plan; a blank plan or actual date is not on time."""
    return F.coalesce(F.col(actual) <= F.col(plan), F.lit(False))


def on_time_rate(ms: DataFrame, stage: str = "Swap") -> DataFrame:
    """Milestones done on or before plan over milestones done, for one stage."""
    return ms.where(F.col("stage") == stage).agg(
        ratio(F.count_if(on_time()), F.count("actual_date")).alias("on_time_rate")
    )


ON_TIME_RATE_SQL = f"""WITH {MILESTONES_CTE}
SELECT CAST(count(*) FILTER (WHERE actual_date <= plan_date) AS DOUBLE) / NULLIF(count(actual_date), 0) AS on_time_rate
FROM ms WHERE stage = 'Swap'"""


def overall_on_time_rate(ms: DataFrame, stages: Sequence[str] = MAIN_STAGES) -> DataFrame:
    """Milestones done on or before plan over milestones done, across ``stages``."""
    return _stages(ms, stages).agg(ratio(F.count_if(on_time()), F.count("actual_date")).alias("on_time_rate"))


OVERALL_ON_TIME_RATE_SQL = f"""WITH {MILESTONES_CTE}
SELECT CAST(count(*) FILTER (WHERE actual_date <= plan_date) AS DOUBLE) / NULLIF(count(actual_date), 0) AS on_time_rate
FROM ms WHERE stage IN ('MOS', 'Swap', 'QC', 'ATP')"""


def stage_lead_time(ms: DataFrame, stages: Sequence[str] = MAIN_STAGES) -> DataFrame:
    """Days from plan to actual completion per site and stage, with the stage's mean and median.

    Only milestones with both dates count; a negative lead time is a stage finished before plan.
    The stage statistics are aggregates over the completed milestones (the median exactly, from
    counts per whole number of days) and are joined back by stage.
    """
    done = _stages(ms, stages).where(F.col("plan_date").isNotNull() & F.col("actual_date").isNotNull()).select(
        "site_id", "stage_order", "stage", "plan_date", "actual_date",
        F.datediff("actual_date", "plan_date").alias("lead_days"),
    )
    means = done.groupBy("stage").agg(F.avg("lead_days").alias("stage_mean_lead_days"))
    medians = percentiles_by_group(done, ["stage"], "lead_days", [0.5], ["stage_median_lead_days"])
    # One row per stage, of which there are few, so the milestones are not shuffled by stage.
    return done.join(F.broadcast(means.join(medians, "stage")), "stage").select(
        "site_id", "stage_order", "stage", "plan_date", "actual_date", "lead_days",
        "stage_mean_lead_days", "stage_median_lead_days",
    )


STAGE_LEAD_TIME_SQL = f"""WITH {MILESTONES_CTE},
done AS (
  SELECT site_id, CAST(stage_order AS INTEGER) AS stage_order, stage, plan_date, actual_date,
         CAST(actual_date - plan_date AS INTEGER) AS lead_days
  FROM ms WHERE stage IN ('MOS', 'Swap', 'QC', 'ATP') AND plan_date IS NOT NULL AND actual_date IS NOT NULL),
st AS (
  SELECT stage, avg(lead_days) AS stage_mean_lead_days, quantile_cont(lead_days, 0.5) AS stage_median_lead_days
  FROM done GROUP BY stage)
SELECT d.site_id, d.stage_order, d.stage, d.plan_date, d.actual_date, d.lead_days,
       st.stage_mean_lead_days, st.stage_median_lead_days
FROM done d JOIN st ON st.stage = d.stage"""


def stage_share(ms: DataFrame, stages: Sequence[str] = MAIN_STAGES) -> DataFrame:
    """Done milestones per stage and their share of all done milestones of ``stages``.

    The total is a one-row aggregate of the per-stage rows, broadcast back to them.
    """
    done = _stages(ms, stages).groupBy("stage").agg(F.count("actual_date").alias("done"))
    total = done.agg(F.sum("done").alias("_total"))
    return attach_scalars(done, total).select("stage", "done", ratio(F.col("done"), F.col("_total")).alias("share"))


STAGE_SHARE_SQL = f"""WITH {MILESTONES_CTE},
d AS (SELECT stage, count(actual_date) AS done FROM ms WHERE stage IN ('MOS', 'Swap', 'QC', 'ATP') GROUP BY stage)
SELECT stage, done, CAST(done AS DOUBLE) / NULLIF(sum(done) OVER (), 0) AS share FROM d"""


def delayed_sites(ms: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Milestones planned strictly before ``as_of`` without an actual date, with days of delay."""
    return ms.where((F.col("plan_date") < F.lit(as_of)) & F.col("actual_date").isNull()).select(
        "site_id", "stage", "plan_date", F.datediff(F.lit(as_of), F.col("plan_date")).cast("int").alias("days_delayed")
    )


DELAYED_SITES_SQL = f"""WITH {MILESTONES_CTE}
SELECT site_id, stage, plan_date, CAST(DATE '2024-02-15' - plan_date AS INTEGER) AS days_delayed
FROM ms WHERE plan_date < DATE '2024-02-15' AND actual_date IS NULL"""


def on_time_sites(ms: DataFrame) -> DataFrame:
    """Per site and stage, whether the milestone was done on or before its plan date."""
    return ms.select("site_id", "stage", on_time().alias("on_time"))


ON_TIME_SITES_SQL = f"""WITH {MILESTONES_CTE}
SELECT site_id, stage, coalesce(actual_date <= plan_date, false) AS on_time FROM ms"""


def milestone_trend(ms: DataFrame, stages: Sequence[str] = MAIN_STAGES) -> DataFrame:
    """Weekly (Monday) planned and actual counts per stage, plain and cumulative.

    Each date role is reduced to (stage, week) counts first; the running sums then window over one
    partition per stage holding one row per week.
    """
    scoped = _stages(ms, stages)
    planned = scoped.where(F.col("plan_date").isNotNull()).select(
        "stage", week_start("plan_date").alias("week"), F.lit(1).alias("_p"), F.lit(0).alias("_a")
    )
    actual = scoped.where(F.col("actual_date").isNotNull()).select(
        "stage", week_start("actual_date").alias("week"), F.lit(0).alias("_p"), F.lit(1).alias("_a")
    )
    weekly = planned.unionByName(actual).groupBy("stage", "week").agg(
        F.sum("_p").cast("bigint").alias("planned"), F.sum("_a").cast("bigint").alias("actual")
    )
    weekly = running_total(weekly, "planned", "cum_planned", ["week"], ["stage"])
    weekly = running_total(weekly, "actual", "cum_actual", ["week"], ["stage"])
    return weekly.select(
        "stage", "week", "planned", "actual",
        F.col("cum_planned").cast("bigint"), F.col("cum_actual").cast("bigint"),
    )


MILESTONE_TREND_SQL = f"""WITH {MILESTONES_CTE},
e AS (SELECT stage, CAST(date_trunc('week', plan_date) AS DATE) AS week, 1 AS p, 0 AS a FROM ms
      WHERE plan_date IS NOT NULL AND stage IN ('MOS', 'Swap', 'QC', 'ATP')
      UNION ALL
      SELECT stage, CAST(date_trunc('week', actual_date) AS DATE), 0, 1 FROM ms
      WHERE actual_date IS NOT NULL AND stage IN ('MOS', 'Swap', 'QC', 'ATP')),
w AS (SELECT stage, week, CAST(sum(p) AS BIGINT) AS planned, CAST(sum(a) AS BIGINT) AS actual FROM e GROUP BY stage, week)
SELECT stage, week, planned, actual,
       CAST(sum(planned) OVER (PARTITION BY stage ORDER BY week) AS BIGINT) AS cum_planned,
       CAST(sum(actual) OVER (PARTITION BY stage ORDER BY week) AS BIGINT) AS cum_actual
FROM w"""


def progress_with_weekly_change(ms: DataFrame, as_of: date, stages: Sequence[str] = MAIN_STAGES) -> DataFrame:
    """One row: progress counting actual dates up to ``as_of``, and its change in percentage points
    against a week earlier."""
    week_before = as_of - timedelta(days=7)
    scoped = _stages(ms, stages)
    done_now = F.col("actual_date").isNotNull() & (F.col("actual_date") <= F.lit(as_of))
    done_before = F.col("actual_date").isNotNull() & (F.col("actual_date") <= F.lit(week_before))
    return scoped.agg(
        ratio(F.count_if(done_now), F.count(F.lit(1))).alias("progress"),
        ratio(F.count_if(done_before), F.count(F.lit(1))).alias("_before"),
    ).select("progress", ((F.col("progress") - F.col("_before")) * 100).alias("progress_change_pts"))


def period_counts(ms: DataFrame) -> DataFrame:
    """Sites planned, done and pending per stage and calendar month. A milestone counts as planned in the month of its
    plan date and as done in the month of its actual date, so pending sites may be negative."""
    dated = ms.select("stage", F.inline(F.array(
        F.struct(F.col("plan_date").alias("day"), F.lit(1).alias("planned"), F.lit(0).alias("done")),
        F.struct(F.col("actual_date").alias("day"), F.lit(0).alias("planned"), F.lit(1).alias("done")),
    ))).where(F.col("day").isNotNull())
    counts = dated.groupBy("stage", month_start("day").alias("month")).agg(
        F.sum("planned").alias("planned_sites"), F.sum("done").alias("done_sites")
    )
    return counts.select(
        "*", (F.col("planned_sites") - F.col("done_sites")).alias("pending_sites"),
        ratio(F.col("done_sites"), F.col("planned_sites")).alias("completion"),
    )


def preinstall_delay(sites: DataFrame) -> DataFrame:
    """Pre-installation per site: planned and actual days, delay at start and end (negative when early), and status."""
    return sites.select(
        "site_id",
        F.date_diff("pre_plan_end", "pre_plan_start").alias("planned_days"),
        F.date_diff("pre_actual_end", "pre_actual_start").alias("actual_days"),
        F.date_diff("pre_actual_start", "pre_plan_start").alias("start_delay"),
        F.date_diff("pre_actual_end", "pre_plan_end").alias("end_delay"),
        F.when(F.col("pre_actual_end").isNotNull(), "done").when(F.col("pre_actual_start").isNotNull(), "running")
        .otherwise("not started").alias("status"),
    )
