"""Rollout milestone reports as jobs of ``(spark, tables_dir)`` over the wide ``sites`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.rollout import attendance, teams
from kpiforge.rollout import milestones as m
from kpiforge.sources.tables import Tables


def _ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.rollout_milestones(Tables(spark, tables_dir)["sites"])


def rollout_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ms(spark, tables_dir)


def rollout_plan_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.plan_count(_ms(spark, tables_dir))


def rollout_actual_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.actual_count(_ms(spark, tables_dir))


def rollout_stage_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stage_completion(_ms(spark, tables_dir))


def rollout_overall_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.overall_progress(_ms(spark, tables_dir))


def rollout_pending_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.pending_sites(_ms(spark, tables_dir))


def rollout_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.on_time_rate(_ms(spark, tables_dir))


def rollout_overall_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.overall_on_time_rate(_ms(spark, tables_dir))


def rollout_stage_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan-to-actual days per site and main stage, with each stage's mean and median."""
    return m.stage_lead_time(_ms(spark, tables_dir))


def rollout_stage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.stage_share(_ms(spark, tables_dir))


def rollout_delayed_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.delayed_sites(_ms(spark, tables_dir))


def rollout_on_time_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.on_time_sites(_ms(spark, tables_dir))


def rollout_milestone_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.milestone_trend(_ms(spark, tables_dir))


def rollout_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.period_counts(_ms(spark, tables_dir))


def rollout_preinstall_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.preinstall_delay(Tables(spark, tables_dir)["sites"])


def attendance_site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance.site_visits(Tables(spark, tables_dir)["clock_scans"])


def rollout_teams_behind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teams.teams_behind(_ms(spark, tables_dir), Tables(spark, tables_dir)["clock_scans"])


def rollout_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return teams.weekly_report(_ms(spark, tables_dir), t["clock_scans"], t["team_counts"])


# Reference SQL (DuckDB, over views named after the input tables) for the reports above.
REFERENCE_SQL = {
    "rollout_milestones": m.MILESTONES_SQL,
    "rollout_plan_count": m.PLAN_COUNT_SQL,
    "rollout_actual_count": m.ACTUAL_COUNT_SQL,
    "rollout_stage_completion": m.STAGE_COMPLETION_SQL,
    "rollout_overall_progress": m.OVERALL_PROGRESS_SQL,
    "rollout_pending_sites": m.PENDING_SITES_SQL,
    "rollout_on_time_rate": m.ON_TIME_RATE_SQL,
    "rollout_overall_on_time_rate": m.OVERALL_ON_TIME_RATE_SQL,
    "rollout_stage_lead_time": m.STAGE_LEAD_TIME_SQL,
    "rollout_stage_share": m.STAGE_SHARE_SQL,
    "rollout_delayed_sites": m.DELAYED_SITES_SQL,
    "rollout_on_time_sites": m.ON_TIME_SITES_SQL,
    "rollout_milestone_trend": m.MILESTONE_TREND_SQL,
}
