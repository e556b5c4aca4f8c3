"""Subcontractors and the weekly rollout report, on made-up rows worked out by hand and against SQL over the test tables."""

import datetime as dt
import os

import pytest

from kpiforge.rollout import jobs, teams
from reference_check import assert_same_rows, data_root

D, T = dt.date, dt.datetime
REPORTS = {"behind": (jobs.rollout_teams_behind, teams.TEAMS_BEHIND_SQL), "weekly": (jobs.rollout_weekly_report, teams.WEEKLY_REPORT_SQL)}
CLOCK = "account string, name string, company string, site_name string, clock_time timestamp_ntz, direction string"


@pytest.fixture
def milestones_of(spark):
    return lambda rows: spark.createDataFrame(rows, "site_id string, stage string, plan_date date, actual_date date")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_reports_match_sql(spark, report, folder):
    job, sql = REPORTS[report]
    tables_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_a_shared_site_counts_for_both_companies(spark, milestones_of):
    """Repeated scans and scans at a depot change nothing; site names differ in case."""
    ms = milestones_of([
        ("S1", "MOS", D(2024, 2, 1), None), ("S1", "Swap", D(2024, 2, 10), None), ("S2", "MOS", D(2024, 2, 1), D(2024, 2, 9)), ("S3", "MOS", D(2024, 1, 1), None),
    ])
    scans = [("A", "s1"), ("A", "S1"), ("A", "S2"), ("B", "S1"), ("B", "S1"), ("B", "depot"), (None, "S3"), ("C", "S2"), ("D", None)]
    clock = spark.createDataFrame([("a", "n", c, s, None, "Clock in") for c, s in scans], CLOCK)
    assert sorted(map(tuple, teams.teams_behind(ms, clock).collect())) == [("A", 2, 1, 2, 0.5, 14), ("B", 1, 1, 2, 1.0, 14), ("C", 1, 0, 0, 0.0, None)]


def test_weekly_report(spark, milestones_of):
    first, second, third = D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 15)
    ms = milestones_of([
        ("S1", "Swap", D(2024, 1, 7), D(2024, 1, 8)), ("S2", "Swap", D(2024, 1, 8), None), ("S1", "ATP", None, D(2024, 1, 1)), ("S1", "Rev Logistic", D(2024, 3, 1), None),
    ])
    clock = spark.createDataFrame([
        ("a", "Ana", "X", "S1", T(2024, 1, 8, 9, 30), "Clock in"), ("a", "Ana", "X", "S1", T(2024, 1, 8, 12, 0), "clock IN"),
        ("b", None, "X", "S1", T(2024, 1, 9, 9, 30, 1), "Clock in"), ("c", "Cai", "Y", "S1", T(2024, 1, 2, 9, 0), "Clock out"),
    ], CLOCK)
    deployed = spark.createDataFrame([(D(2024, 1, 15), 4), (D(2024, 1, 16), None), (D(2024, 1, 17), 5), (None, 99)], "day date, qty_teams int")
    rows = sorted(map(tuple, teams.weekly_report(ms, clock, deployed).collect()))
    assert rows == [
        (first, 1, 1, 1 / 3, 2, 0, 0, None, None), (second, 1, 1, 2 / 3, 1, 1, 1, 0.5, None), (third, 0, 0, 2 / 3, 1, 0, 0, None, 4.5),
    ]
