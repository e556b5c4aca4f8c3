import datetime as dt

import pytest

from kpiforge.rollout import attendance, jobs
from kpiforge.rollout.milestones import rollout_milestones, stage_pivot
from reference_check import assert_same_rows


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rollout_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, jobs.REFERENCE_SQL[name])


def test_milestones_round_trip(spark, sf001):
    from kpiforge.sources.tables import Tables

    sites = Tables(spark, sf001)["sites"].drop("pre_plan_start", "pre_plan_end", "pre_actual_start", "pre_actual_end")
    back = stage_pivot(rollout_milestones(sites)).select(*sites.columns)
    assert back.exceptAll(sites).count() == 0
    assert sites.exceptAll(back).count() == 0


def clock_rows(spark, rows):
    return spark.createDataFrame(
        rows, "company string, account string, name string, site_name string, clock_time timestamp_ntz, direction string"
    )


def test_late_arrival_cutoff_and_rate(spark):
    t = dt.datetime
    clock = clock_rows(spark, [
        ("C1", "A1", "Tech 1", "S1", t(2024, 1, 2, 9, 30, 0), "Clock in"),
        ("C1", "A2", "Tech 2", "S1", t(2024, 1, 2, 9, 30, 1), "clock IN"),
        ("C1", "A3", "Tech 3", "S1", t(2024, 1, 2, 17, 0, 0), "Clock out"),
    ])
    late = {r["name"]: r["is_late"] for r in attendance.late_arrivals(attendance.daily(clock)).collect()}
    assert late == {"Tech 1": False, "Tech 2": True, "Tech 3": None}
    rate = attendance.punctuality_rate(attendance.late_arrivals(attendance.daily(clock))).collect()
    assert [(r["company"], r["punctuality_rate"]) for r in rate] == [("C1", 0.5)]


def test_active_technicians_count_names(spark):
    t = dt.datetime
    clock = clock_rows(spark, [
        ("C1", "A1", "Same Name", "S1", t(2024, 1, 2, 8, 0), "Clock in"),
        ("C1", "A2", "Same Name", "S2", t(2024, 1, 2, 8, 5), "Clock in"),
        ("C1", "A3", None, "S2", t(2024, 1, 2, 8, 6), "Clock in"),
        ("C1", "A4", "Other", "S2", t(2024, 1, 2, 8, 7), "Clock in"),
        ("C1", "A5", "Leaver", "S2", t(2024, 1, 2, 18, 7), "Clock out"),
    ])
    rows = attendance.active_technicians(clock).collect()
    assert [(r["day"], r["technicians"]) for r in rows] == [(dt.date(2024, 1, 2), 2)]


def test_first_in_last_out_do_not_pair_across_midnight(spark):
    t = dt.datetime
    clock = clock_rows(spark, [
        ("C1", "A1", "Tech 1", "S1", t(2024, 1, 2, 22, 0), "Clock in"),
        ("C1", "A1", "Tech 1", "S1", t(2024, 1, 3, 6, 0), "Clock out"),
        ("C1", "A1", "Tech 1", "S1", t(2024, 1, 3, 8, 0), "Clock in"),
        ("C1", "A1", "Tech 1", "S1", t(2024, 1, 3, 7, 0), "Clock in"),
    ])
    got = {r["day"]: (r["first_in"], r["last_out"]) for r in attendance.daily(clock).collect()}
    assert got == {
        dt.date(2024, 1, 2): (t(2024, 1, 2, 22, 0), None),
        dt.date(2024, 1, 3): (t(2024, 1, 3, 7, 0), t(2024, 1, 3, 6, 0)),
    }


def milestone_rows(spark, rows):
    """(site, stage, plan date, actual date) rows in the long milestone layout."""
    return spark.createDataFrame(
        [(site, 2, stage, plan, actual) for site, stage, plan, actual in rows],
        "site_id string, stage_order int, stage string, plan_date date, actual_date date",
    )


def test_unplanned_done_milestone_counts_as_planned_and_done_but_not_on_time(spark):
    from kpiforge.rollout import milestones as m

    d = dt.date
    ms = milestone_rows(spark, [
        ("S1", "Swap", None, d(2024, 1, 10)),
        ("S2", "Swap", d(2024, 1, 12), d(2024, 1, 12)),
        ("S3", "Swap", d(2024, 1, 12), d(2024, 1, 13)),
    ])
    assert m.plan_count(ms).first()["planned_sites"] == 3
    assert m.actual_count(ms).first()["done_sites"] == 3
    assert m.on_time_rate(ms).first()["on_time_rate"] == 1 / 3


def test_delayed_sites_are_planned_strictly_before_the_report_date(spark):
    from kpiforge.rollout import milestones as m

    d = dt.date
    ms = milestone_rows(spark, [
        ("S1", "Swap", d(2024, 2, 14), None),
        ("S2", "Swap", d(2024, 2, 15), None),
        ("S3", "Swap", d(2024, 2, 1), d(2024, 2, 2)),
    ])
    got = [(r["site_id"], r["days_delayed"]) for r in m.delayed_sites(ms, d(2024, 2, 15)).collect()]
    assert got == [("S1", 1)]


def test_days_without_a_date_are_left_out(spark):
    # made-up scans, one without a time
    clock = clock_rows(spark, [("C", "A1", "Tech 1", "S1", dt.datetime(2024, 1, 2, 9), "Clock in"), ("C", "A2", "Tech 2", "S1", None, "Clock in")])
    assert [tuple(r) for r in attendance.active_technicians(clock).collect()] == [(dt.date(2024, 1, 2), 1)]
    teams = spark.createDataFrame([(dt.date(2024, 1, 2), 4), (None, 40)], "team_date date, qty_teams int")
    assert attendance.avg_teams(teams).first()[0] == 4.0


def test_summary_counts_later_swaps_as_pending(spark):
    from kpiforge.rollout.summary import executive_summary

    d = dt.date
    ms = spark.createDataFrame(
        [("S1", 2, "Swap", d(2024, 3, 1), d(2024, 3, 1)), ("S2", 2, "Swap", d(2024, 3, 1), d(2024, 5, 1)), ("S3", 2, "Swap", d(2024, 3, 1), None)],
        "site_id string, stage_order int, stage string, plan_date date, actual_date date",
    )
    clock = clock_rows(spark, [("C", "A1", "Tech 1", "S1", dt.datetime(2024, 1, 2, 9), "Clock in")])
    teams = spark.createDataFrame([(d(2024, 1, 2), 4)], "team_date date, qty_teams int")
    row = executive_summary(ms, clock, teams, d(2024, 4, 1)).first()
    assert (row["pending_swaps"], row["planned_swaps"]) == (2, 3)
