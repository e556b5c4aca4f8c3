"""Reports by month, and visits on site, on a few made-up rows with answers worked out by hand."""

import datetime as dt

from kpiforge.banking.measures import monthly_movements
from kpiforge.rollout.attendance import site_visits
from kpiforge.rollout.milestones import period_counts, preinstall_delay

D, T = dt.date, dt.datetime


def test_monthly_movements(spark):
    clients = spark.createDataFrame([(1, D(2024, 1, 5)), (2, D(2024, 4, 1)), (3, None)], "cliente_id long, fecha_alta date")
    holdings = spark.createDataFrame(
        [(1, D(2024, 1, 9), None), (2, D(2024, 1, 31), D(2024, 3, 1)), (3, D(2024, 3, 2), D(2024, 3, 2)), (4, D(2024, 4, 30), None)],
        "cartera_id long, fecha_apertura date, fecha_cierre date",
    )
    moves = spark.createDataFrame([(1, D(2024, 2, 29)), (1, D(2024, 2, 29)), (2, D(2024, 4, 1))], "transaccion_id long, fecha date")
    assert sorted(tuple(r) for r in monthly_movements(clients, holdings, moves).collect()) == [
        (D(2024, 1, 1), 0, 2, 0, 1, 2), (D(2024, 2, 1), 2, 0, 0, 0, 2), (D(2024, 3, 1), 0, 1, 2, 0, 1), (D(2024, 4, 1), 1, 1, 0, 1, 2),
    ]


def test_period_counts(spark):
    ms = spark.createDataFrame(
        [("a", "QC", D(2024, 1, 3), D(2024, 2, 1)), ("b", "QC", D(2024, 1, 31), None), ("c", "QC", None, D(2024, 3, 5)), ("d", "ATP", None, None)],
        "site_id string, stage string, plan_date date, actual_date date",
    )
    assert sorted(tuple(r) for r in period_counts(ms).collect()) == [
        ("QC", D(2024, 1, 1), 2, 0, 2, 0.0), ("QC", D(2024, 2, 1), 0, 1, -1, None), ("QC", D(2024, 3, 1), 0, 1, -1, None),
    ]


def test_preinstall_delay(spark):
    sites = spark.createDataFrame(
        [("a", D(2024, 1, 1), D(2024, 1, 5), D(2023, 12, 31), D(2024, 1, 8)), ("b", D(2024, 1, 1), D(2024, 1, 1), D(2024, 1, 2), None), ("c", None, None, None, None)],
        "site_id string, pre_plan_start date, pre_plan_end date, pre_actual_start date, pre_actual_end date",
    )
    assert sorted(tuple(r) for r in preinstall_delay(sites).collect()) == [
        ("a", 4, 8, -1, 3, "done"), ("b", 0, None, 1, None, "running"), ("c", None, None, None, None, "not started"),
    ]


def test_site_visits(spark):
    scans = [
        ("t", "s", T(2024, 1, 1, 22), "Clock in"), ("t", "s", T(2024, 1, 2, 4, 30), "clock OUT"),   # a night shift
        ("t", "s", T(2024, 1, 2, 4, 30), "Clock in"), ("t", "s", T(2024, 1, 2, 9), "Clock in"),       # no clock-out before the next
        ("t", "s", T(2024, 1, 2, 9), "Clock in"), ("t", "s", T(2024, 1, 3, 9), "Clock out"),          # a repeated scan; 24 hours
        ("t", "s", T(2024, 1, 4, 9), "Clock in"), ("t", "s", T(2024, 1, 5, 9, 0, 1), "Clock out"),    # too late
        ("t", None, T(2024, 1, 4, 9), "Clock in"), ("t", "s", None, "Clock in"), ("u", "s", T(2024, 1, 4, 10), "Clock out"),
    ]
    clock = spark.createDataFrame(scans, "account string, site_name string, clock_time timestamp_ntz, direction string")
    found = sorted((r["clock_in"], r["clock_out"], r["hours"]) for r in site_visits(clock).collect())
    assert found == [
        (T(2024, 1, 1, 22), T(2024, 1, 2, 4, 30), 6.5), (T(2024, 1, 2, 4, 30), None, None),
        (T(2024, 1, 2, 9), T(2024, 1, 3, 9), 24.0), (T(2024, 1, 4, 9), None, None),
    ]
