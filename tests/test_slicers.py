"""Banking measures under all slicers and date roles, on made-up rows worked out by hand and against SQL over the test tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from kpiforge.banking import jobs, slicers
from reference_check import assert_same_rows, data_root

D = dt.date
REPORTS = {"cube": (jobs.bank_report_cube, slicers.REPORT_CUBE_SQL), "calendar roles": (jobs.bank_calendar_roles, slicers.CALENDAR_ROLES_SQL)}


@pytest.fixture
def tables(spark):
    """Ana is Premium with two products, Beto has no segment; customer 9 and product 99 are unknown."""
    clients = [(1, "Premium", D(2024, 1, 5)), (2, None, None), (3, "Pyme", D(2024, 2, 1))]
    products = [(10, "Crédito"), (20, "Ahorro")]
    holdings = [
        (1, 10, "100", D(2024, 1, 1), None), (1, 20, "50", D(2024, 1, 1), None), (2, 10, "30", D(2024, 5, 5), None),
        (9, 99, "7", D(2024, 2, 2), None), (3, 10, None, D(2024, 2, 2), None), (1, 10, "900", D(2023, 7, 1), D(2024, 12, 31)),
    ]
    moves = [
        (1, 10, "Depósito", "Completada", "40", D(2023, 12, 31)), (1, 10, "Depósito", "Rechazada", "60", D(2024, 1, 1)),
        (2, 20, "Retiro", "Completada", "5", D(2024, 1, 31)), (9, 99, "Depósito", None, "1", D(2024, 3, 1)),
    ]
    money = lambda x: None if x is None else Decimal(x)
    return {
        "clientes": spark.createDataFrame(clients, "cliente_id long, segmento string, fecha_alta date"),
        "productos": spark.createDataFrame(products, "producto_id long, categoria string"),
        "carteras": spark.createDataFrame([(a, b, money(c), d, e) for a, b, c, d, e in holdings],
                                          "cliente_id long, producto_id long, saldo_actual decimal(18,2), fecha_apertura date, fecha_cierre date"),
        "transacciones": spark.createDataFrame([(a, b, c, d, money(e), f) for a, b, c, d, e, f in moves],
                                               "cliente_id long, producto_id long, tipo string, estado string, monto decimal(18,2), fecha date"),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_reports_match_sql(spark, report, folder):
    job, sql = REPORTS[report]
    tables_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_measures_under_each_choice(tables):
    rows = {(r["mes"].month, r["segmento"], r["categoria"]): r for r in slicers.report_cube(**tables).collect()}
    assert len(rows) == 12 * 3 * 3
    everything, premium = rows[1, None, None], rows[1, "Premium", "Crédito"]
    assert (everything["total_amount"], everything["deposited_amount"], everything["prior_month_amount"]) == (65, 60, 40)
    assert (everything["deposit_growth"], everything["completed_share"], everything["rejection_rate"]) == (0.5, 0.5, 0.5)
    # Ana has one balance over both products, and a customer without any balance still counts as active.
    assert (everything["active_balance"], everything["active_customers"]) == (187, 4)
    assert everything["avg_customer_balance"] == pytest.approx((150 + 30 + 7) / 3)
    assert (premium["total_amount"], premium["active_balance"], premium["active_customers"]) == (60, 100, 1)
    nothing = rows[2, "Pyme", "Ahorro"]
    assert nothing["active_customers"] == 0 and all(nothing[c] is None for c in ("total_amount", "completed_share", "active_balance"))
    assert rows[2, None, None]["deposit_growth"] == -1.0 and rows[3, None, None]["prior_month_amount"] is None


def test_each_fact_table_is_scanned_once(spark, sf001):
    frame = jobs.bank_report_cube(spark, sf001)
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("saldo_actual#") and frame.inputFiles()
    scans = frame._jdf.queryExecution().sparkPlan().toString()
    assert scans.count("transacciones.parquet") == scans.count("carteras.parquet") == 1


def test_periods_without_records_appear(tables):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in slicers.calendar_roles(tables["transacciones"], tables["carteras"], tables["clientes"]).collect()}
    # Four roles over the 24 months, 8 quarters and 2 years from 2023 to 2024.
    assert len(found) == 4 * (24 + 8 + 2)
    assert found["fecha", "year", D(2024, 1, 1)] == (3, 3, 66) and found["fecha", "quarter", D(2024, 1, 1)] == (3, 3, 66)
    assert found["fecha", "quarter", D(2024, 4, 1)] == (0, 0, None)
    # Ana opens two holdings in one month: two records of one customer.
    assert found["fecha_apertura", "month", D(2024, 1, 1)] == (2, 1, 150) and found["fecha_apertura", "year", D(2024, 1, 1)] == (5, 4, 187)
    assert found["fecha_cierre", "year", D(2024, 1, 1)] == (1, 1, 900) and found["fecha_alta", "year", D(2024, 1, 1)] == (2, 2, None)
