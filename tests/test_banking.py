import pytest

from kpiforge.banking import jobs
from reference_check import assert_same_rows


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_banking_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, jobs.REFERENCE_SQL[name])


def test_segment_monthly_balance_odd_holdings(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    import pyarrow as pa
    import pyarrow.parquet as pq

    from kpiforge.banking.measures import SEGMENT_MONTHLY_BALANCE_SQL

    d = dt.date
    clientes = pa.table({
        "cliente_id": pa.array([1, 2, 3], pa.int64()),
        "nombre": ["A", "B", "C"],
        "segmento": ["Premium", "Masivo", None],
        "ciudad": ["X", "Y", "Z"],
        "fecha_alta": pa.array([d(2023, 1, 1)] * 3, pa.date32()),
    })
    # holdings of an unknown customer (9), without an opening date, closed, and with a null balance
    rows = [
        (10, 1, 1, "100.50", d(2024, 1, 5), None),
        (11, 1, 2, "20.00", d(2024, 1, 20), d(2024, 3, 1)),
        (12, 1, 3, None, d(2024, 3, 2), None),
        (13, 1, 4, "7.25", None, None),
        (14, 2, 1, "300.00", d(2024, 2, 1), None),
        (15, 9, 1, "50.00", d(2024, 2, 9), None),
        (16, 3, 2, "1.00", d(2024, 2, 9), None),
        (17, 2, 2, "5.00", d(2024, 2, 28), d(2024, 4, 1)),
    ]
    carteras = pa.table({
        "cartera_id": pa.array([r[0] for r in rows], pa.int64()),
        "cliente_id": pa.array([r[1] for r in rows], pa.int64()),
        "producto_id": pa.array([r[2] for r in rows], pa.int64()),
        "saldo_actual": pa.array([None if r[3] is None else Decimal(r[3]) for r in rows], pa.decimal128(18, 2)),
        "fecha_apertura": pa.array([r[4] for r in rows], pa.date32()),
        "fecha_cierre": pa.array([r[5] for r in rows], pa.date32()),
    })
    pq.write_table(clientes, tmp_path / "clientes.parquet")
    pq.write_table(carteras, tmp_path / "carteras.parquet")
    df = jobs.bank_segment_monthly_balance(spark, str(tmp_path))
    assert_same_rows(df, str(tmp_path), SEGMENT_MONTHLY_BALANCE_SQL)
    premium = {r["mes"]: r for r in df.where("segmento = 'Premium'").collect()}
    assert premium[None]["cumulative_active_balance"] == Decimal("107.75")
    assert premium[d(2024, 1, 1)]["opened_holdings"] == 2 and premium[d(2024, 1, 1)]["active_holdings"] == 1


def transactions(spark, rows):
    """(id, customer, date, type, status, amount) rows as a transacciones table, all of product 1."""
    from decimal import Decimal

    from kpiforge.sources.schemas import DDL

    return spark.createDataFrame(
        [(i, c, 1, d, t, s, Decimal(str(m))) for i, c, d, t, s, m in rows],
        DDL["transacciones"],
    )
