"""Range split of the parallel database import: every row exactly once, whatever the range count."""

from decimal import Decimal
from datetime import date

import pytest

from kpiforge.sources.database import range_predicates
from kpiforge.sources.schemas import schema

ROWS = [
    (1, 10, 100, date(2024, 1, 5), "Depósito", "Completada", Decimal("150.25")),
    (1, 10, 100, date(2024, 1, 5), "Depósito", "Completada", Decimal("150.25")),
    (2, 11, 101, date(2024, 2, 29), "Retiro ", "Rechazada", Decimal("-0.01")),
    (None, 12, 102, date(2023, 12, 31), "Transferencia", None, Decimal("9999999999999999.99")),
    (None, 12, 102, date(2023, 12, 31), "Transferencia", None, Decimal("9999999999999999.99")),
    (-7, None, None, date(2024, 6, 1), "Pago", "Completada", Decimal("0.00")),
    (1000, 13, 103, date(2024, 7, 15), "Retiro", "Completada", Decimal("12.50")),
    (1001, 13, 103, date(2024, 7, 16), "Retiro", "Completada", Decimal("12.50")),
]


def imported(df, predicates):
    parts = [df.where(p) for p in predicates]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@pytest.mark.parametrize("num_ranges", [1, 2, 3, 7, 64])
def test_ranges_return_every_row_once(spark, num_ranges):
    df = spark.createDataFrame(ROWS, schema("transacciones"))
    predicates = range_predicates("transaccion_id", -7, 1001, num_ranges)
    assert len(predicates) == min(num_ranges, 1001 - (-7) + 1)
    out = imported(df, predicates)
    assert out.schema == df.schema
    assert out.count() == len(ROWS)
    assert out.exceptAll(df).count() == 0
    assert df.exceptAll(out).count() == 0


def test_more_ranges_than_key_values_is_capped(spark):
    df = spark.createDataFrame(ROWS, schema("transacciones"))
    predicates = range_predicates("transaccion_id", 1, 2, 5000)
    assert len(predicates) == 2
    out = imported(df, predicates)
    assert out.count() == len(ROWS)
    assert df.exceptAll(out).count() == 0


def test_rows_added_outside_the_bounds_are_still_read(spark):
    df = spark.createDataFrame(ROWS, schema("transacciones"))
    out = imported(df, range_predicates("transaccion_id", 1, 2, 4))
    assert out.count() == len(ROWS)
    assert df.exceptAll(out).count() == 0


def test_table_without_keys_is_read_whole(spark):
    df = spark.createDataFrame([r for r in ROWS if r[0] is None], schema("transacciones"))
    assert range_predicates("transaccion_id", None, None, 8) == ["1 = 1"]
    assert imported(df, range_predicates("transaccion_id", None, None, 8)).count() == 2


def test_single_key_value_gives_one_range():
    assert range_predicates("transaccion_id", 5, 5, 16) == ["1 = 1"]
