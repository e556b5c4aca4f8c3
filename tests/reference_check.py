"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "crm", "traffic", "terminals", "signalling", "app_usage", "nodes", "locations",
    "clientes", "productos", "transacciones", "carteras", "sites", "clock_scans", "team_counts", "events",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((1, ""))
        elif isinstance(v, float):
            key.append((0, f"{v:.6e}"))
        else:
            key.append((0, str(v)))
    return key


def values_match(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel=1e-9):
    ref_cols, ref_rows = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == ref_cols, (spark_df.columns, ref_cols)
    got = sorted(([canonical(v) for v in r] for r in spark_df.collect()), key=sort_key)
    want = sorted(([canonical(v) for v in r] for r in ref_rows), key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(ref_cols, g, w):
            assert values_match(a, b, rel=rel), f"column {c}: {a!r} != {b!r}\nspark {g}\nduckdb {w}"
