import pytest

from kpiforge.telecom import jobs
from reference_check import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_telecom_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, jobs.REFERENCE_SQL[name])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_5g_users_within_error(spark, request, folder):
    from kpiforge.telecom.bands import DAILY_5G_USERS_EXACT_SQL

    tables_dir = request.getfixturevalue(folder)
    got = {r["day"]: r["users_approx"] for r in jobs.tel_daily_5g_users_approx(spark, tables_dir).collect()}
    _, rows = duckdb_rows(tables_dir, DAILY_5G_USERS_EXACT_SQL)
    exact = dict(rows)
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_percentiles_approx_rank_error(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    values = sorted(
        r["total_ps_traffic_gb"]
        for r in jobs.Segmentation(spark, tables_dir).non_5g.where("user_type = 'PREPAID'").collect()
        if r["total_ps_traffic_gb"] is not None
    )
    n = len(values)
    row = jobs.tel_traffic_percentiles_approx(spark, tables_dir).collect()[0]
    import math

    previous = -math.inf
    for p, name in [(0.85, "p85"), (0.90, "p90"), (0.95, "p95")]:
        v = row[name]
        assert v in values
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)
        assert v >= previous
        previous = v
