"""Physical plans of the jobs: every expression stays in the JVM (no Python evaluation node), no join
degenerates into a Cartesian product, and each scan of the traffic table carries the scope's
``batchno`` range as a Parquet pushed filter."""

import re

import pytest

from kpiforge.banking import jobs as bank
from kpiforge.rollout import jobs as rollout
from kpiforge.telecom import jobs as tel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = (
    [(tel, name) for name in sorted(tel.REFERENCE_SQL)]
    + [(bank, name) for name in sorted(bank.REFERENCE_SQL)]
    + [(rollout, name) for name in sorted(rollout.REFERENCE_SQL)]
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[name for _, name in JOBS])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in plan, (name, node)
    assert "CartesianProduct" not in plan, name


@pytest.mark.parametrize("name", sorted(n for n in tel.REFERENCE_SQL if n.startswith("tel_")))
def test_traffic_scans_push_the_batch_range(spark, sf001, name):
    plan = physical_plan(getattr(tel, name)(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "traffic.parquet" in line]
    if not scans:
        pytest.skip("the job does not read the traffic table")
    for scan in scans:
        pushed = re.search(r"PushedFilters: \[([^\]]*)", scan)
        assert pushed and "GreaterThanOrEqual(batchno" in pushed.group(1), (name, scan)
