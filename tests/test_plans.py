"""Physical plans: built-in operators only, no Cartesian products, pushed-down scans."""

from __future__ import annotations

import pytest

from tallybook import jobs
from tests.conftest import sf_dir

WRITERS = {"retail_snapshot_load", "customers_current", "orders_current", "flights_clean_load",
           "flight_audit_report", "daily_revenue_stream", "flight_audit_incremental"}
BATCH_JOBS = sorted(n for n, v in vars(jobs).items()
                    if callable(v) and not n.startswith("_") and v.__module__ == jobs.__name__
                    and n not in WRITERS)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert banned not in plan, f"{name} uses {banned}"


def test_flight_audit_prunes_and_pushes_down(spark):
    df = jobs.utc_mismatch_rate(spark, sf_dir("sf0.01"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(cancelled), IsNotNull(diverted), EqualTo(cancelled,0)" in plan
    assert "ReadSchema: struct<origin:string,dest:string,dep_time:int,arr_time:int," in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
