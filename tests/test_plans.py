"""Physical-plan checks: the daily job stays in the JVM, never builds a
cross product, and a one-shop read filters at the scan."""

from shelfcast.plans import backtest_jobs, prepare


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_has_no_python_or_cross_product(spark, sf_small):
    plan = physical(prepare.panel_plan(spark, sf_small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_shop_filter_reaches_the_scan(spark, sf_small):
    plan = backtest_jobs.select_group(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(shop_id,36)" in plan
