"""The physical plans stay JVM-side and avoid nested loops over the facts."""

from fiscalpanel.params import RunParams
from fiscalpanel.plans import jobs
from fiscalpanel.plans.panel_sales import AdjustedPanelSales
from fiscalpanel.sources.tables import Inputs
from tests.conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_have_no_python_or_nested_loops(spark):
    d = data_dir("sf0.001")
    run = AdjustedPanelSales(Inputs(spark, d), RunParams())
    for df in [
        run.report("extra_week", "cs"),
        run.report("calendar_shift", "index"),
        run.prelim_ratios("index"),
        run.calendar_shift_final("cs"),
        jobs.fiscal_week_sales(spark, d),
        jobs.date_to_fiscal_period(spark, d),
        jobs.quarter_to_date_yoy_growth(spark, d),
        jobs.daily_sales_validation(spark, d),
        jobs.tab_coverage_gaps(spark, d),
    ]:
        plan = _plan(df)
        for bad in FORBIDDEN:
            assert bad not in plan, bad


def test_scans_are_pruned_and_filtered(spark):
    d = data_dir("sf0.001")
    denom = _plan(jobs.daily_panel_denominator(spark, d))
    assert "PushedFilters: [IsNull(blended_denom_filter), IsNull(source), In(cobrand_id" in denom
    staged = AdjustedPanelSales(Inputs(spark, d), RunParams(), modes=["extra_week"])
    plan = _plan(staged.staged)
    assert "ReadSchema: struct<tab:string,date:date,cs_amount_all" in plan
    gaps = _plan(jobs.tab_coverage_gaps(spark, d))
    assert "ReadSchema: struct<tab:string,date:date>" in gaps


def test_weekly_totals_push_the_window_date_bound_into_the_scan(spark):
    run = AdjustedPanelSales(Inputs(spark, data_dir("sf0.001")), RunParams())
    lo, hi = run.window_span
    plan = _plan(run.totals_plan())
    assert f"GreaterThanOrEqual(date,{lo})" in plan and f"LessThanOrEqual(date,{hi})" in plan
    for bad in FORBIDDEN:
        assert bad not in plan
