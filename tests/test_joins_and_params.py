import datetime as dt

import fiscalpanel.operators.joins as joins
from fiscalpanel.params import RunParams
from fiscalpanel.plans.panel_sales import AdjustedPanelSales
from fiscalpanel.sources.tables import Inputs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_fallback_gives_the_same_totals(spark, monkeypatch):
    d = data_dir("sf0.001")
    small = AdjustedPanelSales(Inputs(spark, d), RunParams(), modes=["extra_week", "calendar_shift"])
    want = sorted(tuple(map(str, r)) for r in small.report("calendar_shift", "index").collect())
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = AdjustedPanelSales(Inputs(spark, d), RunParams(), modes=["extra_week", "calendar_shift"])
        report = big.report("calendar_shift", "index")
        got = sorted(tuple(map(str, r)) for r in report.collect())
        assert "BroadcastHashJoin" not in _plan(big.staged)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == want and want


def test_params_from_session(spark):
    keys = {
        "spark.fiscalpanel.as_of": "2025-01-17",
        "spark.fiscalpanel.panel_cobrands": "1, 2,3",
        "spark.fiscalpanel.named_parents": "x,y",
        "spark.fiscalpanel.load_time": "2025-01-09T06:00:00",
    }
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        p = RunParams.from_conf(spark)
    finally:
        for k in keys:
            spark.conf.unset(k)
    assert p.as_of == dt.date(2025, 1, 17)
    assert p.panel_cobrands == (1, 2, 3) and p.named_parents == ("x", "y")
    assert p.load_time == dt.datetime(2025, 1, 9, 6, tzinfo=dt.UTC)
    assert p.suppressed_label == RunParams().suppressed_label
