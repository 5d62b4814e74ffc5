"""Past deliveries replayed, and sales stored by month."""

import dataclasses
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from fiscalpanel.params import RunParams
from fiscalpanel.operators.sales import stage_daily_sales
from fiscalpanel.plans import jobs, monthly_sales
from fiscalpanel.plans.expected_sql import QUARTER_TO_DATE_YOY_GROWTH_SQL, render
from fiscalpanel.plans.panel_sales import AdjustedPanelSales
from fiscalpanel.sources.store import TableStore
from fiscalpanel.sources.tables import Inputs
from tests.builders import D, options, sales
from tests.compare import duck, norm
from tests.conftest import data_dir


def _growth(con, friday, loaded_before):
    """Growth per line from a table that holds only what was loaded by then."""
    con.execute(f"CREATE OR REPLACE VIEW machine_data_daily AS SELECT * FROM deliveries WHERE loaded_at < TIMESTAMPTZ '{loaded_before} 00:00:00+00'")
    sql = render(QUARTER_TO_DATE_YOY_GROWTH_SQL, dataclasses.replace(RunParams(), as_of=friday))
    return {r[0]: r[1:] for r in con.sql(f"SELECT order_id, current_label, days, growth FROM ({sql})").fetchall()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_a_report_per_friday(spark, scale):
    p = RunParams()
    con = duck(data_dir(scale))
    con.execute(f"CREATE TABLE deliveries AS SELECT * FROM '{data_dir(scale)}/machine_data_daily.parquet'")
    found = {}
    for r in jobs.growth_as_delivered(spark, data_dir(scale)).collect():
        assert (r["as_of"], r["order_id"]) not in found
        found[r["as_of"], r["order_id"]] = r
    fridays = [p.replay_first + dt.timedelta(days=7 * k) for k in range((p.replay_last - p.replay_first).days // 7 + 1)]
    assert {f for f, _ in found} == set(fridays)
    revised = 0
    for friday in [*fridays[::9], fridays[-1]]:
        then, now = _growth(con, friday, friday), _growth(con, friday, p.replay_last)
        assert then.keys() == {line for f, line in found if f == friday}
        for line, (label, days, growth) in then.items():
            r = found[friday, line]
            assert (r["current_label"], r["days"]) == (label, days)
            assert (norm(r["growth_delivered"]), norm(r["growth_now"])) == (norm(growth), norm(now[line][2]))
            revised += bool(r["revision"])
    assert revised
    assert {r["revision"] for (f, _), r in found.items() if f == p.replay_last} <= {0.0, None}


def _at(day):
    return dt.datetime(2024, 3, day, tzinfo=dt.UTC)


def _row(tab, day, amount, loaded):
    return (tab, day, decimal.Decimal(amount), None, _at(loaded))


def _contents(df):
    return sorted(map(str, df.collect()))


def test_loads_rewrite_only_the_months_they_touch(spark, tmp_path):
    lines = options(spark, [("t", "a_adjusted", "x_adjusted", 1, "X", "standard")])
    delivered = sales(
        spark,
        [
            _row("t", D(2024, 1, 31), 1, 1),
            _row("t", D(2024, 1, 31), 1, 1),
            _row("t", D(2024, 2, 1), 2, 1),
            _row("unmapped", D(2024, 2, 1), 9, 1),
            _row("t", D(2024, 1, 5), 4, 6),  # late
            _row("t", D(2024, 3, 5), 8, 6),
        ],
    )
    store = TableStore(spark, str(tmp_path))
    assert monthly_sales.sales_between(store).count() == 0
    monthly_sales.add_deliveries(store, delivered, lines, _at(2))
    first = monthly_sales._folders(store)
    monthly_sales.add_deliveries(store, delivered, lines, _at(6))
    second = monthly_sales._folders(store)
    jan, feb, mar = D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)
    assert second.keys() == {jan, feb, mar} and second[feb] == first[feb] and second[jan] != first[jan]
    whole = _contents(monthly_sales.sales_between(store))
    assert len(whole) == 5 and all("parent_merchant='a', merchant='x'" in r for r in whole)

    # A repeated load, and one that stops before the list of folders is replaced, change nothing.
    monthly_sales.add_deliveries(store, delivered, lines, _at(6))
    assert monthly_sales._folders(store) == second

    january = monthly_sales.sales_between(store, D(2024, 1, 10), D(2024, 1, 31))
    assert january.count() == 2 and all("month=2024-01-01" in f for f in january.inputFiles())


def test_a_stopped_load_is_simply_repeated(spark, tmp_path, monkeypatch):
    lines = options(spark, [("t", "a", "x", 1, "X", "standard")])
    delivered = sales(spark, [_row("t", D(2024, 1, 3), 1, 1), _row("t", D(2024, 1, 4), 2, 5)])
    store = TableStore(spark, str(tmp_path))
    monthly_sales.add_deliveries(store, delivered, lines, _at(2))
    before = _contents(monthly_sales.sales_between(store))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "publish", stop)
        with pytest.raises(RuntimeError):
            monthly_sales.add_deliveries(store, delivered, lines, _at(6))
    assert _contents(monthly_sales.sales_between(store)) == before
    monthly_sales.add_deliveries(store, delivered, lines, _at(6))
    assert len(_contents(monthly_sales.sales_between(store))) == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_report_by_month_equals_one_from_all_deliveries(spark, scale):
    p = RunParams()
    i = Inputs(spark, data_dir(scale))
    run = AdjustedPanelSales(i, p, modes=["prelim"])
    known = i.sales.filter(F.col("loaded_at") <= F.lit(p.refresh_to))
    run.use_staged(stage_daily_sales(known, i.options, run.flags))
    want = _contents(run.report("prelim", "cs"))
    assert want and _contents(jobs.prelim_report_by_month(spark, data_dir(scale))) == want


def test_a_report_opens_only_the_months_of_its_windows(spark, tmp_path):
    i, p = Inputs(spark, data_dir("sf0.01")), RunParams()
    store = TableStore(spark, str(tmp_path))
    monthly_sales.add_deliveries(store, i.sales, i.options, p.refresh_to)
    run = AdjustedPanelSales(i, p, modes=["prelim"])
    run.use_monthly_sales(store)
    read = {f.split("/month=")[1][:10] for f in run.staged.inputFiles() if "/month=" in f}
    assert read and read <= {str(m) for m in run.window_months}
    assert len(read) < len(monthly_sales._folders(store))
