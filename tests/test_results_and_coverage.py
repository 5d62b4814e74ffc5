"""Panel growth against published results, its model, coverage lists and the weekly sheets."""

import datetime as dt
import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fiscalpanel.operators.backtest import backtest_quarters, kpi_backtest_metrics
from fiscalpanel.operators.coverage import current_lists, product_coverage_lists
from fiscalpanel.operators.growth_model import panel_sales_model
from fiscalpanel.plans import jobs
from fiscalpanel.sources.schemas import COVERAGE_LISTS, REPORTED_RESULTS
from tests.builders import D, daily_rows, options, quarters, sales, schedule
from tests.conftest import data_dir

AS_OF = D(2025, 1, 10)


def _panel(spark, first, last):
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    return spark.range(1).select(days.alias("optimized_date"), F.lit(10).cast("decimal(30,10)").alias("transactions"))


def _result(company, label, day, growth):
    return (company, label, day, None, None if growth is None else decimal.Decimal(growth))


def test_backtest_knows_no_later_data(spark):
    rows = daily_rows("a", D(2023, 1, 1), D(2023, 12, 30), 100) + daily_rows("a", D(2023, 12, 31), D(2024, 12, 28), 110)
    # A large correction of 1Q2024, loaded after the company had published it.
    rows.append(("a", D(2024, 1, 5), decimal.Decimal(9000), decimal.Decimal(9000), dt.datetime(2024, 6, 1, tzinfo=dt.UTC)))
    calendar = schedule(spark, quarters("a", "1Q2023", D(2023, 1, 1), [91] * 8))
    published = [
        _result("a", "1Q2024", D(2024, 5, 1), "0.04"),
        _result("a", "1Q2024", D(2024, 8, 1), "0.08"),  # restated
        _result("a", "1Q2024", D(2024, 9, 1), None),  # no new figure
        _result("a", "1Q2024", D(2025, 2, 1), "0.5"),  # after the run
        _result("a", "2Q2024", D(2024, 8, 1), "0.12"),
        _result("a", "3Q2024", D(2024, 11, 1), None),
        _result("b", "1Q2024", D(2024, 5, 1), "0.1"),  # not covered
    ]
    found = backtest_quarters(
        sales(spark, rows),
        options(spark, [("a", "a", "all", 1, "A", "standard")]),
        _panel(spark, D(2023, 1, 1), D(2024, 12, 31)),
        calendar,
        spark.createDataFrame(published, REPORTED_RESULTS),
        spark.createDataFrame([("a",), ("a",)], "parent_merchant string"),
        AS_OF,
    )
    errors = {(r["label"], r["measure"]): r["error"] for r in found.collect()}
    assert errors.keys() == {(f"{q}Q2024", m) for q in (1, 2, 3) for m in ("cs", "index")}
    for measure in ("cs", "index"):
        assert errors["1Q2024", measure] == pytest.approx(0.1 - 0.08)
        assert errors["2Q2024", measure] == pytest.approx(0.1 - 0.12)
        assert errors["3Q2024", measure] is None
    metrics = kpi_backtest_metrics(found).filter("measure = 'cs'").first()
    assert metrics["quarters"] == 2 and metrics["bias"] == pytest.approx(0) and metrics["direction_hits"] == 1
    assert metrics["mean_absolute_error"] == pytest.approx(0.02)


def test_model_learns_a_known_rule(spark):
    rows, lines, calendar, published = [], [], [], []
    for k in range(8):
        name, level = f"c{k}", 1000.0
        lines.append((name, name, "all", k, name, "standard"))
        calendar += quarters(name, "1Q2022", D(2022, 1, 2), [91] * 12)
        for year in range(3):
            first = D(2022, 1, 2) + dt.timedelta(days=364 * year)
            growth = (k - 3) / 50 * (1 if year == 1 else -1)
            level *= 1 + growth if year else 1
            rows += daily_rows(name, first, first + dt.timedelta(days=363), round(level, 4))
            for q in range(4 if year else 0):
                day = first + dt.timedelta(days=91 * (q + 1) + 30)
                published.append(_result(name, f"{q + 1}Q{2022 + year}", day, str(round(0.5 * growth + 0.03, 6))))
    found = panel_sales_model(
        sales(spark, rows),
        options(spark, lines),
        _panel(spark, D(2022, 1, 1), D(2025, 1, 10)),
        schedule(spark, calendar),
        spark.createDataFrame(published, REPORTED_RESULTS),
        spark.createDataFrame([("c1",), ("c5",)], "parent_merchant string"),
        AS_OF,
        held_out_days=300,
    ).collect()
    held_out = [r for r in found if r["role"] == "held out"]
    assert {r["parent_merchant"] for r in found} == {"c1", "c5"} and len(held_out) == 6
    assert all(r["predicted_growth"] == pytest.approx(float(r["reported_growth"]), abs=0.01) for r in held_out)
    assert all(r["beats_last_growth"] for r in found)
    assert {r["label"] for r in found if r["role"] == "forecast"} == {"4Q2024"}


def _plain_lists(rows, as_of):
    """Every list and its changes, worked out one list at a time."""
    products = sorted({r[1] for r in rows})
    days = sorted({r[0] for r in rows if r[0] <= as_of})
    lists = {p: {d: {r[2] for r in rows if r[0] == d and r[1] == p and r[3]} for d in days if any(r[:2] == (d, p) for r in rows)} for p in products}
    lists["merged"] = {d: set().union(*(v[max(x for x in v if x <= d)] for v in lists.values() if min(v, default=as_of) <= d)) for d in days}
    out = set()
    for product, by_day in lists.items():
        before = None
        for day in sorted(by_day):
            now = by_day[day]
            for company in now | (before or set()):
                was = before is not None and company in before
                change = "first list" if before is None else "stayed" if was and company in now else "joined" if not was else "left"
                out.add((day, product, company, company in now, change))
            before = now
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coverage_lists_equal_plain_computation(spark, scale):
    path = os.path.join(data_dir(scale), "coverage_lists.parquet")
    rows = duckdb.sql(f"SELECT list_date, product, parent_merchant, active FROM '{path}'").fetchall()
    found = jobs.product_coverage_lists(spark, data_dir(scale)).drop("previous_list")
    assert sorted(tuple(r) for r in found.collect()) == sorted(_plain_lists(rows, AS_OF))


def test_a_missing_week_and_an_emptied_list(spark):
    rows = [
        (D(2024, 1, 3), "p", "a", True),
        (D(2024, 1, 3), "q", "a", True),
        (D(2024, 1, 3), "q", "b", True),
        (D(2024, 1, 10), "p", "a", False),  # nobody is left on this list
        (D(2024, 1, 17), "q", "b", None),
        (D(2024, 1, 17), "q", "c", True),
        (D(2024, 1, 17), "q", "c", False),
    ]
    lists = spark.createDataFrame(rows, COVERAGE_LISTS)
    found = {tuple(r)[:5] for r in product_coverage_lists(lists, AS_OF).collect()}
    assert found == _plain_lists(rows, AS_OF)
    assert (D(2024, 1, 10), "merged", "a", True, "stayed") in found
    assert [tuple(r) for r in current_lists(lists, AS_OF).collect()] == [("q", "c")]
    assert product_coverage_lists(lists.filter("product IS NULL"), AS_OF).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_combines_the_reports(spark, scale):
    folder = data_dir(scale)
    sheet = {r["order_id"]: r for r in jobs.panel_sales_delivery(spark, folder).collect()}
    plain = {r["order_id"]: r for r in jobs.quarter_to_date_yoy_growth(spark, folder).collect()}
    assert {k: (r["cs_growth"], r["current_label"]) for k, r in sheet.items()} == {k: (r["growth"], r["current_label"]) for k, r in plain.items()}
    shifted = {(r["order_id"], r["current_label"]): r for r in jobs.calendar_shift_final_index(spark, folder).collect()}
    adjusted = 0
    for order_id, row in sheet.items():
        source = shifted.get((order_id, row["current_label"]))
        if source is None or row["index_growth_adjusted"] is None:
            assert row["index_delivered"] == row["index_growth"]
            continue
        adjusted += 1
        current = source["current_transaction_amount"] / source["current_denom_unadjusted"]
        previous = source["previous_transaction_amount_adjusted"] / source["previous_denom_adjusted"]
        assert row["index_growth_adjusted"] == row["index_delivered"] == pytest.approx(float(current / previous) - 1)
    assert adjusted and spark.table("panel_sales_delivery").count() == len(sheet)


def test_coverage_run_has_one_row_for_each_active_company(spark):
    sheet = jobs.weekly_coverage_run(spark, data_dir("sf0.01")).collect()
    lists = spark.table("product_coverage_lists")
    newest = lists.groupBy("product").agg(F.max("list_date").alias("list_date"))
    active = lists.join(newest, ["product", "list_date"]).filter("active AND product <> 'merged'")
    assert sorted(r["parent_merchant"] for r in sheet) == sorted(r[0] for r in active.select("parent_merchant").distinct().collect())
    assert {r["products"][0] for r in sheet} and spark.table("weekly_coverage").count() == len(sheet)
