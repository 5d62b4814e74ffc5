import decimal

import pytest
from pyspark.sql import functions as F

from fiscalpanel.operators import extra_week as ew
from fiscalpanel.operators import reports as rp
from fiscalpanel.operators import sales as sl
from fiscalpanel.operators import windows as wn
from fiscalpanel.operators.calendar_roll import roll_calendar
from fiscalpanel.operators.denominators import daily_panel_denominator, pair_denominators, period_denominators_all
from tests.builders import D, daily_rows, denom, options, quarters, sales, schedule

# Quarters 1Q2016..1Q2018; 4Q2017 has 98 days. as_of is after 1Q2018 ends.
LENGTHS = [91] * 7 + [98] + [91]
AS_OF = D(2018, 5, 11)


@pytest.fixture(scope="module")
def case(spark):
    rows = quarters("a", "1Q2016", D(2016, 1, 31), LENGTHS)
    # company b: the 98-day quarter is the sixth newest, too old to flag
    rows += quarters("b", "1Q2015", D(2015, 1, 4), [91, 91, 91, 98] + [91] * 9)
    cal = roll_calendar(schedule(spark, rows), AS_OF)
    covered = spark.createDataFrame([("a",), ("b",), ("a",)], "parent_merchant string")
    flags = ew.detect_extra_weeks(cal, covered)
    opts = options(
        spark,
        [
            ("a:all", "a", "all", 1, "A - Total", "captive"),
            ("a:x", "a", "x", 2, "A - X", "standard"),
            ("a:x2", "a_adjusted", "x_adjusted", 3, "A - X adjusted", "standard"),
            ("a:late", "a", "late", 4, "A - Late", "standard"),
        ],
    )
    s = (
        daily_rows("a:all", D(2016, 1, 1), D(2018, 12, 31), 5)
        + daily_rows("a:x", D(2016, 1, 1), D(2018, 12, 31), 1)
        + daily_rows("a:x2", D(2016, 1, 1), D(2018, 12, 31), 1)
        # a brand with sales only in the last week of 4Q2017 and 4Q2016
        + daily_rows("a:late", D(2018, 1, 28), D(2018, 2, 3), 1)
        + daily_rows("a:late", D(2017, 1, 22), D(2017, 1, 28), 1)
    )
    return cal, flags, opts, sales(spark, s)


def test_flags(case):
    _, flags, _, _ = case
    got = [(r["parent_merchant"], r["label"], r["recency_rank"], r["report_days"], r["prior_report_days"]) for r in flags.collect()]
    assert got == [("a", "4Q2017", 2, 98, 91)]


def test_extra_week_quarters_and_windows(case):
    cal, flags, _, _ = case
    assert sorted(tuple(r) for r in ew.extra_week_quarters(flags).collect()) == [("a", "4Q2016"), ("a", "4Q2017")]
    w = {r["label"]: r for r in wn.windows(cal, flags, "extra_week").collect()}
    r = w["4Q2017"]
    assert (r["end_date"] - r["begin_date"]).days + 1 == 98
    assert (r["end_date_final"] - r["begin_date_adjusted"]).days + 1 == 91
    assert r["days"] == 98 and r["days_left"] == 0
    shifted = {r["label"]: r for r in wn.windows(cal, flags, "calendar_shift").collect()}
    assert "1Q2018" in shifted and "1Q2017" in shifted
    for r in shifted.values():
        assert (r["end_date_final"] - r["begin_date_adjusted"]) == (r["end_date"] - r["begin_date"])


def test_short_periods_dropped(spark):
    p = spark.createDataFrame(
        [("a", "1Q2017", "1Q", D(2017, 1, 1), D(2017, 1, 13), 13, 91, D(2017, 3, 31)),
         ("a", "2Q2017", "2Q", D(2017, 4, 1), D(2017, 4, 14), 14, 91, D(2017, 6, 30))],
        "parent_merchant string, label string, series string, begin_date date, end_date date, days int, "
        "report_days int, report_end_date date",
    )
    assert [r["label"] for r in wn.adjust_windows(p, "ratio").collect()] == ["2Q2017"]


def test_period_sales_totals_and_pairs(case):
    cal, flags, opts, s = case
    w = wn.windows(cal, flags, "extra_week")
    staged = sl.stage_daily_sales(s, opts, flags)
    per = sl.period_sales(sl.period_sales_all(sl.daily_sales(staged), w), "cs")
    got = {(r["merchant"], r["label"]): (r["transaction_amount"], r["transaction_amount_adjusted"]) for r in per.collect()}
    # x and x_adjusted lines both map to brand x: their sales merge (1 + 1 a day)
    assert got[("x", "4Q2017")] == (decimal.Decimal(196), decimal.Decimal(182))
    assert got[("x", "4Q2016")] == (decimal.Decimal(182), decimal.Decimal(168))
    # the company total is its own line (5 a day), not the sum of brands
    assert got[("all", "4Q2017")] == (decimal.Decimal(490), decimal.Decimal(455))
    # sales only in the removed last week: no row
    assert ("late", "4Q2017") not in got and ("late", "4Q2016") not in got
    pairs = sl.pair_year_over_year(per)
    p = {r["merchant"]: r for r in pairs.collect()}
    assert p["all"]["previous_label"] == "4Q2016" and p["all"]["current_label"] == "4Q2017"
    assert p["all"]["days"] == 91  # the prior year's length, as reported
    rep = rp.attach_report_lines(pairs, rp.report_lines(opts), "cs")
    lines = sorted((r["order_id"], r["merchant"]) for r in rep.collect())
    assert lines == [(1, "all"), (2, "x"), (3, "x")]


def test_single_delivery_stream_semantics(spark):
    # one unit a day: totals 98 and 91, prior year 91 and 84
    rows = quarters("a", "1Q2016", D(2016, 1, 31), LENGTHS)
    cal = roll_calendar(schedule(spark, rows), AS_OF)
    flags = ew.detect_extra_weeks(cal, spark.createDataFrame([("a",)], "parent_merchant string"))
    opts = options(spark, [("a:all", "a", "all", 1, "A", "standard")])
    s = sales(spark, daily_rows("a:all", D(2016, 1, 1), D(2018, 12, 31), 1))
    per = sl.period_sales(
        sl.period_sales_all(sl.daily_sales(sl.stage_daily_sales(s, opts, flags)), wn.windows(cal, flags, "extra_week")), "cs"
    )
    got = {r["label"]: (int(r["transaction_amount"]), int(r["transaction_amount_adjusted"])) for r in per.collect()}
    assert got == {"4Q2017": (98, 91), "4Q2016": (91, 84)}


def test_year_wrap_pairs_on_parsed_year(spark):
    cols = "parent_merchant string, merchant string, label string, days int, begin_date date, end_date date, " \
           "begin_date_adjusted date, end_date_final date, transaction_amount decimal(30,10), " \
           "transaction_amount_adjusted decimal(30,10)"
    one = decimal.Decimal(1)
    rows = [("a", "all", lab, 91, D(2000, 1, 1), D(2000, 3, 31), D(2000, 1, 1), D(2000, 3, 31), one, one)
            for lab in ["4Q1999", "4Q2000", "4Q2008", "4Q2019", "Prelim1Q2019", "Prelim2Q2020"]]
    pairs = sl.pair_year_over_year(spark.createDataFrame(rows, cols))
    assert sorted((r["previous_label"], r["current_label"]) for r in pairs.collect()) == [("4Q1999", "4Q2000")]


def test_prelim_ratios(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("order_id", "int"), ("format_name", "string"), ("parent_merchant", "string"), ("merchant", "string"),
        ("days", "int"), ("previous_label", "string"), ("current_begin_date", "date"), ("current_end_date", "date"),
        ("current_begin_date_adjusted", "date"), ("current_end_date_final", "date"), ("current_label", "string"),
        ("previous_transaction_amount", "decimal(30,10)"), ("previous_transaction_amount_adjusted", "decimal(30,10)"),
        ("current_transaction_amount", "decimal(30,10)"), ("current_transaction_amount_adjusted", "decimal(30,10)"),
        ("method_flag", "string")])
    d, n = D(2020, 1, 1), decimal.Decimal
    prelim = spark.createDataFrame([
        (1, "A", "a", "all", 60, "Prelim4Q2023", d, d, d, d, "Prelim4Q2024", n(1), n(1), n(1), n(1), "cs"),
        (2, "B", "b", "all", 60, "Prelim4Q2023", d, d, d, d, "Prelim4Q2024", n(1), n(1), n(1), n(1), "cs")], cols)
    ratio = spark.createDataFrame([
        (1, "A", "a", "all", 91, "4Q2022", d, d, d, d, "4Q2023", n(1), n(1), n(98), n(91), "cs"),
        (2, "B", "b", "all", 91, "4Q2022", d, d, d, d, "4Q2023", n(1), n(1), n(98), n(0), "cs")], cols)
    got = rp.prelim_ratios(prelim, ratio, "cs").collect()
    assert len(got) == 1 and got[0]["format_name"] == "A"
    assert round(got[0]["transaction_amount_ratio"], 6) == 1.076923


def test_denominators_sum_core_panel_only(spark):
    w = spark.createDataFrame(
        [("a", "4Q2017", 3, D(2017, 1, 1), D(2017, 1, 3), D(2017, 1, 2), D(2017, 1, 4)),
         ("a", "4Q2018", 3, D(2018, 1, 1), D(2018, 1, 3), D(2018, 1, 2), D(2018, 1, 4))],
        "parent_merchant string, label string, days int, begin_date date, end_date date, "
        "begin_date_adjusted date, end_date_final date",
    )
    n = decimal.Decimal
    rows = []
    for year in (2017, 2018):
        for day in range(1, 5):
            rows += [(D(year, 1, day), n(10), None, None, 1), (D(year, 1, day), n(10), None, None, 2),
                     (D(year, 1, day), n(1000), "exclude_blend", None, 1), (D(year, 1, day), n(1000), None, "aggregator", 1),
                     (D(year, 1, day), n(1000), None, None, 3), (D(year, 1, day), None, None, None, 1)]
    daily = daily_panel_denominator(denom(spark, rows), [1, 2])
    assert {r["panel_rows"] for r in daily.collect()} == {3} and {r["cobrands"] for r in daily.collect()} == {2}
    per = {r["label"]: r for r in period_denominators_all(daily, w).collect()}
    assert per["4Q2017"]["unadjusted_denom"] == n(60) and per["4Q2017"]["adjusted_denom"] == n(60)
    pairs = pair_denominators(period_denominators_all(daily, w)).collect()
    assert [(r["previous_label"], r["current_label"], r["current_days"]) for r in pairs] == [("4Q2017", "4Q2018", 3)]
    moved = w.filter("label = '4Q2017'").withColumn("begin_date", F.lit(D(2017, 1, 2)))
    both = period_denominators_all(daily, w.filter("label = '4Q2017'").union(moved)).collect()
    assert sorted(r["unadjusted_denom"] for r in both) == [n(40), n(60)]


def test_suppress_and_merge(spark):
    cols = "parent_merchant string, current_label string, order_id int"
    shift = spark.createDataFrame([("a", "Prelim4Q2024", 1), ("b", "Prelim4Q2024", 2), ("c", "Prelim4Q2024", 3),
                                   ("c", "1Q2024", 3)], cols)
    lapping = spark.createDataFrame([("a", "4Q2024", 1), ("a", "4Q2025", 1)], cols)
    flags = spark.createDataFrame([("a", "4Q2023")], "parent_merchant string, label string")
    merged = rp.merge_lapping(shift, lapping, flags)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(
        [("a", "Prelim4Q2024", 1), ("b", "Prelim4Q2024", 2), ("c", "Prelim4Q2024", 3), ("c", "1Q2024", 3), ("a", "4Q2024", 1)]
    )
    final = rp.suppress_periods(merged, lapping, "Prelim4Q2024", ["b"])
    assert sorted(tuple(r) for r in final.collect()) == sorted(
        [("c", "Prelim4Q2024", 3), ("c", "1Q2024", 3), ("a", "4Q2024", 1)]
    )
