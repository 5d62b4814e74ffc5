import datetime as dt
import decimal
import math

from pyspark.sql import functions as F

from fiscalpanel.operators import approx, quality
from fiscalpanel.sources.tables import read_table
from tests.builders import D, options, sales, schedule
from tests.conftest import data_dir

N = decimal.Decimal


def _ts(d, days, h=0):
    return dt.datetime.combine(d + dt.timedelta(days=days), dt.time(h), tzinfo=dt.UTC)


def test_validation_reasons_and_repeats(spark):
    d = D(2024, 1, 1)
    rows = [
        ("a", d, N(1), N(1), _ts(d, 1)),
        ("a", d, N(1), N(1), _ts(d, 1)),
        ("a", d, N(1), N(1), _ts(d, 1)),  # three copies: two carry repeated_row
        ("a", d, N(-1), None, _ts(d, 5, 0)),  # exactly at the limit is on time
        ("a", d, None, N(1), dt.datetime(2024, 1, 6, 0, 0, 0, 1, tzinfo=dt.UTC)),  # a microsecond late
        ("zz", d, N(1), N(1), _ts(d, 1)),
    ]
    opts = options(spark, [("a", "a", "all", 1, "A", "standard")])
    quarantine, passed = quality.daily_sales_validation(sales(spark, rows), opts)
    got = sorted((r["tab"], tuple(r["reasons"])) for r in quarantine.collect())
    assert got == sorted([
        ("a", ("repeated_row",)),
        ("a", ("repeated_row",)),
        ("a", ("negative_cs", "null_index")),
        ("a", ("late_delivery", "null_cs")),
        ("zz", ("unmapped_tab",)),
    ])
    assert passed.count() == 1
    counts = {r["rule"]: r["count"] for r in quality.rule_counts(quarantine).collect()}
    assert counts["repeated_row"] == 2


def test_duplicates_and_gaps(spark):
    d = D(2024, 1, 1)
    rows = [("a", d, None, None, _ts(d, 1))] * 3 + [("a", d + dt.timedelta(days=4), N(1), N(1), _ts(d, 5)),
                                                  ("a", d + dt.timedelta(days=6), N(1), N(1), _ts(d, 7)),
                                                  ("b", d, N(1), N(1), _ts(d, 1))]
    s = sales(spark, rows)
    dup = quality.duplicate_deliveries(s).collect()
    assert len(dup) == 1 and dup[0]["copies"] == 3 and dup[0]["cs_amount_all"] is None
    gaps = {r["tab"]: r for r in quality.tab_coverage_gaps(s).collect()}
    assert (gaps["a"]["days_with_rows"], gaps["a"]["missing_days"], gaps["a"]["longest_gap"], gaps["a"]["row_count"]) == (3, 4, 3, 5)
    assert (gaps["b"]["missing_days"], gaps["b"]["longest_gap"]) == (0, 0)


def test_approx_quantiles_within_rank_error(spark):
    s = read_table(spark, data_dir("sf0.01"), "machine_data_daily")
    got = {r["tab"]: r for r in approx.approx_daily_sales_quantiles(s).collect()}
    daily = s.groupBy("tab", "date").agg(F.sum("cs_amount_all").alias("t")).filter("t IS NOT NULL")
    exact = {}
    for r in daily.groupBy("tab").agg(F.sort_array(F.collect_list("t")).alias("v")).collect():
        exact[r["tab"]] = r["v"]
    assert set(got) == set(exact)
    for tab, values in exact.items():
        n = len(values)
        assert got[tab]["days"] == n
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            want_rank = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[tab][col]]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= tol, (tab, q)


def test_approx_active_tabs_within_five_percent(spark):
    s = read_table(spark, data_dir("sf0.01"), "machine_data_daily")
    got = {r["week_start"]: r for r in approx.approx_active_tabs_weekly(s).collect()}
    rows = s.filter("cs_amount_all IS NOT NULL").withColumn("w", F.date_trunc("week", "date").cast("date"))
    exact = {r["w"]: r for r in rows.groupBy("w").agg(F.countDistinct("tab").alias("n"), F.count("*").alias("rows")).collect()}
    assert set(got) == set(exact)
    for w, r in exact.items():
        assert w.weekday() == 0
        assert abs(got[w]["active_tabs"] - r["n"]) <= 0.05 * r["n"]
        assert got[w]["rows"] == r["rows"]


def test_hot_repeated_row_is_expanded_exactly(spark):
    d = D(2024, 1, 1)
    rows = [("a", d, N(1), N(1), _ts(d, 1))] * 23 + [("a", d, N(2), N(1), _ts(d, 1))] * 2
    opts = options(spark, [("a", "a", "all", 1, "A", "standard")])
    checked = quality.check_daily_sales(sales(spark, rows), opts, chunk=5)
    got = sorted((str(r["cs_amount_all"]), tuple(r["reasons"])) for r in checked.collect())
    want = sorted([("1.0000000000", ())] + [("1.0000000000", ("repeated_row",))] * 22
                  + [("2.0000000000", ())] + [("2.0000000000", ("repeated_row",))])
    assert got == want
