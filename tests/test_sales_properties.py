"""Random deliveries and windows: the fused window aggregate equals brute force."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fiscalpanel.operators.sales import daily_sales, period_sales_all

D0 = dt.date(2024, 1, 1)
WINDOW_SCHEMA = (
    "parent_merchant string, label string, days int, begin_date date, end_date date, "
    "begin_date_adjusted date, end_date_final date"
)
STAGED_SCHEMA = (
    "parent_merchant string, merchant string, tab string, date date, cs_amount_all decimal(20,10), "
    "index_blended_amount_all decimal(20,10), loaded_at timestamp"
)


@st.composite
def cases(draw):
    windows = []
    for i in range(draw(st.integers(1, 4))):
        b = draw(st.integers(0, 20))
        e = b + draw(st.integers(0, 15))
        ba = b + draw(st.sampled_from([0, 7, -3]))
        ef = e + draw(st.sampled_from([0, -7, 7]))
        p = draw(st.sampled_from(["a", "b"]))
        windows.append((p, f"L{i}", e - b + 1, D0 + dt.timedelta(b), D0 + dt.timedelta(e),
                        D0 + dt.timedelta(ba), D0 + dt.timedelta(ef)))
    amount = st.one_of(st.none(), st.integers(-5, 9).map(decimal.Decimal))
    sales = []
    for _ in range(draw(st.integers(0, 40))):
        row = (draw(st.sampled_from(["a", "b"])), draw(st.sampled_from(["all", "x"])), "t",
               D0 + dt.timedelta(draw(st.integers(-3, 30))), draw(amount), draw(amount),
               dt.datetime(2024, 3, 1))
        sales.append(row)
        if draw(st.integers(0, 4)) == 0:
            sales.append(row)
    return windows, sales


def brute(windows, sales):
    out = {}
    for p, lab, days, b, e, ba, ef in windows:
        for m in {s[1] for s in sales if s[0] == p}:
            rows = [s for s in sales if s[0] == p and s[1] == m]
            o = [s for s in rows if b <= s[3] <= e]
            a = [s for s in rows if ba <= s[3] <= ef]
            if not o or not a:
                continue

            def total(rs, i):
                vals = [r[i] for r in rs if r[i] is not None]
                return sum(vals) if vals else None

            out[(p, m, lab)] = (total(o, 4), total(a, 4), total(o, 5), total(a, 5))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=cases())
def test_window_aggregate_equals_brute_force(spark, case):
    windows, sales = case
    w = spark.createDataFrame(windows, WINDOW_SCHEMA)
    s = spark.createDataFrame(sales, STAGED_SCHEMA)
    got = {
        (r["parent_merchant"], r["merchant"], r["label"]): (
            r["cs_amount"], r["cs_amount_adjusted"], r["index_amount"], r["index_amount_adjusted"]
        )
        for r in period_sales_all(daily_sales(s), w).collect()
    }
    assert got == brute(windows, sales)
