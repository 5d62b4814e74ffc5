"""Totals that are updated from new deliveries alone."""

import datetime as dt
import decimal
import re

from fiscalpanel.operators.calendar_roll import roll_calendar
from fiscalpanel.operators.refresh import add_deliveries, loaded_up_to, new_deliveries, period_totals
from fiscalpanel.plans import jobs
from tests.builders import D, options, quarters, sales, schedule
from tests.conftest import data_dir


def _at(day):
    return dt.datetime(2024, 3, day, tzinfo=dt.UTC)


def _row(tab, day, amount, loaded):
    a = None if amount is None else decimal.Decimal(amount)
    return (tab, day, a, a, _at(loaded))


def test_late_deliveries_and_repeated_runs(spark):
    calendar = roll_calendar(schedule(spark, quarters("a", "1Q2023", D(2023, 1, 1), [91] * 5)), D(2024, 3, 29)).filter("label NOT LIKE 'Prelim%'")
    lines = options(spark, [("t", "a_adjusted", "x", 1, "X", "standard"), ("u", "a", "x", 2, "X", "standard")])
    rows = [
        _row("t", D(2023, 1, 5), 10, 1),
        _row("t", D(2023, 1, 5), 10, 1),
        _row("u", D(2023, 1, 6), None, 2),
        _row("t", D(2023, 1, 5), 7, 6),  # a year late
        _row("u", D(2023, 4, 3), None, 6),  # nothing but a null in its quarter
        _row("t", D(2023, 7, 3), 5, 9),
    ]
    delivered = sales(spark, rows)
    kept, moved = None, []
    for upto in (_at(2), _at(6), _at(6), _at(9)):
        after = None if kept is None else loaded_up_to(kept)
        new = new_deliveries(delivered, after, upto)
        totals = period_totals(kept, new, lines, calendar)
        moved.append({r["label"]: tuple(r)[3:] for r in totals.filter("new_rows > 0").collect()})
        kept = add_deliveries(kept, new, upto)
    assert moved == [
        {"1Q2023": (3, None, 20)},
        {"1Q2023": (1, 20, 27), "2Q2023": (1, None, None)},
        {},
        {"3Q2023": (1, None, 5)},
    ]
    whole = add_deliveries(None, new_deliveries(delivered, None, _at(9)), _at(9))
    assert sorted(map(str, kept.collect())) == sorted(map(str, whole.collect()))


def test_repeated_job_counts_nothing_twice(spark):
    folder = data_dir("sf0.001")
    jobs.refresh_period_sales(spark, folder)
    before = sorted(map(str, spark.table("delivered_so_far").collect()))
    spark.conf.set("spark.fiscalpanel.refresh_from", "")
    try:
        assert jobs.refresh_period_sales(spark, folder).count() == 0
    finally:
        spark.conf.unset("spark.fiscalpanel.refresh_from")
    assert sorted(map(str, spark.table("delivered_so_far").collect())) == before and before


def test_days_are_summed_to_periods_before_a_shuffle(spark):
    calendar = roll_calendar(schedule(spark, quarters("a", "1Q2023", D(2023, 1, 1), [91] * 5)), D(2024, 3, 29))
    new = spark.createDataFrame([("t", D(2023, 1, 5), decimal.Decimal(4), 2)], "tab string, date date, cs decimal(30,10), rows long")
    totals = period_totals(None, new, options(spark, [("t", "a", "x", 1, "X", "standard")]), calendar)
    shuffles = re.findall(r"hashpartitioning\(.*", totals._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not [s for s in shuffles if re.search(r"\bdate#", s)]
    assert {r["label"]: tuple(r)[3:] for r in totals.collect()} == {"1Q2023": (2, None, 4), "Prelim1Q2023": (2, None, 4)}
