"""Small calendars that grow in a query must not be planned as small tables."""

from pyspark.sql import functions as F

import fiscalpanel.operators.joins as joins
from fiscalpanel.operators.replay import growth_as_delivered
from fiscalpanel.plans.weekly_calendar import calendar_roll_backfill
from tests.builders import D, daily_rows, options, quarters, sales, schedule


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_copies_quarters_after_its_only_shuffle(spark):
    calendars = calendar_roll_backfill(schedule(spark, quarters("a", "1Q2023", D(2023, 1, 1), [91] * 6)), D(2024, 3, 1), D(2024, 3, 29))
    plan = _plan(calendars)
    assert "Join" not in plan and plan.count("Exchange") == 1
    found = calendars.filter(F.col("label").startswith("Prelim")).groupBy("as_of").agg(F.sum("days").alias("days")).collect()
    assert {r["as_of"].day: r["days"] for r in found} == {1: 2 * 60, 8: 2 * 67, 15: 2 * 74, 22: 2 * 81, 29: 2 * 88}


def test_tables_above_the_bound_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    calendars = calendar_roll_backfill(schedule(spark, quarters("a", "1Q2023", D(2023, 1, 1), [91] * 6)), D(2024, 3, 1), D(2024, 3, 8))
    lines = options(spark, [("t", "a", "x", 1, "X", "standard")])
    delivered = daily_rows("t", D(2023, 1, 1), D(2023, 12, 30), 1) + daily_rows("t", D(2023, 12, 31), D(2024, 3, 29), 3)
    replayed = growth_as_delivered(sales(spark, delivered), lines, calendars, D(2024, 3, 8))
    assert "Broadcast" not in _plan(replayed)
    assert [tuple(r) for r in replayed.orderBy("as_of").collect()] == [
        (D(2024, 3, 1), 1, "Prelim1Q2024", 60, 2.0, 2.0, 0.0),
        (D(2024, 3, 8), 1, "Prelim1Q2024", 67, 2.0, 2.0, 0.0),
    ]
