"""Random schedules: the Spark roll agrees with the independent SQL statement."""

import dataclasses
import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fiscalpanel.operators.calendar_roll import roll_calendar
from fiscalpanel.params import RunParams
from fiscalpanel.plans.expected_sql import ROLL_CALENDAR_SQL, render
from fiscalpanel.sources.schemas import CALENDAR_COLUMNS
from tests.builders import quarter_row, schedule
from tests.compare import duck_rows, spark_rows

START = dt.date(2015, 1, 4)


@st.composite
def schedules(draw):
    rows = []
    for parent in ["a", "b", "c"][: draw(st.integers(1, 3))]:
        begin = START + dt.timedelta(days=draw(st.integers(0, 60)))
        q, y = 1, 2015
        for _ in range(draw(st.integers(4, 14))):
            days = draw(st.sampled_from([91, 91, 91, 98, 89, 92, 14, 13, 120]))
            series = draw(st.sampled_from(["auto", "auto", None]))
            if draw(st.integers(0, 9)) > 0:  # some quarters are missing (gaps)
                rows.append(quarter_row(parent, f"{q}Q{y}", begin, days, series=series))
                if draw(st.integers(0, 9)) == 0:
                    rows.append(rows[-1])  # an exact repeat
            begin += dt.timedelta(days=days + draw(st.sampled_from([0, 0, 0, 1, -5])))
            q, y = (1, y + 1) if q == 4 else (q + 1, y)
        if draw(st.booleans()):
            rows.append(quarter_row(parent, "FY2016", START, 364))
    as_of = dt.date(2015, 1, 2) + dt.timedelta(days=7 * draw(st.integers(0, 200)))
    return rows, as_of


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=schedules())
def test_roll_agrees_with_sql(spark, case):
    rows, as_of = case
    if not rows:
        return
    got_df = roll_calendar(schedule(spark, rows), as_of)
    con = duckdb.connect()
    frame = pd.DataFrame(rows, columns=CALENDAR_COLUMNS)
    for c in ["begin_date", "end_date", "report_start_date", "report_end_date"]:
        frame[c] = pd.to_datetime(frame[c]).dt.date
    con.register("schedule_frame", frame)
    con.execute(
        "CREATE VIEW schedule_time_period AS SELECT parent_merchant, label, CAST(begin_date AS DATE) AS begin_date, "
        "CAST(end_date AS DATE) AS end_date, series, CAST(days AS INTEGER) AS days, "
        "CAST(report_start_date AS DATE) AS report_start_date, CAST(report_end_date AS DATE) AS report_end_date, "
        "CAST(report_days AS INTEGER) AS report_days FROM schedule_frame"
    )
    sql = render(ROLL_CALENDAR_SQL, dataclasses.replace(RunParams(), as_of=as_of))
    assert spark_rows(got_df, CALENDAR_COLUMNS) == duck_rows(con, sql, CALENDAR_COLUMNS)
