"""The backfill equals the rolled calendar of every Friday of the range, each stated in SQL."""

import dataclasses
import datetime as dt
from collections import Counter

from fiscalpanel.params import RunParams
from fiscalpanel.plans import jobs
from fiscalpanel.plans.expected_sql import ROLL_CALENDAR_SQL, render
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_dir


def test_backfill_matches_one_roll_per_friday(spark):
    p = RunParams()
    df = jobs.calendar_roll_backfill(spark, data_dir("sf0.01"))
    cols = [c for c in df.columns if c != "as_of"]
    con = duck(data_dir("sf0.01"))
    want = Counter()
    friday = p.backfill_first + dt.timedelta(days=(4 - p.backfill_first.weekday()) % 7)
    n = 0
    while friday <= p.backfill_last:
        sql = render(ROLL_CALENDAR_SQL, dataclasses.replace(p, as_of=friday))
        for row, k in duck_rows(con, sql, cols).items():
            want[(friday.isoformat(), *row)] += k
        friday += dt.timedelta(days=7)
        n += 1
    got = spark_rows(df, ["as_of", *cols])
    assert n == 54 and got == want
