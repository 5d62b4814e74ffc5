import datetime as dt

import pytest
from pyspark.sql import functions as F

from fiscalpanel.functions.dates import cutoff_of, data_cutoff, fridays_between
from fiscalpanel.functions.labels import fiscal_quarter, fiscal_year, is_prelim, is_quarter_label, is_valid_label, shift_label
from fiscalpanel.functions.names import strip_adjusted


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "as_of, cutoff",
    [
        # Thursday, then Friday: the cutoff moves on Fridays.
        (dt.date(2017, 10, 19), dt.date(2017, 10, 11)),
        (dt.date(2017, 10, 20), dt.date(2017, 10, 18)),
        (dt.date(2025, 1, 10), dt.date(2025, 1, 8)),
    ],
)
def test_cutoff_examples(spark, as_of, cutoff):
    assert _one(spark, data_cutoff(F.lit(as_of))) == cutoff
    assert cutoff_of(as_of) == cutoff


def test_cutoff_offsets_for_every_weekday(spark):
    # Offsets Monday..Sunday are 5, 6, 7, 8, 2, 3, 4 days.
    monday = dt.date(2024, 1, 1)
    want = [5, 6, 7, 8, 2, 3, 4]
    days = [monday + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", data_cutoff(F.col("d")).alias("c"))
    got = {r["d"]: (r["d"] - r["c"]).days for r in df.collect()}
    assert [got[d] for d in days] == want
    assert all(cutoff_of(d).weekday() == 2 for d in days)
    assert [(d - cutoff_of(d)).days for d in days] == want


def test_fridays_between(spark):
    v = _one(spark, fridays_between(F.lit(dt.date(2024, 1, 5)), F.lit(dt.date(2024, 1, 26))))
    assert v == [dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2024, 1, 19), dt.date(2024, 1, 26)]
    assert _one(spark, fridays_between(F.lit(dt.date(2024, 1, 6)), F.lit(dt.date(2024, 1, 11)))) == []


def test_labels(spark):
    rows = ["4Q1999", "Prelim4Q2017", "FY2019", " 4Q2019", "4q2019", "5Q2019", "Prelim4Q201", None]
    df = spark.createDataFrame([(r,) for r in rows], "label string").select(
        "label",
        is_quarter_label("label").alias("q"),
        is_valid_label("label").alias("v"),
        is_prelim("label").alias("p"),
        fiscal_quarter("label").alias("fq"),
        fiscal_year("label").alias("fy"),
        shift_label("label", -1).alias("prior"),
        shift_label("label", 1).alias("next"),
    )
    got = {r["label"]: r for r in df.collect()}
    assert got["4Q1999"]["next"] == "4Q2000" and got["4Q1999"]["prior"] == "4Q1998"
    assert got["4Q1999"]["q"] and got["4Q1999"]["fq"] == 4 and got["4Q1999"]["fy"] == 1999
    assert got["Prelim4Q2017"]["prior"] == "Prelim4Q2016" and got["Prelim4Q2017"]["p"]
    assert not got["Prelim4Q2017"]["q"] and got["Prelim4Q2017"]["v"]
    for bad in ["FY2019", " 4Q2019", "4q2019", "5Q2019", "Prelim4Q201"]:
        r = got[bad]
        assert not r["v"] and r["fq"] is None and r["prior"] is None and r["p"] is None
    assert got[None]["v"] is False


def test_strip_adjusted(spark):
    df = spark.createDataFrame([("x_adjusted",), ("X_Adjusted",), ("a_adjusted_b_adjusted",), ("y ",)], "n string")
    got = [r[0] for r in df.select(strip_adjusted("n")).collect()]
    assert got == ["x", "X_Adjusted", "a_b", "y "]
