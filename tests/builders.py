"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fiscalpanel.sources.schemas import DAILY_DENOM, EXCEL_OPTIONS, MACHINE_DATA_DAILY, SCHEDULE

D = dt.date


def quarter_row(parent: str, label: str, begin: dt.date, days: int, series: str | None = "auto", shift: int = 0):
    """One schedule row; report columns equal the period unless ``shift``
    moves the data period ``shift`` days later."""
    end = begin + dt.timedelta(days=days - 1)
    if series == "auto":
        series = label[:-4]
    rb, re = begin - dt.timedelta(days=shift), end - dt.timedelta(days=shift)
    return (parent, label, begin, end, series, days, rb, re, days)


def quarters(parent: str, first_label: str, begin: dt.date, lengths: list[int]) -> list[tuple]:
    """Consecutive quarters from ``first_label`` with the given lengths."""
    q, y = int(first_label[0]), int(first_label[-4:])
    rows, start = [], begin
    for n in lengths:
        rows.append(quarter_row(parent, f"{q}Q{y}", start, n))
        start = start + dt.timedelta(days=n)
        q, y = (1, y + 1) if q == 4 else (q + 1, y)
    return rows


def schedule(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEDULE)


def options(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, EXCEL_OPTIONS)


def sales(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MACHINE_DATA_DAILY)


def denom(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DAILY_DENOM)


def daily_rows(tab: str, first: dt.date, last: dt.date, amount, loaded_days: int = 1) -> list[tuple]:
    """One delivery a day of ``amount`` for both measures, loaded the next day."""
    import decimal

    out, d = [], first
    a = decimal.Decimal(str(amount))
    while d <= last:
        loaded = dt.datetime.combine(d + dt.timedelta(days=loaded_days), dt.time(6), tzinfo=dt.UTC)
        out.append((tab, d, a, a, loaded))
        d += dt.timedelta(days=1)
    return out
