"""Dates of the weekly cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def data_cutoff(as_of: Column) -> Column:
    """Latest Wednesday at least two days before ``as_of``.

    Sales land with a lag of two days, so a run on a Friday sees data up to
    that week's Wednesday, and the cutoff moves forward on Fridays. The nine
    days back then the next Wednesday covers the offsets 2 to 8 days.
    """
    return F.next_day(F.date_sub(as_of, 9), "Wed")


def cutoff_of(as_of: dt.date) -> dt.date:
    """Python twin of :func:`data_cutoff`, for names and log lines."""
    back = (as_of.weekday() - 2) % 7  # days since the last Wednesday
    if back < 2:
        back += 7
    return as_of - dt.timedelta(days=back)


def fridays_between(first: Column, last: Column) -> Column:
    """Array of every Friday in ``[first, last]``, both ends included."""
    start = F.next_day(F.date_sub(first, 1), "Fri")
    return F.when(start <= last, F.sequence(start, last, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>")
    )


def days_between(start: Column, end: Column) -> Column:
    """Every date of ``[start, end]``; empty when ``end < start``."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
