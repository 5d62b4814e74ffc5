"""Join helpers: size-checked broadcasts and day expansion of date windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.dates import days_between

# Largest number of rows of a narrow side that is shipped to every executor.
# Beyond it the join falls back to a shuffle on its equi-keys.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows
    (default :data:`BROADCAST_MAX_ROWS`).

    The count runs over the small side alone and stops after the bound. Above
    it, both sides are shuffled on the equi-keys. Spark has to be told so: it
    takes periods expanded to days for as small as the table of the periods, and
    would send them all through the driver.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")


def within_span(facts: DataFrame, periods: DataFrame, *dates: str) -> DataFrame:
    """``facts`` from the first to the last of the given dates of a small table, as a filter that reaches the scan."""
    first, last = periods.agg(F.min(F.least(*dates)), F.max(F.greatest(*dates))).first()
    return facts.filter(F.lit(False) if first is None else F.col("date").between(F.lit(first), F.lit(last)))


def window_days(windows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per window and day covered by its original or adjusted range.

    A range (theta) join of daily facts against windows has no equi-key and
    would run as a nested loop; expanding each window to its days turns it
    into an equi-join on the day, which hashes and partitions. ``in_original``
    and ``in_adjusted`` tell which of the two ranges, both ends included, the
    day belongs to.
    """
    lo = F.least("begin_date", "begin_date_adjusted")
    hi = F.greatest("end_date", "end_date_final")
    d = F.col("date")
    return (
        windows.select(*keys, "begin_date", "end_date", "begin_date_adjusted", "end_date_final",
                       F.explode(days_between(lo, hi)).alias("date"))
        .withColumn("in_original", d.between(F.col("begin_date"), F.col("end_date")))
        .withColumn("in_adjusted", d.between(F.col("begin_date_adjusted"), F.col("end_date_final")))
        .filter("in_original or in_adjusted")
    )
