"""Past weekly deliveries as they stood, next to what is known today.

From one Friday to the next, a quarter-to-date window only grows at its end.
So no week sums its window anew: every sale is counted from the first Friday
whose window reaches its day and, for what was delivered, whose deliveries
include it. A week's amount is the sum of what counts by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.functions.dates import days_between
from fiscalpanel.functions.money import AMOUNT_SUM_TYPE, safe_ratio
from fiscalpanel.operators.fiscal import prelim_pairs
from fiscalpanel.operators.joins import broadcast_if_small, within_span
from fiscalpanel.operators.sales import map_sales, report_line_map

#: Windows with these in common grow from week to week; one-day placeholders have another end and stand apart.
QUARTER = ["parent_merchant", "current_label", "current_begin", "prior_begin", "placeholder"]


def _first_friday_after(loaded_at: Column) -> Column:
    """The first Friday whose start (UTC) lies after a load time."""
    return F.next_day(F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86_400).cast("int")), "Fri")


def _days_reached(weeks: DataFrame, which: str) -> DataFrame:
    """Each day of the windows once per quarter, with the Friday that ``reached`` it."""
    end = F.col(f"{which}_end")
    before = F.lag(end).over(Window.partitionBy(*QUARTER).orderBy("as_of"))
    first = F.coalesce(F.date_add(before, 1), F.col(f"{which}_begin"))
    days = weeks.withColumn("first", first).withColumn("date", F.explode(days_between(F.col("first"), end)))
    return days.select(*QUARTER, "date", F.lit(which).alias("which"), F.col("as_of").alias("reached"))


def growth_as_delivered(sales: DataFrame, options: DataFrame, calendars: DataFrame, last: dt.date) -> DataFrame:
    """Quarter-to-date growth of every report line and Friday, as delivered and as known on the Friday ``last``.

    ``calendars`` holds the rolled calendar of each Friday, told apart by ``as_of``. A delivery counts on the Fridays
    after its load time. A growth is null without sales in one of its windows or if the earlier sales aren't positive.
    """
    placeholder = F.datediff("current_end", "current_begin") >= F.col("days")
    pairs = prelim_pairs(calendars).withColumn("placeholder", placeholder).checkpoint(eager=True)
    weeks = pairs.select("as_of", *QUARTER, "current_end", "prior_end").distinct()
    days = _days_reached(weeks, "current").unionByName(_days_reached(weeks, "prior"))

    known = within_span(sales, pairs, "current_begin", "current_end", "prior_begin", "prior_end").withColumn(
        "loaded", _first_friday_after(F.col("loaded_at"))
    )
    daily = (
        map_sales(known.filter(F.col("loaded") <= F.lit(last)), options)
        .groupBy("parent_merchant", "merchant", "date", "loaded")
        .agg(F.sum("cs_amount_all").alias("cs"))
    )
    steps = (
        daily.join(broadcast_if_small(days), ["parent_merchant", "date"])
        .groupBy(*QUARTER, "merchant", "which", "reached", "loaded")
        .agg(F.sum("cs").alias("cs"))
    )
    delivered = F.col("loaded") <= F.col("as_of")
    amounts = [
        F.sum(F.when((F.col("which") == which) & known_then, F.col("cs"))).cast(AMOUNT_SUM_TYPE).alias(f"{which}_{when}")
        for which in ("current", "prior")
        for when, known_then in (("delivered", delivered), ("now", F.lit(True)))
    ]
    sums = (
        steps.join(broadcast_if_small(weeks.select("as_of", *QUARTER)), QUARTER)
        .filter("reached <= as_of")
        .groupBy("as_of", *QUARTER, "merchant")
        .agg(*amounts)
    )

    def growth(when: str) -> Column:
        return F.when(F.col(f"prior_{when}") > 0, safe_ratio(F.col(f"current_{when}"), F.col(f"prior_{when}")) - 1)

    lines = report_line_map(options).select(
        "order_id", F.col("parent_key").alias("parent_merchant"), F.col("merchant_key").alias("merchant")
    )
    return (
        pairs.join(broadcast_if_small(lines), "parent_merchant")
        .join(sums.hint("merge"), ["as_of", *QUARTER, "merchant"], "left")
        .select(
            "as_of",
            "order_id",
            "current_label",
            "days",
            growth("delivered").alias("growth_delivered"),
            growth("now").alias("growth_now"),
        )
        .withColumn("revision", F.col("growth_now") - F.col("growth_delivered"))
    )
