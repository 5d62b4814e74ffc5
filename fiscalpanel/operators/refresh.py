"""Period sales kept up to date from new deliveries only.

Between runs, a table keeps what has been delivered so far: one row per report
line and day with its sales and number of delivery rows, and the load time up
to which deliveries are in it. A refresh reads only deliveries loaded since,
however old the days they are for, and adds them. Periods are summed from that
table, so a calendar that has moved on needs no old deliveries either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.money import AMOUNT_SUM_TYPE
from fiscalpanel.operators.joins import broadcast_if_small
from fiscalpanel.operators.sales import tab_keys

#: Company calendars that are shipped to every executor; one takes about 2 KB.
MOST_CALENDARS = 20_000


def loaded_up_to(kept: DataFrame) -> dt.datetime | None:
    """Load time of the last refresh, from one small aggregate."""
    micros = kept.agg(F.unix_micros(F.max("loaded_to"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(microseconds=micros)


def new_deliveries(sales: DataFrame, after: dt.datetime | None, upto: dt.datetime) -> DataFrame:
    """Sales and row counts per report line and day, of deliveries loaded after ``after`` and up to ``upto``."""
    loaded = F.col("loaded_at") <= F.lit(upto)
    if after is not None:
        loaded &= F.col("loaded_at") > F.lit(after)
    return sales.filter(loaded).groupBy("tab", "date").agg(
        F.sum("cs_amount_all").cast(AMOUNT_SUM_TYPE).alias("cs"), F.count("*").alias("rows")
    )


def add_deliveries(kept: DataFrame | None, new: DataFrame, upto: dt.datetime) -> DataFrame:
    """The kept table with ``new`` added."""
    if kept is not None:  # ``new`` alone is summed already
        both = kept.select(new.columns).unionByName(new)
        new = both.groupBy("tab", "date").agg(F.sum("cs").cast(AMOUNT_SUM_TYPE).alias("cs"), F.sum("rows").alias("rows"))
    return new.withColumn("loaded_to", F.lit(upto))


def period_totals(kept: DataFrame | None, new: DataFrame, options: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales of every company, brand and calendar period before and after ``new``, and its number of new rows.

    A day in two periods counts in both. Amounts are null without rows or with null amounts only.
    """
    both = new.withColumn("is_new", F.lit(True))
    if kept is not None:
        both = both.unionByName(kept.select(new.columns).withColumn("is_new", F.lit(False)))
    # Each row finds its periods in its company's list, so days are summed to periods before anything is shuffled.
    periods = calendar.groupBy("parent_merchant").agg(F.collect_set(F.struct("label", "begin_date", "end_date")).alias("periods"))
    holding = F.filter("periods", lambda p: F.col("date").between(p["begin_date"], p["end_date"]))
    return (
        both.join(broadcast_if_small(tab_keys(options)), "tab")
        .join(broadcast_if_small(periods, MOST_CALENDARS), "parent_merchant")
        .withColumn("label", F.explode(holding["label"]))
        .groupBy("parent_merchant", "merchant", "label")
        .agg(
            F.coalesce(F.sum(F.when(F.col("is_new"), F.col("rows"))), F.lit(0)).alias("new_rows"),
            F.sum(F.when(~F.col("is_new"), F.col("cs"))).cast(AMOUNT_SUM_TYPE).alias("amount_before"),
            F.sum("cs").cast(AMOUNT_SUM_TYPE).alias("amount_after"),
        )
    )
