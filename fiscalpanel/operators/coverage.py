"""Coverage lists of the data products, from weekly snapshots.

Every product delivers a full list of its companies, mostly once a week. A list
holds until the product's next one, so a week without a list changes nothing. A
company is on a list if one of its rows there is active; a null is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.functions.labels import fiscal_quarter, fiscal_year, is_prelim, is_quarter_label

MERGED = "merged"


def _on_list(lists: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for each active company of each list up to ``as_of``."""
    known = lists.filter(F.col("list_date") <= F.lit(as_of))
    return known.filter("active").select("product", "list_date", "parent_merchant").distinct()


def _list_dates(lists: DataFrame, as_of: dt.date) -> DataFrame:
    """Each product's lists with the dates of the lists before and after; the first or last has none."""
    order = Window.partitionBy("product").orderBy("list_date")
    dates = lists.filter(F.col("list_date") <= F.lit(as_of)).select("product", "list_date").distinct()
    return dates.select(
        "product",
        "list_date",
        F.lag("list_date").over(order).alias("previous_list"),
        F.lead("list_date").over(order).alias("next_list"),
    )


def _changes(active: DataFrame, dates: DataFrame) -> DataFrame:
    """Companies of each list and those dropped since the list before, with ``change``."""
    held = active.join(F.broadcast(dates), ["product", "list_date"])
    # A company counts on its own list and is compared with its own row of the list before.
    now = held.select("product", "list_date", "parent_merchant", F.lit(1).alias("now"), F.lit(0).alias("before"))
    later = held.filter("next_list IS NOT NULL").select(
        "product", F.col("next_list").alias("list_date"), "parent_merchant", F.lit(0).alias("now"), F.lit(1).alias("before")
    )
    both = now.union(later).groupBy("product", "list_date", "parent_merchant").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    first = F.col("previous_list").isNull()
    change = F.when(first, "first list").when(F.col("before") == 0, "joined").when(F.col("now") == 0, "left").otherwise("stayed")
    return both.join(F.broadcast(dates), ["product", "list_date"]).select(
        "list_date", "product", "parent_merchant", (F.col("now") == 1).alias("active"), change.alias("change"), "previous_list"
    )


def product_coverage_lists(lists: DataFrame, as_of: dt.date) -> DataFrame:
    """Every product's lists and the ``merged`` one, with what changed since the list before.

    A merged list stands for every date on which any product has a list. It holds the companies on at least one
    product's newest list by then.
    """
    active, dates = _on_list(lists, as_of), _list_dates(lists, as_of)
    every_date = dates.select(F.col("list_date").alias("day")).distinct()
    in_force = (F.col("day") >= F.col("list_date")) & (F.col("next_list").isNull() | (F.col("day") < F.col("next_list")))
    # One row per product and date: as many as there are lists, give or take the missing ones.
    newest = dates.join(F.broadcast(every_date), in_force).select("product", "list_date", "day")
    merged = active.join(F.broadcast(newest), ["product", "list_date"]).select(
        F.lit(MERGED).alias("product"), F.col("day").alias("list_date"), "parent_merchant"
    )
    merged_dates = _list_dates(every_date.select(F.lit(MERGED).alias("product"), F.col("day").alias("list_date")), as_of)
    return _changes(active.unionByName(merged.distinct()), dates.unionByName(merged_dates))


def coverage_sheet(lists: DataFrame, calendar: DataFrame, results: DataFrame, metrics: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per company on a product's newest list: its products, current
    quarter, latest published quarter and how well the panel matched results."""

    def latest(rows: DataFrame, label: str, name: str) -> DataFrame:
        by_time = F.struct(fiscal_year(label).alias("year"), fiscal_quarter(label).alias("quarter"), F.col(label).alias("label"))
        return rows.groupBy("parent_merchant").agg(F.max(by_time)["label"].alias(name))

    current = latest(calendar.filter(is_prelim("label")), "label", "current_label")
    published = results.filter((F.col("reported_date") <= F.lit(as_of)) & is_quarter_label("quarter"))
    match = metrics.groupBy("parent_merchant").agg(
        F.max(F.when(F.col("measure") == "cs", F.col("quarters"))).alias("quarters"),
        *(F.max(F.when(F.col("measure") == m, F.col("mean_absolute_error"))).alias(f"{m}_mean_absolute_error") for m in ("cs", "index")),
    )
    companies = current_lists(lists, as_of).groupBy("parent_merchant").agg(F.array_sort(F.collect_set("product")).alias("products"))
    return (
        companies.join(current, "parent_merchant", "left")
        .join(latest(published, "quarter", "last_reported_quarter"), "parent_merchant", "left")
        .join(match, "parent_merchant", "left")
    )


def current_lists(lists: DataFrame, as_of: dt.date) -> DataFrame:
    """``product`` and ``parent_merchant`` of all companies on the products' newest lists."""
    newest = _list_dates(lists, as_of).filter("next_list IS NULL").select("product", "list_date")
    return _on_list(lists, as_of).join(F.broadcast(newest), ["product", "list_date"], "left_semi").select("product", "parent_merchant")
