"""Panel sales per report line and period, and their year-over-year pairs.

Sales arrive as deliveries per report line (``tab``) and day. A tab maps to a
company and brand through the report options; names with ``_adjusted`` map
to the same keys as without it. ``merchant = 'all'`` is the company total as
delivered, never a rollup of brands.

Plan shape for scale: the sales scan prunes to the needed columns, joins the
(size-checked, broadcast) tab map, and is aggregated to one row per company,
brand and day before anything else - partial aggregation collapses the
many deliveries of hot tabs on the map side. Only that daily table meets the
period windows, through an equi-join on (company, day). One aggregate then
serves every window mode and both measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.functions.labels import shift_label
from fiscalpanel.functions.money import AMOUNT_SUM_TYPE
from fiscalpanel.functions.names import strip_adjusted
from fiscalpanel.operators.joins import broadcast_if_small, window_days

MEASURES = {"cs": "cs_amount_all", "index": "index_blended_amount_all"}

PERIOD_COLUMNS = [
    "parent_merchant",
    "merchant",
    "label",
    "days",
    "begin_date",
    "end_date",
    "begin_date_adjusted",
    "end_date_final",
    "transaction_amount",
    "transaction_amount_adjusted",
]

PAIR_COLUMNS = [
    "parent_merchant",
    "merchant",
    "days",
    "previous_label",
    "current_begin_date",
    "current_end_date",
    "current_begin_date_adjusted",
    "current_end_date_final",
    "current_label",
    "previous_transaction_amount",
    "previous_transaction_amount_adjusted",
    "current_transaction_amount",
    "current_transaction_amount_adjusted",
]


def report_line_map(options: DataFrame) -> DataFrame:
    """Every report line with the company and brand keys used for matching."""
    keyed = options.select(
        "tab",
        "order_id",
        "format_name",
        "format",
        strip_adjusted("parent_merchant").alias("parent_key"),
        strip_adjusted("merchant").alias("merchant_key"),
        (F.col("parent_merchant").contains("_adjusted") | F.col("merchant").contains("_adjusted")).alias(
            "has_adjusted_name"
        ),
    )
    w = Window.partitionBy("parent_key", "merchant_key")
    return keyed.withColumn("line_count", F.count(F.lit(1)).over(w))


def tab_keys(options: DataFrame) -> DataFrame:
    """``tab -> (parent_merchant, merchant)`` with ``_adjusted`` removed."""
    return options.select(
        "tab",
        strip_adjusted("parent_merchant").alias("parent_merchant"),
        strip_adjusted("merchant").alias("merchant"),
    )


def map_sales(sales: DataFrame, options: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Sales rows of mapped tabs with company and brand keys; optionally only
    for the companies in ``parents``. Unmapped tabs drop out."""
    lines = tab_keys(options)
    if parents is not None:
        lines = lines.join(parents.select("parent_merchant").distinct(), "parent_merchant", "left_semi")
    return sales.join(broadcast_if_small(lines), "tab")


def stage_daily_sales(sales: DataFrame, options: DataFrame, flags: DataFrame) -> DataFrame:
    """Sales rows of flagged companies mapped to company and brand keys.

    Every delivery row is kept, repeats included; measures keep their nulls.
    """
    return map_sales(sales, options, flags).select(
        "parent_merchant",
        "merchant",
        "tab",
        "date",
        "cs_amount_all",
        "index_blended_amount_all",
        "loaded_at",
    )


def daily_sales(staged: DataFrame, load_time=None) -> DataFrame:
    """One row per company, brand and day: both measures summed, and the
    number of delivery rows (a day exists as soon as one row does).

    With ``load_time`` the cs sum and row count of deliveries loaded by then
    are added, to reproduce what an earlier run saw.
    """
    aggs = [
        F.sum("cs_amount_all").alias("cs"),
        F.sum("index_blended_amount_all").alias("index"),
        F.count(F.lit(1)).alias("rows"),
    ]
    if load_time is not None:
        loaded = F.col("loaded_at") <= F.lit(load_time)
        aggs += [
            F.sum(F.when(loaded, F.col("cs_amount_all"))).alias("cs_loaded"),
            F.sum(F.when(loaded, F.lit(1))).alias("rows_loaded"),
        ]
    return staged.groupBy("parent_merchant", "merchant", "date").agg(*aggs)


def period_sales_all(daily: DataFrame, windows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sales of every window and brand over the original and adjusted range.

    ``windows`` may stack several modes (``keys`` then includes ``mode``). A
    window and brand yield a row only when the brand has delivery rows in both
    ranges; a sum of only null amounts stays null.
    """
    keys = keys or ["parent_merchant", "label"]
    wcols = keys + ["days"]
    wd = window_days(windows, wcols)
    joined = daily.join(broadcast_if_small(wd), ["parent_merchant", "date"])
    o, a = F.col("in_original"), F.col("in_adjusted")
    extra = [c for c in daily.columns if c in ("cs_loaded", "rows_loaded")]
    aggs = [
        F.sum(F.when(o, F.col("cs"))).cast(AMOUNT_SUM_TYPE).alias("cs_amount"),
        F.sum(F.when(a, F.col("cs"))).cast(AMOUNT_SUM_TYPE).alias("cs_amount_adjusted"),
        F.sum(F.when(o, F.col("index"))).cast(AMOUNT_SUM_TYPE).alias("index_amount"),
        F.sum(F.when(a, F.col("index"))).cast(AMOUNT_SUM_TYPE).alias("index_amount_adjusted"),
        F.sum(F.when(o, F.col("rows"))).alias("_rows_original"),
        F.sum(F.when(a, F.col("rows"))).alias("_rows_adjusted"),
    ]
    aggs += [F.sum(F.when(o, F.col(c))).alias(c) for c in extra]
    return (
        joined.groupBy(*wcols, "merchant", "begin_date", "end_date", "begin_date_adjusted", "end_date_final")
        .agg(*aggs)
        .filter((F.col("_rows_original") > 0) & (F.col("_rows_adjusted") > 0))
        .drop("_rows_original", "_rows_adjusted")
    )


def period_sales(totals: DataFrame, measure: str, keys: list[str] | None = None) -> DataFrame:
    """One measure of :func:`period_sales_all` in the report's column names."""
    extra = [k for k in (keys or []) if k not in ("parent_merchant", "label")]
    return totals.select(
        *extra,
        *PERIOD_COLUMNS[:8],
        F.col(f"{measure}_amount").alias("transaction_amount"),
        F.col(f"{measure}_amount_adjusted").alias("transaction_amount_adjusted"),
    )


def pair_year_over_year(periods: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each period next to the same quarter one year later.

    The prior-year period is ``previous``; by the report's naming, ``days`` and
    the four ``current_*`` dates are the prior-year period's. Labels pair on
    parsed quarter and four-digit year, so 4Q1999 pairs with 4Q2000.
    """
    extra = [k for k in (keys or []) if k not in ("parent_merchant", "label")]
    prev = periods.select(
        *extra,
        "parent_merchant",
        "merchant",
        "days",
        F.col("label").alias("previous_label"),
        F.col("begin_date").alias("current_begin_date"),
        F.col("end_date").alias("current_end_date"),
        F.col("begin_date_adjusted").alias("current_begin_date_adjusted"),
        F.col("end_date_final").alias("current_end_date_final"),
        shift_label("label", 1).alias("current_label"),
        F.col("transaction_amount").alias("previous_transaction_amount"),
        F.col("transaction_amount_adjusted").alias("previous_transaction_amount_adjusted"),
    )
    cur = periods.select(
        *extra,
        "parent_merchant",
        "merchant",
        F.col("label").alias("current_label"),
        F.col("transaction_amount").alias("current_transaction_amount"),
        F.col("transaction_amount_adjusted").alias("current_transaction_amount_adjusted"),
    )
    return prev.join(cur, [*extra, "parent_merchant", "merchant", "current_label"]).select(*extra, *PAIR_COLUMNS)
