"""Panel transaction denominators.

The core panel is the slice of ``daily_denom`` with no blend filter, no
source tag and a card programme in the panel list. Its daily total is one row
per day - bounded by the date span, not by data volume - so it is the side
that gets broadcast when it meets the period windows on the day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.labels import shift_label
from fiscalpanel.functions.money import AMOUNT_SUM_TYPE, safe_ratio
from fiscalpanel.operators.joins import broadcast_if_small, window_days

DENOM_PAIR_COLUMNS = [
    "parent_merchant",
    "current_label",
    "previous_label",
    "previous_denom_unadjusted",
    "previous_denom_adjusted",
    "current_denom_unadjusted",
    "current_denom_adjusted",
    "current_days",
    "previous_days",
]


def panel_rows(denom: DataFrame, cobrands: Sequence[int]) -> DataFrame:
    """Rows of the core panel slice; the predicates push into the scan."""
    return denom.filter(
        F.col("blended_denom_filter").isNull()
        & F.col("source").isNull()
        & F.col("cobrand_id").isin(list(cobrands))
    )


def daily_panel_denominator(denom: DataFrame, cobrands: Sequence[int]) -> DataFrame:
    """Daily core-panel transactions, row count and cobrands present."""
    return (
        panel_rows(denom, cobrands)
        .groupBy("optimized_date")
        .agg(
            F.sum("transactions").cast(AMOUNT_SUM_TYPE).alias("transactions"),
            F.count(F.lit(1)).alias("panel_rows"),
            F.countDistinct("cobrand_id").alias("cobrands"),
        )
    )


def period_denominators_all(daily_panel: DataFrame, windows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Panel transactions of every window over the original and adjusted range.

    A window yields a row only when panel rows fall in both ranges. Windows
    are joined on their own key, so a missing period of one company never
    shifts another. Windows with one label but different dates stay apart.
    """
    keys = keys or ["parent_merchant", "label"]
    wd = window_days(windows, keys + ["days"]).withColumnRenamed("date", "optimized_date")
    # One row per day: computed once, for the size check and the join.
    daily_panel = daily_panel.checkpoint(eager=True)
    joined = wd.join(broadcast_if_small(daily_panel), "optimized_date")
    o, a = F.col("in_original"), F.col("in_adjusted")
    extra = [k for k in keys if k not in ("parent_merchant", "label")]
    return (
        joined.groupBy(*keys, "days", "begin_date", "end_date", "begin_date_adjusted", "end_date_final")
        .agg(
            F.sum(F.when(o, F.col("transactions"))).cast(AMOUNT_SUM_TYPE).alias("unadjusted_denom"),
            F.sum(F.when(a, F.col("transactions"))).cast(AMOUNT_SUM_TYPE).alias("adjusted_denom"),
            F.sum(F.when(o, F.col("panel_rows"))).alias("_rows_original"),
            F.sum(F.when(a, F.col("panel_rows"))).alias("_rows_adjusted"),
        )
        .filter((F.col("_rows_original") > 0) & (F.col("_rows_adjusted") > 0))
        .select(*extra, "parent_merchant", "label", "days", "unadjusted_denom", "adjusted_denom")
    )


def pair_denominators(denoms: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each period's denominators next to those of the same quarter a year later."""
    extra = [k for k in (keys or []) if k not in ("parent_merchant", "label")]
    prev = denoms.select(
        *extra,
        "parent_merchant",
        F.col("label").alias("previous_label"),
        shift_label("label", 1).alias("current_label"),
        F.col("unadjusted_denom").alias("previous_denom_unadjusted"),
        F.col("adjusted_denom").alias("previous_denom_adjusted"),
        F.col("days").alias("previous_days"),
    )
    cur = denoms.select(
        *extra,
        "parent_merchant",
        F.col("label").alias("current_label"),
        F.col("unadjusted_denom").alias("current_denom_unadjusted"),
        F.col("adjusted_denom").alias("current_denom_adjusted"),
        F.col("days").alias("current_days"),
    )
    return prev.join(cur, [*extra, "parent_merchant", "current_label"]).select(*extra, *DENOM_PAIR_COLUMNS)


def sales_normalization_table(sales: DataFrame, daily_panel: DataFrame) -> DataFrame:
    """Daily sales of every tab next to the core-panel transactions of the day.

    ``cs_per_txn`` and ``index_per_txn`` divide the day's sales by the panel's
    transactions, so days and periods with different panel sizes become
    comparable; they are null when the panel has no (or zero) transactions
    that day. The panel table has one row per day, so it is broadcast.
    """
    daily = sales.groupBy("tab", "date").agg(
        F.sum("cs_amount_all").cast(AMOUNT_SUM_TYPE).alias("cs_amount"),
        F.sum("index_blended_amount_all").cast(AMOUNT_SUM_TYPE).alias("index_amount"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    panel = daily_panel.checkpoint(eager=True).select(F.col("optimized_date").alias("date"), F.col("transactions").alias("panel_transactions"))
    out = daily.join(broadcast_if_small(panel), "date", "left")
    return out.select(
        "tab",
        "date",
        "cs_amount",
        "index_amount",
        "deliveries",
        "panel_transactions",
        safe_ratio(F.col("cs_amount"), F.col("panel_transactions")).alias("cs_per_txn"),
        safe_ratio(F.col("index_amount"), F.col("panel_transactions")).alias("index_per_txn"),
    )
