"""Approximate statistics for monitoring, from mergeable sketches.

``percentile_approx`` and ``approx_count_distinct`` aggregate partially on
the map side and merge sketches after the shuffle, so no group is ever
collected into one task whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.money import AMOUNT_SUM_TYPE

# Rank error of the quantile sketch is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_daily_sales_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of each tab's daily cs totals."""
    daily = (
        sales.groupBy("tab", "date")
        .agg(F.sum("cs_amount_all").alias("total"))
        .filter(F.col("total").isNotNull())
    )
    q = daily.groupBy("tab").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("total", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        "tab",
        "days",
        F.col("_q")[0].cast(AMOUNT_SUM_TYPE).alias("p50"),
        F.col("_q")[1].cast(AMOUNT_SUM_TYPE).alias("p95"),
    )


def approx_active_tabs_weekly(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct tabs with cs sales per Monday-starting week."""
    rows = sales.filter(F.col("cs_amount_all").isNotNull()).withColumn(
        "week_start", F.date_trunc("week", F.col("date")).cast("date")
    )
    return rows.groupBy("week_start").agg(
        F.approx_count_distinct("tab", rsd).alias("active_tabs"),
        F.count(F.lit(1)).alias("rows"),
    )
