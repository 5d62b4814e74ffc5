"""Data-quality checks on the daily sales deliveries and the input keys.

Each check is a set-based Spark job. Exact-repeat detection groups by the
whole row (map-side combined, so a repeated row costs one shuffle record per
map task, not per copy) and then restores the original multiplicity with a
generator, instead of ranking copies inside one task per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.functions.money import AMOUNT_SUM_TYPE
from fiscalpanel.functions.names import strip_adjusted
from fiscalpanel.operators.joins import broadcast_if_small
from fiscalpanel.operators.sales import map_sales

SALES_COLUMNS = ["tab", "date", "cs_amount_all", "index_blended_amount_all", "loaded_at"]
LATE_AFTER_DAYS = 5
MICROS_PER_DAY = 86_400_000_000

# Copies of one identical row regenerated by a single task at most.
HOT_ROW_CHUNK = 100_000



def _copies(sales: DataFrame) -> DataFrame:
    """Distinct delivery rows with their number of copies (nulls equal nulls)."""
    return sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_deliveries(sales: DataFrame) -> DataFrame:
    """Delivery rows that arrived more than once, with their copy count."""
    return _copies(sales).filter(F.col("copies") >= 2)


def is_late(date_col: str = "date", loaded_col: str = "loaded_at") -> F.Column:
    """Loaded after 00:00 UTC of ``date + 5 days`` (time-zone independent)."""
    limit = F.unix_date(F.date_add(date_col, LATE_AFTER_DAYS)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.unix_micros(loaded_col) > limit


def _expand_copies(rows: DataFrame, chunk: int) -> DataFrame:
    """One row per copy again, numbered 1..copies.

    A row with more than ``chunk`` copies is first split into chunks of copy
    numbers that are spread over tasks, so one hot repeated row never
    regenerates all its copies inside a single task.
    """
    normal = rows.filter(F.col("copies") <= chunk).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    hot = rows.filter(F.col("copies") > chunk)
    starts = F.sequence(F.lit(1), F.col("copies"), F.lit(chunk))
    pieces = hot.withColumn("_start", F.explode(starts)).repartition("tab", "date", "loaded_at", "_start")
    spread = pieces.withColumn(
        "_copy", F.explode(F.sequence(F.col("_start"), F.least(F.col("copies"), F.col("_start") + (chunk - 1))))
    ).drop("_start")
    return normal.unionByName(spread)


def check_daily_sales(sales: DataFrame, options: DataFrame, chunk: int = HOT_ROW_CHUNK) -> DataFrame:
    """Every delivery row with the sorted list of rules it breaks.

    Of ``k`` identical rows, ``k - 1`` carry ``repeated_row``.
    """
    tabs = options.select("tab").distinct().withColumn("_mapped", F.lit(True))
    rows = _copies(sales).join(broadcast_if_small(tabs), "tab", "left")
    expanded = _expand_copies(rows, chunk)
    checks = [
        F.when(F.col("_mapped").isNull(), F.lit("unmapped_tab")),
        F.when(F.col("cs_amount_all").isNull(), F.lit("null_cs")),
        F.when(F.col("index_blended_amount_all").isNull(), F.lit("null_index")),
        F.when(F.col("cs_amount_all") < 0, F.lit("negative_cs")),
        F.when(F.col("_copy") > 1, F.lit("repeated_row")),
        F.when(is_late(), F.lit("late_delivery")),
    ]
    return expanded.select(*SALES_COLUMNS, F.array_sort(F.array_compact(F.array(*checks))).alias("reasons"))


def daily_sales_validation(sales: DataFrame, options: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into ``(quarantine, passed)``: quarantined rows carry
    their reasons, passed rows are unchanged."""
    checked = check_daily_sales(sales, options)
    quarantine = checked.filter(F.size("reasons") > 0)
    passed = checked.filter(F.size("reasons") == 0).select(*SALES_COLUMNS)
    return quarantine, passed


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """Number of quarantined rows per broken rule."""
    return quarantine.select(F.explode("reasons").alias("rule")).groupBy("rule").count()


def tab_coverage_gaps(sales: DataFrame) -> DataFrame:
    """Per tab: span of days with data, missing days inside it, longest run of
    missing days and row count.

    Rows are first reduced to one per tab and day; the gap window then runs
    over at most one row per day of the date span for each tab.
    """
    days = sales.groupBy("tab", "date").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("tab").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff("date", F.lag("date").over(w)) - 1)
    per_tab = gaps.groupBy("tab").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_with_rows"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
        F.sum("_rows").alias("row_count"),
    )
    missing = (F.datediff("last_date", "first_date") + 1 - F.col("days_with_rows")).cast("long")
    return per_tab.select(
        "tab", "first_date", "last_date", "days_with_rows", missing.alias("missing_days"), "longest_gap", "row_count"
    )


def unmatched_keys(
    sales: DataFrame, options: DataFrame, schedule: DataFrame, covered: DataFrame, reported: DataFrame
) -> DataFrame:
    """Keys of one input that are missing from the input they should match.

    Kinds: ``tab_without_line``, ``line_without_calendar``,
    ``covered_without_calendar`` and ``reported_without_calendar``; ``rows``
    counts the source rows carrying the key. Comparisons are exact strings.
    """
    parents = schedule.select(F.col("parent_merchant").alias("key_value")).distinct()
    line_tabs = options.select(F.col("tab").alias("key_value")).distinct()

    def missing(df: DataFrame, key: F.Column, kind: str, against: DataFrame) -> DataFrame:
        counted = df.select(key.alias("key_value")).groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
        return counted.join(against, "key_value", "left_anti").select(
            F.lit(kind).alias("kind"), "key_value", "rows"
        )

    return (
        missing(sales, F.col("tab"), "tab_without_line", broadcast_if_small(line_tabs))
        .unionByName(missing(options, strip_adjusted("parent_merchant"), "line_without_calendar", parents))
        .unionByName(missing(covered, F.col("parent_merchant"), "covered_without_calendar", parents))
        .unionByName(missing(reported, F.col("parent_merchant"), "reported_without_calendar", parents))
    )


def company_total_reconciliation(sales: DataFrame, options: DataFrame) -> DataFrame:
    """Per company and calendar month: the delivered total line next to the
    sum of its brand lines, for months having both."""
    m = map_sales(sales, options).withColumn("month", F.trunc("date", "month"))
    is_total = F.col("merchant") == "all"
    agg = m.groupBy("parent_merchant", "month").agg(
        F.sum(F.when(is_total, F.col("cs_amount_all"))).cast(AMOUNT_SUM_TYPE).alias("total_amount"),
        F.sum(F.when(~is_total, F.col("cs_amount_all"))).cast(AMOUNT_SUM_TYPE).alias("brand_amount"),
        F.count(F.when(is_total, F.lit(1))).alias("_total_rows"),
        F.count(F.when(~is_total, F.lit(1))).alias("_brand_rows"),
    )
    return agg.filter((F.col("_total_rows") > 0) & (F.col("_brand_rows") > 0)).select(
        "parent_merchant",
        "month",
        "total_amount",
        "brand_amount",
        (F.col("total_amount") - F.col("brand_amount")).alias("difference"),
    )
