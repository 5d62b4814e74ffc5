"""Report assembly: report lines, report filters, ratios, merges and blends.

All inputs here are period-level tables (report lines x periods), orders of
magnitude smaller than the daily sales, so joins among them are cheap; the
report-line map is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.labels import prelim, shift_label
from fiscalpanel.functions.money import safe_ratio
from fiscalpanel.operators.sales import PAIR_COLUMNS, report_line_map

EXTRA_WEEK_QUARTER_DAYS = 98

DENOM_COLUMNS = [
    "previous_denom_unadjusted",
    "previous_denom_adjusted",
    "current_denom_unadjusted",
    "current_denom_adjusted",
    "previous_days",
    "current_days",
]
CS_REPORT_COLUMNS = ["order_id", "format_name", *PAIR_COLUMNS, "method_flag"]
INDEX_REPORT_COLUMNS = ["order_id", "format_name", *PAIR_COLUMNS, *DENOM_COLUMNS, "method_flag"]
REPORT_SORT = ["order_id", "previous_label"]


def report_lines(options: DataFrame) -> DataFrame:
    """Report lines keyed for matching: company and brand keys, order, name."""
    return report_line_map(options).select(
        F.col("parent_key").alias("parent_merchant"),
        F.col("merchant_key").alias("merchant"),
        "order_id",
        "format_name",
    )


def attach_report_lines(pairs: DataFrame, lines: DataFrame, method: str, keys: list[str] | None = None) -> DataFrame:
    """One row per pair and matching report line, with its order and name.

    ``lines`` is :func:`report_lines` of the options (already size-checked
    for broadcast by the caller when reused). A pair matching both ``x`` and
    ``x_adjusted`` lines gives two rows with the same amounts; pairs without
    a line are dropped.
    """
    extra = [k for k in (keys or []) if k not in ("parent_merchant", "label")]
    return pairs.join(lines, ["parent_merchant", "merchant"]).select(
        *extra, "order_id", "format_name", *PAIR_COLUMNS, F.lit(method).alias("method_flag")
    )


def attach_denominators(report: DataFrame, denom_pairs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Inner-join the denominator pair of the same company and labels."""
    extra = [k for k in (keys or []) if k not in ("parent_merchant", "label")]
    joined = report.drop("method_flag").join(
        denom_pairs.select(*extra, "parent_merchant", "current_label", "previous_label", *DENOM_COLUMNS),
        [*extra, "parent_merchant", "current_label", "previous_label"],
    )
    return joined.select(*extra, *INDEX_REPORT_COLUMNS[:-1], F.lit("index").alias("method_flag"))


def keep_prior_days(report: DataFrame, days: int, equal: bool) -> DataFrame:
    """Rows whose prior-year period has (or has not) ``days`` days."""
    cond = F.col("days") == days if equal else F.col("days") != days
    return report.filter(cond)


def keep_before_reported(report: DataFrame, reported: DataFrame, on: str) -> DataFrame:
    """Rows whose label is one year before a quarter the company reports.

    ``on='current_label'`` keeps pairs whose current quarter is ``<q>Q<y-1>``
    for a reported ``<q>Q<y>`` (the ratio report); ``on='previous_label'``
    keeps Prelim pairs whose previous label is ``Prelim<q>Q<y-1>`` (the
    Prelim report). Exact strings; repeated reported rows change nothing.
    """
    before = shift_label("quarter", -1)
    label = before if on == "current_label" else prelim(before)
    keys = reported.select("parent_merchant", label.alias(on)).filter(F.col(on).isNotNull()).distinct()
    return report.join(keys, ["parent_merchant", on], "left_semi").select(*report.columns)


def prelim_ratios(prelim_report: DataFrame, ratio_report: DataFrame, method: str) -> DataFrame:
    """Attach to each Prelim row the correction ratios of the matching full
    quarter: the ratio row with the same report line name whose current label
    is the Prelim row's previous label without its prefix.

    cs adds ``transaction_amount_ratio``; index also ``denom_ratio`` and
    ``day_ratio``. The ratio row's adjusted amount (and, for index, adjusted
    denominator) must be positive.
    """
    b = ratio_report.select(
        F.col("format_name").alias("_b_format_name"),
        prelim("current_label").alias("_b_previous_label"),
        F.col("current_transaction_amount").alias("_b_amount"),
        F.col("current_transaction_amount_adjusted").alias("_b_amount_adjusted"),
        *(
            [
                F.col("current_denom_unadjusted").alias("_b_denom"),
                F.col("current_denom_adjusted").alias("_b_denom_adjusted"),
                F.col("current_days").alias("_b_current_days"),
                F.col("previous_days").alias("_b_previous_days"),
            ]
            if method == "index"
            else []
        ),
    )
    cond = F.col("_b_amount_adjusted") > 0
    if method == "index":
        cond = cond & (F.col("_b_denom_adjusted") > 0)
    b = b.filter(cond)
    joined = prelim_report.join(
        b,
        (prelim_report["format_name"] == b["_b_format_name"])
        & (prelim_report["previous_label"] == b["_b_previous_label"]),
    )
    ratios = [safe_ratio(F.col("_b_amount"), F.col("_b_amount_adjusted")).alias("transaction_amount_ratio")]
    if method == "index":
        ratios += [
            safe_ratio(F.col("_b_denom"), F.col("_b_denom_adjusted")).alias("denom_ratio"),
            safe_ratio(F.col("_b_current_days"), F.col("_b_previous_days")).alias("day_ratio"),
        ]
    return joined.select(*prelim_report.columns, *ratios)


def merge_lapping(shift_report: DataFrame, lapping_report: DataFrame, flags: DataFrame) -> DataFrame:
    """Calendar-shift rows plus the lapping rows whose current quarter is the
    one a year after a quarter flagged for the same company."""
    after_flag = flags.select("parent_merchant", shift_label("label", 1).alias("current_label")).distinct()
    lapping = lapping_report.join(after_flag, ["parent_merchant", "current_label"], "left_semi").select(
        *lapping_report.columns
    )
    return shift_report.unionByName(lapping.select(*shift_report.columns))


def suppress_periods(
    report: DataFrame, lapping_report: DataFrame, label: str, named_parents: Sequence[str]
) -> DataFrame:
    """Drop rows of one current label for companies in the lapping report or
    in ``named_parents``; every other row is kept unchanged."""
    lapping_parents = lapping_report.select("parent_merchant")
    named = report.sparkSession.createDataFrame([(p,) for p in named_parents], "parent_merchant string")
    targets = lapping_parents.unionByName(named).distinct().withColumn("current_label", F.lit(label))
    return report.join(targets, ["parent_merchant", "current_label"], "left_anti").select(*report.columns)


def blend_captive(volume: DataFrame, store: DataFrame, options: DataFrame) -> DataFrame:
    """Blend payment volume and store sales for captive report lines.

    ``volume`` and ``store`` are reports of the same shape; they pair on report
    line name and current label. The prior-year blended total uses the
    adjusted volume, the current totals the plain volume.
    """
    captive = options.filter(F.col("format") == "captive").select("format_name").distinct()
    v = volume.join(captive, "format_name", "left_semi").alias("v")
    s = store.select(
        "format_name",
        "current_label",
        F.col("previous_transaction_amount").alias("_s_previous"),
        F.col("current_transaction_amount").alias("_s_current"),
    )
    j = v.join(s, ["format_name", "current_label"])
    return j.select(
        "order_id",
        "format_name",
        "current_label",
        F.col("previous_transaction_amount_adjusted").alias("pv_previous_adjusted"),
        F.col("current_transaction_amount").alias("pv_current_adjusted"),
        F.col("_s_previous").alias("store_sales_previous_unadjusted"),
        F.col("_s_current").alias("store_sales_current_unadjusted"),
        (F.col("previous_transaction_amount_adjusted") + F.col("_s_previous")).alias("panel_sales_prior_blended"),
        (F.col("previous_transaction_amount") + F.col("_s_previous")).alias("panel_sales_prior"),
        (F.col("current_transaction_amount") + F.col("_s_current")).alias("panel_sales_current_blended"),
        (F.col("current_transaction_amount") + F.col("_s_current")).alias("panel_sales_current"),
    )
