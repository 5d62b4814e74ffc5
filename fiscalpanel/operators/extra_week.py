"""Finding 53-week-year quarters and the periods their extra week distorts.

A 52/53-week fiscal year has 13-week quarters of 91 days; every five or six
years one quarter gets a 14th week (98 days). Comparing that quarter with the
prior year, and the following year with it, is off by one week; these
operators find the quarters concerned. All inputs are calendar-sized tables
(companies x periods), so the windows below partition by company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.functions.labels import is_prelim, is_quarter_label, shift_label

RECENT_QUARTERS = 9
FLAGGABLE_RANKS = 5
LOOKBACK = 4
EXTRA_WEEK_DAYS = 7
SHIFT_HORIZON_DAYS = 360
MIN_PERIOD_DAYS = 14


def covered_parents(covered: DataFrame) -> DataFrame:
    """Distinct company names of the coverage list, compared as exact strings."""
    return covered.select("parent_merchant").filter(F.col("parent_merchant").isNotNull()).distinct()


def detect_extra_weeks(calendar: DataFrame, covered: DataFrame) -> DataFrame:
    """Recent quarters seven report days longer than four quarters earlier.

    Per covered company the finished (non-Prelim) quarters are ranked newest
    first by end date (ties: label descending); of the nine newest, rank r
    (1-5) is flagged when its report_days exceed those of rank r+4 by 7.
    """
    w = Window.partitionBy("parent_merchant").orderBy(F.col("end_date").desc(), F.col("label").desc())
    ranked = (
        calendar.filter(~F.coalesce(is_prelim("label"), F.lit(False)))
        .join(covered_parents(covered), "parent_merchant", "left_semi")
        .withColumn("recency_rank", F.row_number().over(w))
        .filter(F.col("recency_rank") <= RECENT_QUARTERS)
        .withColumn("prior_report_days", F.lead("report_days", LOOKBACK).over(w))
    )
    return ranked.filter(
        (F.col("recency_rank") <= FLAGGABLE_RANKS)
        & (F.col("report_days") - F.col("prior_report_days") == EXTRA_WEEK_DAYS)
    ).select(
        "parent_merchant",
        "label",
        F.col("recency_rank").cast("int").alias("recency_rank"),
        "report_days",
        F.col("prior_report_days").cast("int").alias("prior_report_days"),
    )


def extra_week_quarters(flags: DataFrame) -> DataFrame:
    """Each flagged quarter and the same quarter one year earlier."""
    return flags.select(
        "parent_merchant",
        F.explode(F.array(F.col("label"), shift_label("label", -1))).alias("label"),
    ).distinct()


def shifted_quarters(calendar: DataFrame, flags: DataFrame) -> DataFrame:
    """Periods starting within a year after a flagged quarter, with their
    prior-year labels.

    A period b qualifies when ``T < b.report_start_date < T + 360`` for the
    flagged quarter's report end T, ``b.days >= 14``, and the company's
    calendar also has b's prior-year label. Prelim periods qualify.
    """
    anchors = calendar.join(flags.select("parent_merchant", "label"), ["parent_merchant", "label"], "left_semi")
    anchors = anchors.select("parent_merchant", F.col("report_end_date").alias("_t"))
    labels = calendar.select("parent_merchant", F.col("label").alias("_prior_label")).distinct()
    b = (
        calendar.filter(F.col("days") >= MIN_PERIOD_DAYS)
        .join(anchors, "parent_merchant")
        .filter(
            (F.col("report_start_date") > F.col("_t"))
            & (F.col("report_start_date") < F.date_add("_t", SHIFT_HORIZON_DAYS))
        )
        .withColumn("_prior_label", shift_label("label", -1))
        .join(labels, ["parent_merchant", "_prior_label"], "left_semi")
    )
    return b.select(
        "parent_merchant", F.explode(F.array(F.col("label"), F.col("_prior_label"))).alias("label")
    ).distinct()


def extra_week_history(schedule: DataFrame) -> DataFrame:
    """Every quarter over the whole schedule seven report days longer than the
    same quarter a year earlier; future periods count, no coverage filter."""
    q = schedule.filter(is_quarter_label("label")).select("parent_merchant", "label", "report_days").distinct()
    prior = q.select(
        "parent_merchant",
        F.col("label").alias("_prior_label"),
        F.col("report_days").alias("prior_report_days"),
    )
    return (
        q.withColumn("_prior_label", shift_label("label", -1))
        .join(prior, ["parent_merchant", "_prior_label"])
        .filter(F.col("report_days") - F.col("prior_report_days") == EXTRA_WEEK_DAYS)
        .select("parent_merchant", "label", "report_days", "prior_report_days")
        .distinct()
    )
