"""Adjusted date windows around 53-week quarters.

One function builds all five kinds of window from an offset table. Each
window keeps the original period ``[begin_date, end_date]`` and adds an
adjusted one ``[begin_date_adjusted, end_date_final]``; the offsets apply to
both years of a pair and ``days`` stays the unadjusted length.

=================  ======================================  ===============
mode               periods                                 offsets (days)
=================  ======================================  ===============
extra_week         flagged quarters and prior years        begin +0, end -7
ratio              flagged quarters and prior years        begin +7, end 0
lapping            periods after a flagged quarter         begin +7, end 0
calendar_shift     periods after a flagged quarter         +7, +7
prelim             Prelim rows in the flagged series       +7, +7
=================  ======================================  ===============

The third offset moves the report end date like the end date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.labels import PRELIM_PREFIX
from fiscalpanel.operators.extra_week import MIN_PERIOD_DAYS, extra_week_quarters, shifted_quarters

# Offsets in days: (begin_date, end_date, report_end_date).
WINDOW_OFFSETS: dict[str, tuple[int, int, int]] = {
    "extra_week": (0, -7, -7),
    "ratio": (7, 0, 0),
    "lapping": (7, 0, 0),
    "calendar_shift": (7, 7, 7),
    "prelim": (7, 7, 7),
}
MODES = list(WINDOW_OFFSETS)

WINDOW_COLUMNS = [
    "parent_merchant",
    "label",
    "series",
    "begin_date",
    "end_date",
    "days",
    "report_days",
    "report_end_date",
    "days_left",
    "begin_date_adjusted",
    "end_date_adjusted",
    "report_end_date_adjusted",
    "end_date_final",
]


def window_membership(calendar: DataFrame, flags: DataFrame, modes: list[str]) -> DataFrame:
    """``(parent_merchant, label, mode)`` of every period a window mode applies to.

    The extra-week quarters serve two modes, the shifted quarters two more,
    and the Prelim rows of a flagged series the last; each set is derived once.
    """
    unknown = set(modes) - set(WINDOW_OFFSETS)
    if unknown:
        raise ValueError(f"unknown window modes {sorted(unknown)}")
    parts = []
    quarter_modes = [m for m in ("extra_week", "ratio") if m in modes]
    if quarter_modes:
        parts.append(extra_week_quarters(flags).withColumn("mode", F.explode(F.array(*map(F.lit, quarter_modes)))))
    shift_modes = [m for m in ("lapping", "calendar_shift") if m in modes]
    if shift_modes:
        parts.append(shifted_quarters(calendar, flags).withColumn("mode", F.explode(F.array(*map(F.lit, shift_modes)))))
    if "prelim" in modes:
        series = flags.select(
            "parent_merchant", F.concat(F.lit(PRELIM_PREFIX), F.substring("label", 1, 2)).alias("series")
        ).distinct()
        parts.append(
            calendar.join(series, ["parent_merchant", "series"], "left_semi")
            .select("parent_merchant", "label")
            .withColumn("mode", F.lit("prelim"))
        )
    if not parts:
        return calendar.select("parent_merchant", "label", F.lit("").alias("mode")).filter(F.lit(False))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _offset(mode: F.Column, position: int) -> F.Column:
    expr = None
    for m, offsets in WINDOW_OFFSETS.items():
        expr = (F.when(mode == m, offsets[position]) if expr is None else expr.when(mode == m, offsets[position]))
    return expr


def adjust_windows(periods: DataFrame, mode: str | None = None) -> DataFrame:
    """Keep periods of at least 14 days and add the adjusted window.

    ``mode`` names one window mode; without it the periods carry a ``mode``
    column and each row takes that mode's offsets.
    """
    m = F.lit(mode) if mode is not None else F.col("mode")
    out = (
        periods.filter(F.col("days") >= MIN_PERIOD_DAYS)
        .withColumn("days_left", F.col("report_days") - F.col("days"))
        .withColumn("begin_date_adjusted", F.date_add("begin_date", _offset(m, 0)))
        .withColumn("end_date_adjusted", F.date_add("end_date", _offset(m, 1)))
        .withColumn("report_end_date_adjusted", F.date_add("report_end_date", _offset(m, 2)))
        .withColumn("end_date_final", F.col("end_date_adjusted"))
    )
    return out.select(*WINDOW_COLUMNS, *(["mode"] if mode is None else []))


def all_windows(calendar: DataFrame, flags: DataFrame, modes: list[str] | None = None) -> DataFrame:
    """Windows of several modes stacked with a ``mode`` column, so one pass
    over the sales serves every report."""
    modes = list(MODES if modes is None else modes)
    cal = calendar.join(flags.select("parent_merchant").distinct(), "parent_merchant", "left_semi")
    periods = cal.join(window_membership(calendar, flags, modes).distinct(), ["parent_merchant", "label"])
    return adjust_windows(periods)


def windows(calendar: DataFrame, flags: DataFrame, mode: str) -> DataFrame:
    """The adjusted windows of one mode."""
    return all_windows(calendar, flags, [mode]).drop("mode")
