"""The weekly adjusted panel sales run.

One calendar, rolled to the run's cutoff, drives everything: extra-week
flags, the five window modes, the staged sales, and the cs and index reports
with their ratios. The calendar, flags and windows are small and are
checkpointed to the shared checkpoint folder so every output is built from
the same snapshot. The sales are read once: staged rows are aggregated per
company, brand and day, then one conditional aggregate over the stacked
windows of all modes yields both measures for every report (instead of one
scan per report and measure).
"""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.operators.calendar_roll import roll_calendar
from fiscalpanel.operators.denominators import daily_panel_denominator, pair_denominators, period_denominators_all
from fiscalpanel.operators.joins import broadcast_if_small
from fiscalpanel.operators.extra_week import detect_extra_weeks, extra_week_quarters, shifted_quarters
from fiscalpanel.operators.reports import (
    EXTRA_WEEK_QUARTER_DAYS,
    REPORT_SORT,
    attach_denominators,
    attach_report_lines,
    blend_captive,
    report_lines,
    keep_before_reported,
    keep_prior_days,
    merge_lapping,
    prelim_ratios,
    suppress_periods,
)
from fiscalpanel.operators.sales import daily_sales, pair_year_over_year, period_sales, period_sales_all, stage_daily_sales
from fiscalpanel.operators.windows import MODES, WINDOW_COLUMNS, all_windows
from fiscalpanel.params import RunParams
from fiscalpanel.plans import monthly_sales
from fiscalpanel.sources.store import TableStore
from fiscalpanel.sources.tables import Inputs

log = logging.getLogger(__name__)

KEYS = ["mode", "parent_merchant", "label"]

# The sixteen published outputs of a run, in publishing order.
RUN_OUTPUTS = [
    "detect_extra_weeks",
    "extra_week_quarters",
    "shifted_quarters",
    "stage_daily_sales",
    "extra_week_report_cs",
    "extra_week_report_index",
    "calendar_shift_final_cs",
    "calendar_shift_final_index",
    "lapping_report_cs",
    "lapping_report_index",
    "ratio_report_cs",
    "ratio_report_index",
    "prelim_report_cs",
    "prelim_report_index",
    "prelim_ratios_cs",
    "prelim_ratios_index",
]

UNSORTED_OUTPUTS = {"detect_extra_weeks", "extra_week_quarters", "shifted_quarters", "stage_daily_sales"}


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


class AdjustedPanelSales:
    """Lazily built tables of one run; each is computed at most once.

    ``modes`` limits the window modes, for jobs that need only some reports.
    """

    def __init__(self, inputs: Inputs, params: RunParams, modes: list[str] | None = None):
        self.inputs = inputs
        self.params = params
        self.modes = list(MODES if modes is None else modes)
        self._reports: dict[tuple[str, str], DataFrame] = {}
        self._reports_lock = threading.Lock()

    # -- calendar and flags -------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return _checkpoint(roll_calendar(self.inputs.schedule, self.params.as_of))

    @cached_property
    def flags(self) -> DataFrame:
        return _checkpoint(detect_extra_weeks(self.calendar, self.inputs.covered))

    @cached_property
    def extra_week_quarters(self) -> DataFrame:
        return extra_week_quarters(self.flags)

    @cached_property
    def shifted_quarters(self) -> DataFrame:
        return shifted_quarters(self.calendar, self.flags)

    @cached_property
    def windows(self) -> DataFrame:
        return _checkpoint(all_windows(self.calendar, self.flags, self.modes))

    def windows_of(self, mode: str) -> DataFrame:
        return self.windows.filter(F.col("mode") == mode).select(*WINDOW_COLUMNS)

    # -- sales -----------------------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        return stage_daily_sales(self.inputs.sales, self.inputs.options, self.flags)

    def use_staged(self, staged: DataFrame) -> None:
        """Aggregate from a published copy of the staged rows from now on."""
        self.__dict__["staged"] = staged

    def use_monthly_sales(self, store: TableStore) -> None:
        """Aggregate from the sales stored by month, and open only the months that a window touches.

        Rows keep the company and brand that their tab had when their month was written.
        """
        stored = monthly_sales.sales_of_months(store, self.window_months)
        self.use_staged(stored.join(self.flags.select("parent_merchant").distinct(), "parent_merchant", "left_semi"))

    @cached_property
    def window_months(self) -> list:
        """First days of the months any window touches; as many as the calendar has at most."""
        lo, hi = F.least("begin_date", "begin_date_adjusted"), F.greatest("end_date", "end_date_final")
        months = F.sequence(F.trunc(lo, "month"), hi, F.expr("INTERVAL 1 MONTH"))
        return [r["month"] for r in self.windows.filter(lo <= hi).select(F.explode(months).alias("month")).distinct().collect()]

    @cached_property
    def window_span(self) -> tuple:
        """First and last day any window touches (one small aggregate)."""
        w = self.windows
        row = w.agg(
            F.min(F.least("begin_date", "begin_date_adjusted")).alias("lo"),
            F.max(F.greatest("end_date", "end_date_final")).alias("hi"),
        ).first()
        return row["lo"], row["hi"]

    def totals_plan(self) -> DataFrame:
        """The period-totals plan before it is checkpointed.

        The sales are bounded to the days the windows touch first; the bound
        reaches the scan as a pushed filter, so date-partitioned or
        date-sorted storage skips the rest.
        """
        lo, hi = self.window_span
        if lo is None:
            staged = self.staged.filter(F.lit(False))
        else:
            staged = self.staged.filter(F.col("date").between(F.lit(lo), F.lit(hi)))
        return period_sales_all(daily_sales(staged), self.windows, KEYS)

    @cached_property
    def totals(self) -> DataFrame:
        """Both measures for every window mode, window and brand."""
        return _checkpoint(self.totals_plan())

    @cached_property
    def denom_totals(self) -> DataFrame:
        daily = daily_panel_denominator(self.inputs.denom, self.params.panel_cobrands)
        return _checkpoint(period_denominators_all(daily, self.windows, KEYS))

    def period_sales(self, mode: str, measure: str) -> DataFrame:
        t = self.totals.filter(F.col("mode") == mode)
        return period_sales(t, measure, KEYS).drop("mode")

    def pairs(self, mode: str, measure: str) -> DataFrame:
        p = pair_year_over_year(self.period_sales(mode, measure))
        return p.distinct() if measure == "index" else p

    def period_denominators(self, mode: str) -> DataFrame:
        return self.denom_totals.filter(F.col("mode") == mode).drop("mode")

    def denominator_pairs(self, mode: str) -> DataFrame:
        return pair_denominators(self.period_denominators(mode))

    # -- reports ---------------------------------------------------------------
    def _filter(self, report: DataFrame, mode: str) -> DataFrame:
        if mode == "calendar_shift":
            return keep_prior_days(report, EXTRA_WEEK_QUARTER_DAYS, equal=False)
        if mode == "lapping":
            return keep_prior_days(report, EXTRA_WEEK_QUARTER_DAYS, equal=True)
        if mode == "ratio":
            return keep_before_reported(report, self.inputs.reported, on="current_label")
        if mode == "prelim":
            return keep_before_reported(report, self.inputs.reported, on="previous_label")
        return report

    @cached_property
    def lines(self) -> DataFrame:
        """Report lines keyed for matching, size-checked once for broadcast."""
        return broadcast_if_small(_checkpoint(report_lines(self.inputs.options)))

    def report(self, mode: str, measure: str) -> DataFrame:
        """The report of a window mode: cs, or index with denominators.

        Reports feed several outputs (merges, ratios, blends), so each is
        cached after its first use; lost cached blocks are recomputed from the
        checkpointed totals.
        """
        key = (mode, measure)
        with self._reports_lock:
            return self._report_locked(key)

    def _report_locked(self, key: tuple[str, str]) -> DataFrame:
        mode, measure = key
        if key not in self._reports:
            if measure == "cs":
                rep = attach_report_lines(self.pairs(mode, "cs"), self.lines, "cs")
            else:
                rep = attach_report_lines(self.pairs(mode, "index"), self.lines, "index")
                rep = attach_denominators(rep, self.denominator_pairs(mode))
            self._reports[key] = self._filter(rep, mode).persist()
        return self._reports[key]

    def store_sales_report(self, mode: str) -> DataFrame:
        """A cs-shaped report built on the index measure (store sales)."""
        rep = attach_report_lines(pair_year_over_year(self.period_sales(mode, "index")), self.lines, "cs")
        return self._filter(rep, mode)

    def prelim_ratios(self, measure: str) -> DataFrame:
        return prelim_ratios(self.report("prelim", measure), self.report("ratio", measure), measure)

    def merged_calendar_shift(self, measure: str) -> DataFrame:
        return merge_lapping(self.report("calendar_shift", measure), self.report("lapping", measure), self.flags)

    def calendar_shift_final(self, measure: str) -> DataFrame:
        return suppress_periods(
            self.merged_calendar_shift(measure),
            self.report("lapping", measure),
            self.params.suppressed_label,
            self.params.named_parents,
        )

    def captive_blend(self) -> DataFrame:
        return blend_captive(self.report("calendar_shift", "cs"), self.store_sales_report("calendar_shift"), self.inputs.options)

    def output(self, name: str) -> DataFrame:
        """One of the sixteen run outputs by name."""
        simple = {
            "detect_extra_weeks": lambda: self.flags,
            "extra_week_quarters": lambda: self.extra_week_quarters,
            "shifted_quarters": lambda: self.shifted_quarters,
            "stage_daily_sales": lambda: self.staged,
        }
        if name in simple:
            return simple[name]()
        kind, measure = name.rsplit("_", 1)
        if kind == "calendar_shift_final":
            return self.calendar_shift_final(measure)
        if kind == "prelim_ratios":
            return self.prelim_ratios(measure)
        return self.report(kind.removesuffix("_report"), measure)

    # -- publishing ------------------------------------------------------------
    def release(self) -> None:
        """Drop the cached reports once their outputs are written."""
        for df in self._reports.values():
            df.unpersist()
        self._reports.clear()

    def _publish_one(self, store: TableStore, name: str) -> tuple[str, int]:
        sort_by = None if name in UNSORTED_OUTPUTS else REPORT_SORT
        written = store.publish(self.output(name), name, sort_by=sort_by)
        if name == "stage_daily_sales":
            self.use_staged(written)
        n = written.count()
        log.info("published %s: %d rows", name, n)
        return name, n

    def publish(self, store: TableStore, fail_after: int | None = None, parallelism: int = 4) -> DataFrame:
        """Publish all sixteen outputs as new versions; return their row counts.

        The label tables and the staged rows are published first; the
        period totals are then built once from that complete staged copy, and
        the reports, which only read those totals, are written as concurrent
        Spark jobs. ``fail_after`` stops the run after that many outputs
        (used to exercise restarts).
        """
        names = RUN_OUTPUTS if fail_after is None else RUN_OUTPUTS[:fail_after]
        head = [n for n in names if n in UNSORTED_OUTPUTS]
        tail = [n for n in names if n not in UNSORTED_OUTPUTS]
        counts = dict(self._publish_one(store, n) for n in head)
        if tail:
            # Shared inputs are built once, before the concurrent writers start.
            _ = self.totals, self.denom_totals, self.flags, self.lines
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                counts.update(pool.map(lambda n: self._publish_one(store, n), tail))
        self.release()
        if fail_after is not None:
            raise RuntimeError(f"run stopped after {len(counts)} outputs")
        spark = self.inputs.spark
        return spark.createDataFrame([(n, counts[n]) for n in RUN_OUTPUTS], "output string, row_count bigint")
