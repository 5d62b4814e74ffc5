"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Run parameters
come from the session (see :class:`fiscalpanel.params.RunParams`); jobs that
publish tables or files write under the run's output folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalpanel.functions.labels import (
    fiscal_quarter,
    fiscal_year,
    is_prelim,
    is_valid_label,
    shift_label,
)
from fiscalpanel.operators import approx, backtest, convergence, coverage, fiscal, growth_model, quality, refresh, replay
from fiscalpanel.operators import calendar_roll as roll
from fiscalpanel.operators import extra_week as ew
from fiscalpanel.operators.calendar_checks import calendar_validation as _calendar_validation
from fiscalpanel.operators.calendar_checks import validate_schedule
from fiscalpanel.operators.denominators import daily_panel_denominator as _daily_panel_denominator
from fiscalpanel.operators.denominators import sales_normalization_table as _sales_normalization_table
from fiscalpanel.operators.sales import report_line_map as _report_line_map
from fiscalpanel.params import RunParams, output_root
from fiscalpanel.plans import monthly_sales
from fiscalpanel.plans.panel_sales import RUN_OUTPUTS, AdjustedPanelSales
from fiscalpanel.plans.weekly_calendar import calendar_roll_backfill as _backfill
from fiscalpanel.plans.weekly_calendar import calendar_weekly_changes as _calendar_weekly_changes
from fiscalpanel.plans.weekly_calendar import weekly_calendar_roll as _weekly_roll
from fiscalpanel.sources.calendar_file import read_delivered_schedule, read_lines
from fiscalpanel.sources.catalog import named_table
from fiscalpanel.sources.sql_batch import run_sql_batch, scripts_from_folder
from fiscalpanel.sources.store import TableStore
from fiscalpanel.sources.tables import Inputs
from fiscalpanel.streaming.sales_ingest import current_totals, start_ingest, table_stream

log = logging.getLogger(__name__)


def _setup(spark: SparkSession, data_dir: str | None) -> tuple[Inputs, RunParams]:
    return Inputs(spark, data_dir), RunParams.from_conf(spark)


def _store(spark: SparkSession, params: RunParams) -> TableStore:
    return TableStore(spark, f"{output_root(spark, params)}/tables", named=True)


def _publish(spark: SparkSession, params: RunParams, df: DataFrame, name: str, sort_by=None) -> DataFrame:
    return _store(spark, params).publish(df, name, sort_by=sort_by)


# -- labels and calendar ------------------------------------------------------


def parse_quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct schedule label parsed into Prelim flag, quarter and year,
    with the labels one year earlier and later."""
    inputs, _ = _setup(spark, data_dir)
    labels = inputs.schedule.select("label").filter(F.col("label").isNotNull()).distinct()
    return labels.select(
        "label",
        is_valid_label("label").alias("is_valid"),
        is_prelim("label").alias("is_prelim"),
        fiscal_quarter("label").alias("fiscal_quarter"),
        fiscal_year("label").alias("fiscal_year"),
        shift_label("label", -1).alias("prior_label"),
        shift_label("label", 1).alias("next_label"),
    )


def completed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters each company had finished by the data cutoff."""
    inputs, p = _setup(spark, data_dir)
    return roll.completed_periods(inputs.schedule, p.as_of)


def current_prelim_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-to-date Prelim rows of quarters holding the cutoff."""
    inputs, p = _setup(spark, data_dir)
    return roll.current_prelim_periods(inputs.schedule, p.as_of)


def prior_year_prelim_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-length prior-year twins of the current Prelim rows."""
    inputs, p = _setup(spark, data_dir)
    return roll.prior_year_prelim_twins(inputs.schedule, p.as_of)


def gap_prelim_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day placeholder Prelim pair for companies in a schedule gap."""
    inputs, p = _setup(spark, data_dir)
    return roll.gap_prelim_periods(inputs.schedule, p.as_of)


def resolve_overlapping_prelims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept Prelim pair of companies with overlapping current quarters."""
    inputs, p = _setup(spark, data_dir)
    return roll.resolve_overlapping_prelims(inputs.schedule, p.as_of)


def roll_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's calendar rolled to the data cutoff."""
    inputs, p = _setup(spark, data_dir)
    return roll.roll_calendar(inputs.schedule, p.as_of)


def weekly_calendar_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Friday job: roll the schedule and publish the weekly calendar file."""
    inputs, p = _setup(spark, data_dir)
    calendar, _ = _weekly_roll(inputs, p.as_of, f"{output_root(spark, p)}/calendar")
    return calendar


def load_delivered_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Friday's load: read the delivered schedule file at ``path``, roll it and
    publish it as catalog table ``parent_merchant_calendar``, which is returned."""
    p = RunParams.from_conf(spark)
    calendar = roll.roll_calendar(read_delivered_schedule(spark, path), p.as_of)
    names = {"begin_date": "period_begin_date", "end_date": "period_end_date"}
    _publish(spark, p, calendar.withColumnsRenamed(names), "parent_merchant_calendar")
    return named_table(spark, "parent_merchant_calendar")


def calendar_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the published weekly calendar file, in file order."""
    inputs, p = _setup(spark, data_dir)
    _, path = _weekly_roll(inputs, p.as_of, f"{output_root(spark, p)}/calendar")
    return read_lines(spark, path)


def calendar_roll_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly calendar of every Friday of a past range."""
    inputs, p = _setup(spark, data_dir)
    return _backfill(inputs.schedule, p.backfill_first, p.backfill_last)


# -- extra weeks and windows --------------------------------------------------


def detect_extra_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered companies whose recent quarter has an extra week."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=[]).flags


def extra_week_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged quarters and the same quarters one year earlier."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=[]).extra_week_quarters


def shifted_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in the year after a flagged quarter, with prior-year labels."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=[]).shifted_quarters


def extra_week_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 53-week-year quarters over the whole schedule."""
    inputs, _ = _setup(spark, data_dir)
    return ew.extra_week_history(inputs.schedule)


def _windows(mode: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        inputs, p = _setup(spark, data_dir)
        return AdjustedPanelSales(inputs, p, modes=[mode]).windows_of(mode)

    return job


def extra_week_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged quarters and prior years with the last week removed."""
    return _windows("extra_week")(spark, data_dir)


def ratio_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged quarters and prior years with the first week removed."""
    return _windows("ratio")(spark, data_dir)


def lapping_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods after a flagged quarter with the first week removed."""
    return _windows("lapping")(spark, data_dir)


def calendar_shift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods after a flagged quarter moved one week later."""
    return _windows("calendar_shift")(spark, data_dir)


def prelim_shift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prelim rows in the flagged quarter's series moved one week later."""
    return _windows("prelim")(spark, data_dir)


# -- sales, denominators and reports ------------------------------------------


def stage_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales of flagged companies, published as a table."""
    inputs, p = _setup(spark, data_dir)
    run = AdjustedPanelSales(inputs, p, modes=[])
    return _publish(spark, p, run.staged, "stage_daily_sales")


def report_line_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines with their matching keys and line counts."""
    inputs, _ = _setup(spark, data_dir)
    return _report_line_map(inputs.options)


def period_sales_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs sales per company, brand and extra-week window."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=["extra_week"]).period_sales("extra_week", "cs")


def period_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """index sales per company, brand and extra-week window."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=["extra_week"]).period_sales("extra_week", "index")


def yoy_pairs_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year pairs of cs period sales on the extra-week windows."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=["extra_week"]).pairs("extra_week", "cs")


def yoy_pairs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year pairs of index period sales on the extra-week windows."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=["extra_week"]).pairs("extra_week", "index")


def period_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel denominators per extra-week window."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=["extra_week"]).period_denominators("extra_week")


def denominator_yoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year pairs of panel denominators."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p, modes=["extra_week"]).denominator_pairs("extra_week")


def daily_panel_denominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily core-panel transaction totals."""
    inputs, p = _setup(spark, data_dir)
    return _daily_panel_denominator(inputs.denom, p.panel_cobrands)


_REPORT_MODES = {
    "extra_week_report": ["extra_week"],
    "calendar_shift_report": ["calendar_shift"],
    "lapping_report": ["lapping"],
    "ratio_report": ["ratio"],
    "prelim_report": ["prelim"],
    "prelim_ratios": ["prelim", "ratio"],
    "merge_lapping_rows": ["calendar_shift", "lapping"],
    "calendar_shift_final": ["calendar_shift", "lapping"],
}


def _run_output(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one run output alone and publish it as its own table."""
    inputs, p = _setup(spark, data_dir)
    kind, measure = name.rsplit("_", 1)
    run = AdjustedPanelSales(inputs, p, modes=_REPORT_MODES[kind])
    df = run.merged_calendar_shift(measure) if kind == "merge_lapping_rows" else run.output(name)
    written = _publish(spark, p, df, name, sort_by=["order_id", "previous_label"])
    run.release()
    return written


def extra_week_report_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs report of 53-week quarters with and without the extra week."""
    return _run_output("extra_week_report_cs", spark, data_dir)


def extra_week_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """index report of 53-week quarters with panel denominators."""
    return _run_output("extra_week_report_index", spark, data_dir)


def calendar_shift_report_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs report of periods after a 53-week quarter, shifted one week."""
    return _run_output("calendar_shift_report_cs", spark, data_dir)


def calendar_shift_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """index calendar-shift report with denominators."""
    return _run_output("calendar_shift_report_index", spark, data_dir)


def lapping_report_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs report lapping a 53-week quarter, first week removed."""
    return _run_output("lapping_report_cs", spark, data_dir)


def lapping_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """index lapping report with denominators."""
    return _run_output("lapping_report_index", spark, data_dir)


def ratio_report_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs report of flagged quarters without their first week."""
    return _run_output("ratio_report_cs", spark, data_dir)


def ratio_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """index ratio report with denominators."""
    return _run_output("ratio_report_index", spark, data_dir)


def prelim_report_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs quarter-to-date Prelim report in the flagged series."""
    return _run_output("prelim_report_cs", spark, data_dir)


def prelim_report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """index Prelim report with denominators."""
    return _run_output("prelim_report_index", spark, data_dir)


def prelim_ratios_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prelim cs rows with the correction ratio of the full quarter."""
    return _run_output("prelim_ratios_cs", spark, data_dir)


def prelim_ratios_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prelim index rows with sales, denominator and day ratios."""
    return _run_output("prelim_ratios_index", spark, data_dir)


def merge_lapping_rows_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs calendar-shift report with the lapping rows merged in."""
    return _run_output("merge_lapping_rows_cs", spark, data_dir)


def merge_lapping_rows_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """index calendar-shift report with the lapping rows merged in."""
    return _run_output("merge_lapping_rows_index", spark, data_dir)


def calendar_shift_final_cs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cs calendar-shift report, one period suppressed."""
    return _run_output("calendar_shift_final_cs", spark, data_dir)


def calendar_shift_final_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final index calendar-shift report, one period suppressed."""
    return _run_output("calendar_shift_final_index", spark, data_dir)


def blend_captive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended volume and store sales of captive report lines."""
    inputs, p = _setup(spark, data_dir)
    run = AdjustedPanelSales(inputs, p, modes=["calendar_shift"])
    written = _publish(spark, p, run.captive_blend(), "blend_captive_sales", sort_by=["order_id", "current_label"])
    run.release()
    return written


def adjusted_panel_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run: publish all sixteen outputs, return their row counts."""
    inputs, p = _setup(spark, data_dir)
    return AdjustedPanelSales(inputs, p).publish(_store(spark, p))


def restart_adjusted_panel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the weekly run after a stop; every output is replaced by a new,
    complete version, so the result equals a clean run's."""
    inputs, p = _setup(spark, data_dir)
    store = _store(spark, p)
    counts = AdjustedPanelSales(inputs, p).publish(store)
    for name in RUN_OUTPUTS:
        if store.current_path(name) is None:
            raise RuntimeError(f"output {name} missing after the rerun")
    return counts


# -- schedule checks ----------------------------------------------------------


def read_schedule_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid schedule rows with parsed quarter and year; failing rows are
    published to a quarantine table with their reasons."""
    inputs, p = _setup(spark, data_dir)
    passed, quarantine = validate_schedule(inputs.schedule)
    q = _publish(spark, p, quarantine, "schedule_quarantine")
    log.info("schedule rows passed: %d, quarantined: %d", passed.count(), q.count())
    return passed


def calendar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row problem of the schedule, published beside the calendar."""
    inputs, p = _setup(spark, data_dir)
    return _publish(spark, p, _calendar_validation(inputs.schedule), "calendar_issues")


# -- sales quality ------------------------------------------------------------


def daily_sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined delivery rows with the rules they break; the other rows are
    published unchanged as ``daily_sales_passed``."""
    inputs, p = _setup(spark, data_dir)
    quarantine, passed = quality.daily_sales_validation(inputs.sales, inputs.options)
    _publish(spark, p, passed, "daily_sales_passed")
    q = _publish(spark, p, quarantine, "daily_sales_quarantine")
    for row in quality.rule_counts(q).collect():
        log.info("deliveries breaking %s: %d", row["rule"], row["count"])
    return q


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows that arrived more than once."""
    inputs, _ = _setup(spark, data_dir)
    return quality.duplicate_deliveries(inputs.sales)


def tab_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, missing days and longest gap of every tab."""
    inputs, _ = _setup(spark, data_dir)
    return quality.tab_coverage_gaps(inputs.sales)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of one input missing from the input they should match."""
    i, _ = _setup(spark, data_dir)
    return quality.unmatched_keys(i.sales, i.options, i.schedule, i.covered, i.reported)


def company_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company total line against the sum of its brands, per month."""
    inputs, _ = _setup(spark, data_dir)
    return quality.company_total_reconciliation(inputs.sales, inputs.options)


def approx_daily_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each tab's daily totals."""
    inputs, _ = _setup(spark, data_dir)
    return approx.approx_daily_sales_quantiles(inputs.sales)


def approx_active_tabs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of active tabs per week."""
    inputs, _ = _setup(spark, data_dir)
    return approx.approx_active_tabs_weekly(inputs.sales)


# -- fiscal views -------------------------------------------------------------


def date_to_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company sales days tagged with their fiscal quarter."""
    i, _ = _setup(spark, data_dir)
    return fiscal.date_to_fiscal_period(i.sales, i.options, i.schedule)


def fiscal_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs sales per fiscal week of each company's quarters."""
    i, p = _setup(spark, data_dir)
    return fiscal.fiscal_week_sales(i.sales, i.options, roll.roll_calendar(i.schedule, p.as_of))


def quarter_to_date_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-to-date cs growth per report line."""
    i, p = _setup(spark, data_dir)
    return fiscal.quarter_to_date_yoy_growth(i.sales, i.options, i.schedule, p.as_of)


def extra_week_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged quarters' cs sales in their last week."""
    i, p = _setup(spark, data_dir)
    run = AdjustedPanelSales(i, p, modes=[])
    return fiscal.extra_week_sales_share(run.staged, run.calendar, run.flags)


def panel_normalized_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index sales per panel transaction and their growth."""
    i, p = _setup(spark, data_dir)
    run = AdjustedPanelSales(i, p, modes=["extra_week"])
    return fiscal.panel_normalized_yoy(run.report("extra_week", "index"))


def point_in_time_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra-week period sales as loaded by a past time, next to final ones."""
    i, p = _setup(spark, data_dir)
    run = AdjustedPanelSales(i, p, modes=["extra_week"])
    return fiscal.point_in_time_period_sales(run.staged, run.windows_of("extra_week"), p.load_time)


def refresh_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the period totals up to date from new deliveries; return those that moved.

    The totals are published before the table that remembers what was counted,
    so a refresh that stops part-way is simply repeated.
    """
    i, p = _setup(spark, data_dir)
    store = _store(spark, p)
    calendar = roll.roll_calendar(i.schedule, p.as_of).checkpoint(eager=True)

    def refreshed(upto: dt.datetime, anew: bool) -> DataFrame:
        kept = None if anew or store.current_path("delivered_so_far") is None else store.read("delivered_so_far")
        after = None if kept is None else refresh.loaded_up_to(kept)
        new = store.publish(refresh.new_deliveries(i.sales, after, upto), "deliveries_added")
        totals = store.publish(refresh.period_totals(kept, new, i.options, calendar), "period_sales_totals")
        store.publish(refresh.add_deliveries(kept, new, max(upto, after or upto)), "delivered_so_far")
        return totals.filter("new_rows > 0")

    if p.refresh_from is not None:
        refreshed(p.refresh_from, anew=True)
    return refreshed(p.refresh_to, anew=False)


def to_date_growth_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-to-date growth after each week against the whole quarter's."""
    i, p = _setup(spark, data_dir)
    return convergence.to_date_growth_convergence(i.sales, i.options, roll.roll_calendar(i.schedule, p.as_of))


def growth_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past Friday's quarter-to-date growth as delivered, next to what is known now."""
    i, p = _setup(spark, data_dir)
    calendars = _backfill(i.schedule, p.replay_first, p.replay_last)
    return replay.growth_as_delivered(i.sales, i.options, calendars, p.replay_last)


def prelim_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs report of preliminary quarters from the sales stored by month.

    Deliveries loaded since the last run are added first. The report then reads
    only the months of its quarters and of those a year before.
    """
    i, p = _setup(spark, data_dir)
    store = _store(spark, p)
    monthly_sales.add_deliveries(store, i.sales, i.options, p.refresh_to, anew=p.refresh_from is not None)
    run = AdjustedPanelSales(i, p, modes=["prelim"])
    run.use_monthly_sales(store)
    written = _publish(spark, p, run.report("prelim", "cs"), "prelim_report_by_month", sort_by=["order_id", "previous_label"])
    run.release()
    return written


def monthly_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new deliveries to the sales stored by month; return every month's
    totals and number of new rows, read back from there."""
    i, p = _setup(spark, data_dir)
    store = _store(spark, p)
    if p.refresh_from is not None:
        monthly_sales.add_deliveries(store, i.sales, i.options, p.refresh_from, anew=True)
    before = monthly_sales.loaded_to(store)
    monthly_sales.add_deliveries(store, i.sales, i.options, p.refresh_to)
    return monthly_sales.month_totals(monthly_sales.sales_between(store), before)


# -- SQL batch and streaming --------------------------------------------------


def _batch(spark: SparkSession, data_dir: str, resume: bool) -> DataFrame:
    inputs, p = _setup(spark, data_dir)
    inputs.register_views()
    result = run_sql_batch(spark, inputs.scripts, p.sql_exclusions, p.resume_from if resume else None)
    if result.failed_script:
        log.error("SQL batch stopped at %s: %s", result.failed_script, result.error)
    return result.completed.drop("result_rows")


def run_sql_folder(spark: SparkSession, folder: str, exclusions: Sequence[str] | None = None) -> DataFrame:
    """Run the ``.sql`` files of a folder against the named tables and keep what
    each returns as a table ``sql_<script>``; return their row counts."""
    p = RunParams.from_conf(spark)
    excluded = p.sql_exclusions if exclusions is None else exclusions
    result = run_sql_batch(spark, scripts_from_folder(spark, folder), excluded, results=_store(spark, p))
    if result.failed_script:
        log.error("SQL batch stopped at %s: %s", result.failed_script, result.error)
    return result.completed.drop("seconds")


def run_sql_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly SQL batch in name order; stop at the first failure."""
    return _batch(spark, data_dir, resume=False)


def resume_sql_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the SQL batch from a given script onward."""
    return _batch(spark, data_dir, resume=True)


def daily_sales_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries as a stream and return the upserted totals.

    The stream's checkpoint and table live in the shared folder under a name
    derived from the source, so a rerun resumes the same stream.
    """
    _, p = _setup(spark, data_dir)
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = f"{output_root(spark, p)}/streams/daily_sales-{tag}"
    stream = table_stream(spark, data_dir, "machine_data_daily")
    query = start_ingest(stream, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{base}/table")


# -- coverage products --------------------------------------------------------


def coverage_fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolled fiscal calendar of the covered companies, labels parsed."""
    inputs, p = _setup(spark, data_dir)
    return roll.coverage_calendar(inputs.schedule, inputs.covered, p.as_of)


def sales_normalization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tab sales per core-panel transaction, published as a table."""
    inputs, p = _setup(spark, data_dir)
    table = _sales_normalization_table(inputs.sales, _daily_panel_denominator(inputs.denom, p.panel_cobrands))
    return _publish(spark, p, table, "sales_normalization")


def product_coverage_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data product's weekly list and the merged one, with changes, published as a table."""
    i, p = _setup(spark, data_dir)
    return _publish(spark, p, coverage.product_coverage_lists(i.coverage, p.as_of), "product_coverage_lists")


def _backtest_quarters(i: Inputs, p: RunParams) -> DataFrame:
    panel = _daily_panel_denominator(i.denom, p.panel_cobrands).checkpoint(eager=True)
    calendar = roll.roll_calendar(i.schedule, p.as_of)
    return backtest.backtest_quarters(i.sales, i.options, panel, calendar, i.results, i.covered, p.as_of)


def kpi_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well panel growth matched published results, per covered company and
    measure; the quarters behind it are published as ``kpi_backtest_quarters``."""
    i, p = _setup(spark, data_dir)
    quarters = _publish(spark, p, _backtest_quarters(i, p), "kpi_backtest_quarters")
    return _publish(spark, p, backtest.kpi_backtest_metrics(quarters), "kpi_backtest_metrics")


def panel_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published growth predicted from panel growth, for held-out and for
    coming quarters of covered companies, published as a table."""
    i, p = _setup(spark, data_dir)
    panel = _daily_panel_denominator(i.denom, p.panel_cobrands).checkpoint(eager=True)
    calendar = roll.roll_calendar(i.schedule, p.as_of)
    predictions = growth_model.panel_sales_model(i.sales, i.options, panel, calendar, i.results, i.covered, p.as_of)
    return _publish(spark, p, predictions, "panel_sales_model")


def panel_sales_delivery(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """The weekly sheet of every report line's growth, from the inputs' catalog
    tables and published as one. A data folder gets its catalog names first."""
    if data_dir is not None:
        Inputs(spark, data_dir).register_tables()
    i, p = _setup(spark, None)
    run = AdjustedPanelSales(i, p, modes=["calendar_shift", "lapping"])
    amounts = fiscal.quarter_to_date_amounts(i.sales, i.options, i.schedule, p.as_of).checkpoint(eager=True)
    panel = _daily_panel_denominator(i.denom, p.panel_cobrands).checkpoint(eager=True)
    sheet = fiscal.panel_sales_delivery(amounts, panel, run.calendar_shift_final("cs"), run.calendar_shift_final("index"))
    written = _publish(spark, p, sheet, "panel_sales_delivery", sort_by=["order_id"])
    run.release()
    return written


def weekly_coverage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Wednesday run: publish coverage lists, backtest, the covered
    companies' calendar and one sheet that sums them up."""
    i, p = _setup(spark, data_dir)
    product_coverage_lists(spark, data_dir)
    metrics = kpi_backtest_metrics(spark, data_dir)
    calendar = roll.roll_calendar(i.schedule, p.as_of).checkpoint(eager=True)
    _publish(spark, p, roll.coverage_calendar(i.schedule, i.covered, p.as_of), "coverage_fiscal_calendar")
    sheet = coverage.coverage_sheet(i.coverage, calendar, i.results, metrics, p.as_of)
    return _publish(spark, p, sheet, "weekly_coverage")


def extra_week_adjusted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """cs year-over-year growth per report line for 53-week quarters, over the
    original and the adjusted windows, with the extra week's effect."""
    inputs, p = _setup(spark, data_dir)
    run = AdjustedPanelSales(inputs, p, modes=["extra_week"])
    return fiscal.adjusted_yoy_growth(run.report("extra_week", "cs"))


def calendar_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the Friday roll added, removed or changed against last week's."""
    inputs, p = _setup(spark, data_dir)
    return _calendar_weekly_changes(inputs.schedule, p.as_of)
