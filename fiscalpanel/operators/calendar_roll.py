"""Weekly roll of company fiscal calendars to the data cutoff.

For each company the roll keeps the quarters that were finished by the
cutoff, and adds the quarter in progress as a quarter-to-date ``Prelim``
period together with a *twin*: the same quarter one year earlier cut to the
same number of days, so the two are comparable.

Only quarter labels (``<q>Q<yyyy>``) take part and exact repeated rows count
once. ``as_of`` is either a date, or a column: the backfill rolls many Fridays
in one plan by exploding them over the distinct quarters, and every window below
is keyed by ``(as_of, company)``. Within such a group, windows find the quarter
in progress and its twin, so the roll joins nothing and its one shuffle can
happen before the quarters are copied for each Friday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalpanel.functions.dates import data_cutoff
from fiscalpanel.functions.labels import fiscal_quarter, fiscal_year, is_prelim, is_quarter_label, prelim, shift_label
from fiscalpanel.sources.schemas import CALENDAR_COLUMNS

AsOf = dt.date | str | Column
KEY = ["_as_of", "parent_merchant"]


def _quarters(schedule: DataFrame, as_of: AsOf) -> DataFrame:
    """Distinct quarter rows with the run date and cutoff attached."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    keep = ["as_of"] if "as_of" in schedule.columns and isinstance(as_of, Column) else []
    q = schedule.filter(is_quarter_label("label")).select(*keep, *CALENDAR_COLUMNS).distinct()
    return q.withColumn("_as_of", as_of_col).withColumn("_cutoff", data_cutoff(F.col("_as_of")))


def _finish(df: DataFrame, keep_as_of: bool) -> DataFrame:
    cols = (["_as_of"] if keep_as_of else []) + CALENDAR_COLUMNS
    out = df.select(*cols)
    return out.withColumnRenamed("_as_of", "as_of") if keep_as_of else out


def _annotate(q: DataFrame) -> DataFrame:
    """Mark, in one pass of windows per (as_of, company), what each row becomes.

    ``_done``: finished by the cutoff. ``_current``: holds the cutoff.
    ``_base``: the row that becomes the Prelim period - the current row with
    the earliest report end (then smallest label), or, when no row holds the
    cutoff (``_gap``), the first row beginning after it. ``_n_current``
    counts the rows holding the cutoff. ``_twin``: the same quarter as the
    base row's, a year earlier; ``_n`` is the base row's number of days.
    """
    c, b, e = F.col("_cutoff"), F.col("begin_date"), F.col("end_date")
    current = (b <= c) & (c < e)
    upcoming = b > c
    w = Window.partitionBy(*KEY)
    first_current = F.row_number().over(
        w.orderBy(F.when(current, 0).otherwise(1), "report_end_date", "label")
    )
    first_upcoming = F.row_number().over(w.orderBy(F.when(upcoming, 0).otherwise(1), "begin_date", "label"))
    n_current = F.count(F.when(current, 1)).over(w)
    base = F.max(F.when(F.col("_base"), F.struct(shift_label("label", -1).alias("twin"), _days_so_far().alias("n")))).over(w)
    return (
        q.withColumn("_done", (c > b) & (c >= e))
        .withColumn("_current", current)
        .withColumn("_n_current", n_current)
        .withColumn("_gap", F.col("_n_current") == 0)
        .withColumn(
            "_base",
            (current & (first_current == 1)) | (F.col("_gap") & upcoming & (first_upcoming == 1)),
        )
        .withColumn("_of", base)
        .withColumn("_twin", F.col("parent_merchant").isNotNull() & (F.col("label") == F.col("_of.twin")))
        .withColumn("_n", F.col("_of.n"))
    )


def _completed(q: DataFrame) -> DataFrame:
    c = F.col("_cutoff")
    return q.filter((c > F.col("begin_date")) & (c >= F.col("end_date")))


def _current(q: DataFrame) -> DataFrame:
    c = F.col("_cutoff")
    return q.filter((F.col("begin_date") <= c) & (c < F.col("end_date")))


def _days_so_far() -> Column:
    """Days of a quarter up to the cutoff; 1 for a placeholder after a gap."""
    return F.when(F.col("_gap"), F.lit(1)).otherwise(F.datediff("_cutoff", "begin_date") + 1)


def _prelim_period(days: Column) -> Column:
    """The quarter-to-date Prelim period made of a quarter's first ``days`` days;
    ``_gap`` rows become one-day placeholders (``end = begin + 1``)."""
    end = F.when(F.col("_gap"), F.date_add("begin_date", 1)).otherwise(F.date_add("begin_date", days - 1))
    return F.struct(
        prelim("label").alias("label"),
        "begin_date",
        end.alias("end_date"),
        prelim("series").alias("series"),
        days.cast("int").alias("days"),
        "report_start_date",
        "report_end_date",
        "report_days",
    )


def _prelim_rows(rows: DataFrame, days: Column) -> DataFrame:
    return rows.select(*KEY, _prelim_period(days).alias("_p")).select(*KEY, "_p.*")


def _keep_as_of(as_of: AsOf) -> bool:
    return isinstance(as_of, Column)


def completed_periods(schedule: DataFrame, as_of: AsOf) -> DataFrame:
    """Quarters finished by the cutoff: ``cutoff > begin`` and ``cutoff >= end``."""
    return _finish(_completed(_quarters(schedule, as_of)), _keep_as_of(as_of))


def current_prelim_periods(schedule: DataFrame, as_of: AsOf) -> DataFrame:
    """Prelim rows of every quarter holding the cutoff, before overlap repair."""
    rows = _current(_quarters(schedule, as_of)).withColumn("_gap", F.lit(False))
    return _finish(_prelim_rows(rows, _days_so_far()), _keep_as_of(as_of))


def prior_year_prelim_twins(schedule: DataFrame, as_of: AsOf) -> DataFrame:
    """Twin of every current Prelim row; no row when the prior year is missing."""
    q = _quarters(schedule, as_of)
    current = _current(q).withColumn("_gap", F.lit(False))
    wanted = current.select(*KEY, "_gap", shift_label("label", -1).alias("label"), _days_so_far().alias("_n"))
    twins = q.join(wanted.hint("merge"), [*KEY, "label"])
    return _finish(_prelim_rows(twins, F.col("_n")), _keep_as_of(as_of))


def _rolled(marked: DataFrame, *, done: bool = False) -> DataFrame:
    """The Prelim periods of base rows and of their twins; with ``done``, finished quarters too."""
    periods = [F.when(F.col("_base"), _prelim_period(_days_so_far())), F.when(F.col("_twin"), _prelim_period(F.col("_n")))]
    if done:
        periods.append(F.when(F.col("_done"), F.struct(*CALENDAR_COLUMNS[1:])))
    return marked.select(*KEY, F.inline(F.array_compact(F.array(*periods))))


def gap_prelim_periods(schedule: DataFrame, as_of: AsOf) -> DataFrame:
    """Companies with no quarter holding the cutoff: the next quarter and its
    twin as one-day placeholder Prelim rows (``end = begin + 1``)."""
    q = _quarters(schedule, as_of)
    return _finish(_rolled(_annotate(q).filter("_gap")), _keep_as_of(as_of))


def resolve_overlapping_prelims(schedule: DataFrame, as_of: AsOf) -> DataFrame:
    """Companies with two or more quarters holding the cutoff: the Prelim pair of
    the quarter with the earliest report end (ties: smallest label)."""
    q = _quarters(schedule, as_of)
    return _finish(_rolled(_annotate(q).filter("_n_current >= 2")), _keep_as_of(as_of))


def roll_calendar(schedule: DataFrame, as_of: AsOf) -> DataFrame:
    """The rolled calendar: finished quarters, the kept quarter-to-date Prelim
    row and its twin, or the one-day placeholder pair after a gap."""
    return _finish(_rolled(_annotate(_quarters(schedule, as_of)), done=True), _keep_as_of(as_of))


def calendar_sort_columns() -> list[Column]:
    """File order of the published calendar."""
    return [
        F.col("parent_merchant").asc(),
        F.col("report_end_date").asc(),
        F.col("end_date").asc(),
        F.col("label").desc(),
    ]


def coverage_calendar(schedule: DataFrame, covered: DataFrame, as_of: AsOf) -> DataFrame:
    """The rolled calendar of the covered companies, with each label parsed.

    Coverage names match calendar names as exact strings, as in the
    extra-week detection, so a name differing in case or spaces is left out
    (and shows up in the unmatched-keys check).
    """
    names = covered.select("parent_merchant").filter(F.col("parent_merchant").isNotNull()).distinct()
    cal = roll_calendar(schedule, as_of).join(names, "parent_merchant", "left_semi")
    return cal.select(
        *CALENDAR_COLUMNS,
        is_prelim("label").alias("is_prelim"),
        fiscal_quarter("label").alias("fiscal_quarter"),
        fiscal_year("label").alias("fiscal_year"),
    )
