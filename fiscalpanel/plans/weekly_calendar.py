"""The Friday calendar job and its backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalpanel.functions.dates import fridays_between
from fiscalpanel.operators.calendar_roll import roll_calendar
from fiscalpanel.sources.calendar_file import write_calendar
from fiscalpanel.sources.tables import Inputs


def weekly_calendar_roll(inputs: Inputs, as_of: dt.date, out_dir: str) -> tuple[DataFrame, str]:
    """Read the schedule with its declared schema, roll it to the cutoff of
    ``as_of``, publish the calendar file, and return the rolled rows (read
    back from the checkpointed roll) with the file's path."""
    calendar = roll_calendar(inputs.schedule, as_of).checkpoint(eager=True)
    path = write_calendar(calendar, out_dir, as_of)
    return calendar, path


def calendar_roll_backfill(schedule: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The rolled calendar of every Friday in ``[first, last]``, tagged ``as_of``.

    Every quarter is copied once per Friday of the range (the output holds one
    calendar per Friday anyway) and one roll runs with ``as_of`` as a column;
    weeks never see each other because every window of the roll is keyed by
    ``(as_of, company)``. The schedule is dealt out by company first, into a
    fixed number of parts since the copies make them many times larger, so no
    copy is shuffled.
    """
    fridays = fridays_between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))
    parts = int(schedule.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return roll_calendar(schedule.repartition(parts, "parent_merchant"), F.explode(fridays))


CHANGE_COLUMNS = ["begin_date", "end_date", "series", "days", "report_start_date", "report_end_date", "report_days"]


def calendar_weekly_changes(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """What the Friday roll changed against the previous Friday's calendar.

    One row per company and label that was added, removed, or whose columns
    changed between the calendar of ``as_of - 7 days`` and that of ``as_of``,
    with the changed column names. Both weeks come from one roll keyed by
    ``(as_of, company)``, and the comparison is a full outer join on
    ``(company, label)``.
    """
    previous = as_of - dt.timedelta(days=7)
    both = calendar_roll_backfill(schedule, previous, as_of)
    old = both.filter(F.col("as_of") == F.lit(previous)).drop("as_of")
    new = both.filter(F.col("as_of") == F.lit(as_of)).drop("as_of")
    o = old.select("parent_merchant", "label", *[F.col(c).alias(f"_old_{c}") for c in CHANGE_COLUMNS], F.lit(True).alias("_in_old"))
    n = new.select("parent_merchant", "label", *[F.col(c).alias(f"_new_{c}") for c in CHANGE_COLUMNS], F.lit(True).alias("_in_new"))
    j = o.join(n, ["parent_merchant", "label"], "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in CHANGE_COLUMNS])
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    out = j.select(
        F.lit(as_of).alias("as_of"),
        "parent_merchant",
        "label",
        change.alias("change"),
        F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[F.col(f"_new_{c}").alias(c) for c in CHANGE_COLUMNS],
    )
    return out.filter(F.col("change").isNotNull())
