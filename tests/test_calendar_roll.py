import datetime as dt


from fiscalpanel.functions.dates import cutoff_of
from fiscalpanel.operators import calendar_roll as roll
from fiscalpanel.plans.weekly_calendar import calendar_roll_backfill
from tests.builders import D, quarter_row, quarters, schedule

AS_OF = D(2017, 10, 20)  # Friday; cutoff 2017-10-18


def rows_by_label(df):
    return {r["label"]: r for r in df.collect()}


def test_prelim_and_twin_have_equal_days(spark):
    # 3Q2017 from 2017-07-30 and 3Q2016 from 2016-07-31, cutoff 2017-10-18.
    s = schedule(
        spark,
        [
            quarter_row("a", "3Q2016", D(2016, 7, 31), 91),
            quarter_row("a", "4Q2016", D(2016, 10, 30), 91),
            quarter_row("a", "2Q2017", D(2017, 4, 30), 91),
            quarter_row("a", "3Q2017", D(2017, 7, 30), 91),
        ],
    )
    got = rows_by_label(roll.roll_calendar(s, AS_OF))
    cur, twin = got["Prelim3Q2017"], got["Prelim3Q2016"]
    assert cur["days"] == twin["days"] == 81
    assert cur["end_date"] == D(2017, 10, 18)
    assert twin["end_date"] == D(2016, 10, 19)
    assert cur["series"] == "Prelim3Q" and cur["report_end_date"] == D(2017, 10, 28)
    assert set(got) == {"3Q2016", "4Q2016", "2Q2017", "Prelim3Q2017", "Prelim3Q2016"}


def test_boundaries(spark):
    cutoff = cutoff_of(AS_OF)
    # Ends on the cutoff: finished. Begins on the cutoff: Prelim with days = 1.
    s = schedule(
        spark,
        [
            quarter_row("a", "2Q2017", cutoff - dt.timedelta(days=90), 91),
            quarter_row("a", "3Q2017", cutoff + dt.timedelta(days=1), 91),
            quarter_row("b", "2Q2017", cutoff - dt.timedelta(days=91), 91),
            quarter_row("b", "3Q2017", cutoff, 91),
        ],
    )
    got = {(r["parent_merchant"], r["label"]): r for r in roll.roll_calendar(s, AS_OF).collect()}
    assert ("a", "2Q2017") in got
    assert got[("b", "Prelim3Q2017")]["days"] == 1
    assert got[("b", "Prelim3Q2017")]["end_date"] == cutoff
    # Company a has no quarter holding the cutoff: a one-day placeholder follows.
    assert got[("a", "Prelim3Q2017")]["days"] == 1
    assert got[("a", "Prelim3Q2017")]["end_date"] == cutoff + dt.timedelta(days=2)


def test_gap_takes_next_period_and_its_twin(spark):
    rows = quarters("a", "1Q2016", D(2016, 1, 3), [91] * 7)  # 1Q2016 .. 3Q2017
    rows = [r for r in rows if r[1] != "3Q2017"]  # the quarter holding the cutoff is missing
    rows.append(quarter_row("a", "4Q2017", D(2017, 10, 29), 91))
    rows.append(quarter_row("a", "1Q2018", D(2018, 1, 28), 91))  # later, not next
    s = schedule(spark, rows)
    gap = rows_by_label(roll.gap_prelim_periods(s, AS_OF))
    assert set(gap) == {"Prelim4Q2017", "Prelim4Q2016"}
    for r in gap.values():
        assert r["days"] == 1 and r["end_date"] == r["begin_date"] + dt.timedelta(days=1)
    rolled = rows_by_label(roll.roll_calendar(s, AS_OF))
    assert "Prelim4Q2017" in rolled and "Prelim1Q2018" not in rolled and "1Q2018" not in rolled


def test_overlap_keeps_earliest_report_end_for_any_number(spark):
    cutoff = cutoff_of(AS_OF)
    rows = [
        quarter_row("a", "2Q2016", D(2016, 7, 1), 91),
        quarter_row("a", "3Q2016", D(2016, 9, 30), 91),
        quarter_row("a", "4Q2016", D(2016, 12, 30), 91),
        quarter_row("a", "2Q2017", cutoff - dt.timedelta(days=100), 130),  # stretched past the cutoff
        quarter_row("a", "3Q2017", cutoff - dt.timedelta(days=20), 91),
        quarter_row("a", "4Q2017", cutoff - dt.timedelta(days=5), 91),
    ]
    s = schedule(spark, rows)
    assert roll.current_prelim_periods(s, AS_OF).count() == 3
    got = rows_by_label(roll.resolve_overlapping_prelims(s, AS_OF))
    assert set(got) == {"Prelim2Q2017", "Prelim2Q2016"}
    assert got["Prelim2Q2017"]["days"] == got["Prelim2Q2016"]["days"] == 101
    rolled = rows_by_label(roll.roll_calendar(s, AS_OF))
    assert {lab for lab in rolled if lab.startswith("Prelim")} == {"Prelim2Q2017", "Prelim2Q2016"}


def test_missing_prior_year_gives_no_twin_and_twin_is_not_clamped(spark):
    s = schedule(
        spark,
        [
            quarter_row("a", "3Q2017", D(2017, 7, 30), 91),
            # prior year quarter shorter than the Prelim period: end is not clamped
            quarter_row("b", "3Q2016", D(2016, 7, 31), 10),
            quarter_row("b", "3Q2017", D(2017, 7, 30), 91),
        ],
    )
    got = {(r["parent_merchant"], r["label"]): r for r in roll.roll_calendar(s, AS_OF).collect()}
    assert ("a", "Prelim3Q2016") not in got and ("a", "Prelim3Q2017") in got
    twin = got[("b", "Prelim3Q2016")]
    assert twin["days"] == 81 and twin["end_date"] == D(2016, 10, 19)


def test_non_quarter_rows_ignored_and_input_order_and_repeats_irrelevant(spark):
    rows = quarters("a", "1Q2016", D(2016, 1, 3), [91] * 8)
    fy = quarter_row("a", "FY2016", D(2016, 1, 3), 364)
    base = roll.roll_calendar(schedule(spark, rows), AS_OF).collect()
    noisy = roll.roll_calendar(schedule(spark, list(reversed(rows)) + rows[:3] + [fy]), AS_OF).collect()
    def key(r):
        return (r["parent_merchant"], r["label"])

    assert sorted(base, key=key) == sorted(noisy, key=key)
    assert all(not r["label"].startswith("FY") for r in noisy)


def test_null_series_stays_null(spark):
    s = schedule(spark, [quarter_row("a", "3Q2017", D(2017, 7, 30), 91, series=None)])
    r = rows_by_label(roll.roll_calendar(s, AS_OF))["Prelim3Q2017"]
    assert r["series"] is None


def test_backfill_equals_one_roll_per_friday(spark):
    rows = quarters("a", "1Q2016", D(2016, 1, 3), [91] * 9) + quarters("b", "1Q2016", D(2016, 2, 7), [91] * 8)
    s = schedule(spark, rows)
    first, last = D(2017, 8, 1), D(2017, 11, 30)
    back = calendar_roll_backfill(s, first, last).collect()
    fridays = sorted({r["as_of"] for r in back})
    assert fridays[0] == D(2017, 8, 4) and all(f.weekday() == 4 for f in fridays) and len(fridays) == 17
    for f in fridays:
        want = sorted(tuple(r) for r in roll.roll_calendar(s, f).collect())
        got = sorted(tuple(r)[1:] for r in back if r["as_of"] == f)
        assert got == want, f


def test_weekly_changes_equal_brute_force_diff(spark):
    from fiscalpanel.plans.weekly_calendar import CHANGE_COLUMNS, calendar_weekly_changes

    rows = quarters("a", "1Q2016", D(2016, 1, 3), [91] * 8) + quarters("b", "1Q2016", D(2016, 1, 17), [91] * 7)
    s = schedule(spark, rows)
    for as_of in [D(2017, 10, 20), D(2017, 11, 3), D(2017, 12, 8)]:
        old = {(r["parent_merchant"], r["label"]): r for r in roll.roll_calendar(s, as_of - dt.timedelta(days=7)).collect()}
        new = {(r["parent_merchant"], r["label"]): r for r in roll.roll_calendar(s, as_of).collect()}
        want = {}
        for k in old.keys() | new.keys():
            if k not in old:
                want[k] = ("added", ())
            elif k not in new:
                want[k] = ("removed", ())
            else:
                cols = tuple(c for c in CHANGE_COLUMNS if old[k][c] != new[k][c])
                if cols:
                    want[k] = ("changed", cols)
        got = {
            (r["parent_merchant"], r["label"]): (r["change"], tuple(r["changed_columns"]))
            for r in calendar_weekly_changes(s, as_of).collect()
        }
        assert got == want and want, as_of
