"""Fiscal period labels.

A quarter label is ``<q>Q<yyyy>`` (``4Q2017``); a quarter-to-date label adds
the prefix ``Prelim`` (``Prelim4Q2017``). A *series* is the label without its
year (``4Q``, ``Prelim4Q``). Labels are parsed with regular expressions on the
JVM side, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRELIM_PREFIX = "Prelim"

# A plain quarter label: quarter digit 1-4, 'Q', four-digit fiscal year.
QUARTER_LABEL_REGEX = r"^[1-4]Q[0-9]{4}$"
# Any valid label: optional Prelim prefix, then a quarter label.
# Groups: 1 = prefix (may be empty), 2 = quarter digit, 3 = year.
LABEL_REGEX = r"^(Prelim)?([1-4])Q([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_quarter_label(label: Column | str) -> Column:
    """True for ``<1-4>Q<yyyy>`` exactly (no prefix, no spaces, case kept)."""
    return F.coalesce(_col(label).rlike(QUARTER_LABEL_REGEX), F.lit(False))


def is_valid_label(label: Column | str) -> Column:
    """True for a quarter label with or without the ``Prelim`` prefix."""
    return F.coalesce(_col(label).rlike(LABEL_REGEX), F.lit(False))


def is_prelim(label: Column | str) -> Column:
    """Prelim flag of a valid label, null for an invalid one."""
    lab = _col(label)
    return F.when(is_valid_label(lab), lab.startswith(PRELIM_PREFIX))


def fiscal_quarter(label: Column | str) -> Column:
    """Quarter number 1-4 of a valid label, else null."""
    lab = _col(label)
    return F.when(is_valid_label(lab), F.regexp_extract(lab, LABEL_REGEX, 2).cast("int"))


def fiscal_year(label: Column | str) -> Column:
    """Four-digit fiscal year of a valid label, else null."""
    lab = _col(label)
    return F.when(is_valid_label(lab), F.regexp_extract(lab, LABEL_REGEX, 3).cast("int"))


def shift_label(label: Column | str, years: int) -> Column:
    """The same prefix and quarter ``years`` later (negative for earlier).

    The year is always written with four digits, so ``4Q1999`` shifted by one
    is ``4Q2000``. Invalid labels give null.
    """
    lab = _col(label)
    return F.when(
        is_valid_label(lab),
        F.concat(
            F.regexp_extract(lab, LABEL_REGEX, 1),
            F.regexp_extract(lab, LABEL_REGEX, 2),
            F.lit("Q"),
            F.lpad((fiscal_year(lab) + F.lit(years)).cast("string"), 4, "0"),
        ),
    )


def prelim(text: Column | str) -> Column:
    """Prefix with ``Prelim``; null stays null."""
    return F.concat(F.lit(PRELIM_PREFIX), _col(text))
