"""Amounts: decimal sums and null-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Daily amounts are decimal(20,10); a period sum keeps ten decimals and ten
# more integer digits, as SUM over decimal(20,10) does.
AMOUNT_SUM_TYPE = DecimalType(30, 10)


def amount_sum(c: Column) -> Column:
    """Sum of an amount as ``decimal(30,10)``; only nulls give null."""
    return F.sum(c).cast(AMOUNT_SUM_TYPE)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when either is null or ``den`` is 0."""
    n = num.cast("double")
    d = den.cast("double")
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), n / d)
