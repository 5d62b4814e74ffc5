"""Column expressions shared by the operators."""

from fiscalpanel.functions.dates import data_cutoff, fridays_between
from fiscalpanel.functions.labels import (
    QUARTER_LABEL_REGEX,
    fiscal_quarter,
    fiscal_year,
    is_prelim,
    is_quarter_label,
    is_valid_label,
    prelim,
    shift_label,
)
from fiscalpanel.functions.money import AMOUNT_SUM_TYPE, amount_sum, safe_ratio
from fiscalpanel.functions.names import strip_adjusted

__all__ = [
    "AMOUNT_SUM_TYPE",
    "QUARTER_LABEL_REGEX",
    "amount_sum",
    "data_cutoff",
    "fiscal_quarter",
    "fiscal_year",
    "fridays_between",
    "is_prelim",
    "is_quarter_label",
    "is_valid_label",
    "prelim",
    "safe_ratio",
    "shift_label",
    "strip_adjusted",
]
