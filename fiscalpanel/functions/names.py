"""Company and brand names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADJUSTED_SUFFIX = "_adjusted"


def strip_adjusted(name: Column | str) -> Column:
    """Remove every ``_adjusted`` from a name; case and spaces are kept.

    Report lines named ``x_adjusted`` carry the same sales as ``x``, so both
    map to the key ``x``.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.replace(c, F.lit(ADJUSTED_SUFFIX), F.lit(""))
