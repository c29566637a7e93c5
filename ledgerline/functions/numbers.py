"""Numeric helpers: guarded division and exact money sums.

ANSI mode is on in Spark 4, so plain division by zero raises; every ratio
goes through ``try_divide``. Money and minute sums are taken as decimals so
that totals do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import col_

#: Per-row decimal type for money and minutes (6 places; 14 integer digits).
ROW_DECIMAL = T.DecimalType(20, 6)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, returned as double."""
    return F.sum(col_(c).cast(ROW_DECIMAL)).cast("double")


def div_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den, 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(col_(num), col_(den)), F.lit(0.0))


def div_or_null(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col_(num), col_(den))


def pct_or_zero(part: Column | str, total: Column | str) -> Column:
    """part / total * 100, 0.0 when total is 0."""
    return div_or_zero(part, total) * F.lit(100.0)
