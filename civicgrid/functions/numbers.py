"""Numbers that may be missing, malformed or in need of classes."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def sql_double(value: float) -> str:
    """``value`` as a SQL literal that is read as a double, not as a decimal."""
    return f"({float(value)!r}D)"


def is_finite(value: Column | str) -> Column:
    """False for NaN and infinities, null for null. As a filter it reaches Parquet scans."""
    value = F.col(value) if isinstance(value, str) else value
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite(value: Column | str) -> Column:
    """The number, with NaN and infinities turned into null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Text such as `` -2.50 `` as a double; null for ``NaN``, ``3,4``, ``<0.3`` and the like.

    A number too large for a double becomes infinite.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def round_to_multiple(value: Column, step: int) -> Column:
    """The multiple of ``step`` nearest to ``value``; an exact half goes to the even multiple."""
    return F.rint(value / step).cast("bigint") * step


def bucketize(value: Column, breaks: Sequence[float]) -> Column:
    """Which interval between ascending ``breaks`` holds the value, from 1; null outside them.

    Intervals include their lower end, and the last one its upper end too.
    """
    passed = sum((value >= lower).cast("int") for lower in breaks[:-1])
    return F.when(value.between(breaks[0], breaks[-1]), passed)
