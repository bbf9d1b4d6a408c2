"""Rounding rules of the reports.

Means of integers and of values cast to exact decimals round half away from
zero; means of 4-byte float columns such as tank sizes round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_int(c: Column) -> Column:
    """Round half away from zero to an int."""
    return F.round(c, 0).cast("int")


def half_up(c: Column, digits: int = 1) -> Column:
    """Round half away from zero to `digits` decimals, as a double."""
    return F.round(c.cast("double"), digits)


def half_even_int(c: Column) -> Column:
    """Round half to even to an int."""
    return F.bround(c.cast("double"), 0).cast("int")


def percentage(part: Column, whole: Column) -> Column:
    """100 x part / whole in exact decimal arithmetic, one decimal half away from zero, as a double."""
    ratio = (part.cast("decimal(38,0)") * F.lit(100)).cast("decimal(38,18)") / whole.cast("decimal(20,0)")
    return F.round(ratio, 1).cast("double")


def one_decimal_text(c: Column) -> Column:
    """A number written with exactly one digit after the point ('10.0')."""
    return F.round(c.cast("double"), 1).cast("decimal(38,1)").cast("string")
