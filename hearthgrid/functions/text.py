"""Parsing of typed-in and raw text: white space, postal codes, numbers, comma lists."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_postal(c: Column) -> Column:
    """Postal code as stored: white space trimmed, then leading zeros stripped ('00501' -> '501')."""
    return F.regexp_replace(strip_ws(c), r"^0+", "")


def is_int_text(c: Column) -> Column:
    """True when the text, trimmed, is an optionally signed run of digits that fits in 32 bits."""
    t = strip_ws(c)
    return F.coalesce(t.rlike(INT_TEXT) & t.try_cast("int").isNotNull(), F.lit(False))


def int_of_text(c: Column) -> Column:
    """Integer value of integer text (see is_int_text); null otherwise."""
    t = strip_ws(c)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def is_decimal_text(c: Column) -> Column:
    """True when the text, trimmed, is an optionally signed decimal number such as 10, 10.5 or 10.55."""
    t = strip_ws(c)
    return F.coalesce(t.rlike(DECIMAL_TEXT), F.lit(False))


def float_of_text(c: Column) -> Column:
    """4-byte float value of decimal text; null otherwise."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))


def is_blank(c: Column) -> Column:
    """True for null or text that is empty after trimming."""
    return c.isNull() | (strip_ws(c) == "")


def split_list(c: Column) -> Column:
    """Comma list as an array of trimmed, non-empty entries; null input gives null."""
    return F.filter(F.transform(F.split(c, ","), strip_ws), lambda x: x != "")


def ascii_lower(c: Column) -> Column:
    """The text with A-Z in lower case; all other characters stay."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
