"""Column helpers: text parsing, postal codes, rounding, domains and distances."""

import pytest
from pyspark.sql import functions as F

from hearthgrid.functions import domains as D
from hearthgrid.functions.rounding import half_even_int, half_up, half_up_int, one_decimal_text, percentage
from hearthgrid.functions.text import float_of_text, int_of_text, is_decimal_text, is_int_text, norm_postal


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_text(spark):
    values = [" 1200 ", "+1200", "-5", "007", "1,200", "1200.5", "abc", "", None, "99999999999", "\t42\n"]
    assert _eval(spark, values, int_of_text) == [1200, 1200, -5, 7, None, None, None, None, None, None, 42]
    assert _eval(spark, values, is_int_text) == [True, True, True, True, False, False, False, False, False,
                                                 False, True]


def test_decimal_text(spark):
    values = ["10.5", "10.55", " 7 ", "1,2", "", ".5", None, "-3.25"]
    assert _eval(spark, values, is_decimal_text) == [True, True, True, False, False, False, False, True]
    got = _eval(spark, values, float_of_text)
    assert got[0] == pytest.approx(10.5) and got[1] == pytest.approx(10.55) and got[3] is None


def test_postal_codes_normalise(spark):
    values = ["00501", " 00501", "501 ", "\t501", "06077", "000", None, "12345-6789"]
    assert _eval(spark, values, norm_postal) == ["501", "501", "501", "501", "6077", "", None, "12345-6789"]


def test_rounding_rules(spark):
    values = [2.5, 3.5, -2.5, 0.15, 12.25]
    assert _eval(spark, values, half_up_int, "double") == [3, 4, -3, 0, 12]
    assert _eval(spark, values, half_even_int, "double") == [2, 4, -2, 0, 12]
    assert _eval(spark, values, lambda c: half_up(c, 1), "double") == [2.5, 3.5, -2.5, 0.2, 12.3]
    assert _eval(spark, [10.0, 0.0, 9.96], one_decimal_text, "double") == ["10.0", "0.0", "10.0"]


def test_percentage_is_exact_decimal(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 2000), (3, 400)], "n long, t long")
    got = [r[0] for r in df.select(percentage(F.col("n"), F.col("t"))).collect()]
    assert got == [12.5, 33.3, 66.7, 0.1, 0.8]


def test_mode_ties_go_to_the_first_value(spark):
    df = spark.createDataFrame([(3, 3, 1), (0, 2, 2), (0, 0, 0)], "a int, b int, c int")
    mode = D.mode_of([("electric", F.col("a")), ("gas", F.col("b")), ("solar", F.col("c"))])
    assert [r[0] for r in df.select(mode).collect()] == ["electric", "gas", None]


def test_utilities_text_uses_domain_order(spark):
    df = spark.createDataFrame([(1 | 4 | 8,), (2,), (0,), (None,)], "m int")
    got = [r[0] for r in df.select(D.utilities_text(F.col("m"))).collect()]
    assert got == ["electric,steam,liquid fuel", "gas", None, None]
