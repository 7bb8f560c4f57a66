"""Column-level cleaning rules on hand-made values, including odd ones."""

import decimal

import pytest
from pyspark.sql import functions as F

from sitewise.functions import codes
from sitewise.functions.parse import int_or, money, number_or, parse_date, sentence_case, to_double

D = decimal.Decimal


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_stock_defaults_and_int_bounds(spark):
    got = one_col(spark, ["-5", "abc", "3000000000", " 12\r\n", None],
                  lambda c: int_or(c, 0, 0, 2147483647))
    assert got == [0, 0, 2147483647, 12, 0]


def test_score_default_then_bounds(spark):
    got = one_col(spark, ["x", "0.2", "12", "150", None, "7.25"],
                  lambda c: number_or(c, 5, 3, 1, low=1, high=10, strip="trim"))
    assert got == [D("5.0"), D("1.0"), D("10.0"), D("5.0"), D("5.0"), D("7.3")]


def test_money_words_commas_and_negatives(spark):
    got = one_col(spark, ["KES 45,000", "-10", "n/a", "Ksh 1,200.5", "kes 7", None], money)
    assert got == [D("45000.00"), D("0.00"), D("0.00"), D("1200.50"), D("7.00"), D("0.00")]


def test_dates_prefix_us_and_impossible(spark):
    import datetime as dt
    got = one_col(spark, ["2023-04-05T00:00:00", "04/05/2023", "2023-13-45", "N/A", "",
                          "NULL", " 2024-02-29 10:00:00"], parse_date)
    assert got == [dt.date(2023, 4, 5), dt.date(2023, 4, 5), None, None, None, None,
                   dt.date(2024, 2, 29)]


def test_sentence_case_is_not_initcap(spark):
    assert one_col(spark, ["HOMA BAY", "nyalo bay"], sentence_case) == ["Homa bay", "Nyalo bay"]


def test_text_or_unknown(spark):
    assert one_col(spark, ["  HOMA BAY ", "   ", None], codes.text_or_unknown) == [
        "Homa bay", "Unknown", "Unknown"]


def test_gender_codes(spark):
    assert one_col(spark, ["m", "0", None, "OTHER", " f ", "1"], codes.gender) == [
        "Male", "Female", "Unknown", "Other", "Female", "Male"]


def test_yes_no_codes(spark):
    assert one_col(spark, ["y", "TRUE", "0", None, "maybe"], codes.yes_no) == [
        "Yes", "Yes", "No", "Unknown", "maybe"]


def test_ratings(spark):
    got = one_col(spark, ["Excellent", "5", "5.0", "4.5/5", "12", None, "needs improvement",
                          "-3", "abc/5"], codes.rating)
    assert got == [D("4.5"), D("4.5"), D("5.0"), D("4.5"), D("9.9"), D("3.0"), D("2.0"),
                   D("0.0"), D("3.0")]


def test_overtime(spark):
    df = spark.createDataFrame([(1, "Yes", "50000"), (2, "1", "50000"), (3, "None", "50000"),
                                (4, "Ksh 1,200", "50000"), (5, "Y", "abc"), (6, "no", "1")],
                               "i int, o string, s string")
    got = [r[0] for r in df.orderBy("i").select(codes.overtime("o", "s")).collect()]
    assert got == [D("5000.00"), D("5000.00"), D("0.00"), D("1200.00"), D("0.00"), D("0.00")]


def test_shift_hours(spark):
    got = one_col(spark, ["08:00-17:00", "00:00-00:00", "22:00-06:00", "7.5", None, "flexible"],
                  codes.shift_hours)
    assert got == [D("9.00"), D("0.00"), D("-16.00"), D("7.50"), D("8.00"), D("8.00")]
    wrapped = one_col(spark, ["22:00-06:00"], lambda c: codes.shift_hours(c, wrap_midnight=True))
    assert wrapped == [D("8.00")]


@pytest.mark.parametrize("text,cls", [("07:00-15:00", "range"), ("7.5", "numeric"),
                                      ("flexible", "other"), (None, "other")])
def test_shift_format_class(spark, text, cls):
    assert one_col(spark, [text], codes.shift_format_class) == [cls]


def test_numbers_are_trimmed_but_not_joined(spark):
    df = spark.createDataFrame([(" 12\r\n",), ("1 2",)], "v string")
    assert [r.d for r in df.select(to_double("v").alias("d")).collect()] == [12.0, None]
