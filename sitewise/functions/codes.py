"""Normalising coded text: yes/no flags, gender, ratings, overtime and shift hours."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from sitewise.functions.parse import (col, money, money_value, sentence_case,
                                      squeeze, to_decimal, trim_ws)

# Case-insensitive synonyms for the two-valued codes.
YES_WORDS = ["YES", "Y", "TRUE", "1"]
NO_WORDS = ["NO", "N", "FALSE", "0"]
MALE_WORDS = ["M", "MALE", "1"]
FEMALE_WORDS = ["F", "FEMALE", "0"]

# Performance-rating words and the score each maps to, best first.
RATING_WORDS = [
    (4.5, ["EXCELLENT", "OUTSTANDING", "5"]),
    (4.0, ["VERY GOOD", "ABOVE AVERAGE", "4"]),
    (3.0, ["GOOD", "AVERAGE", "SATISFACTORY", "3"]),
    (2.0, ["FAIR", "BELOW AVERAGE", "NEEDS IMPROVEMENT", "2"]),
    (1.0, ["POOR", "UNSATISFACTORY", "1"]),
]


def yes_no(c: str | Column, missing: str = "Unknown") -> Column:
    """Yes-like text gives 'Yes', no-like 'No', null gives ``missing``; other text survives."""
    c = col(c)
    key = F.upper(trim_ws(c))
    return (F.when(c.isNull(), F.lit(missing))
            .when(key.isin(YES_WORDS), F.lit("Yes"))
            .when(key.isin(NO_WORDS), F.lit("No"))
            .otherwise(c))


def gender(c: str | Column) -> Column:
    """M/MALE/1 give Male, F/FEMALE/0 Female, blank Unknown, else sentence case."""
    c = col(c)
    t = trim_ws(c)
    key = F.upper(t)
    return (F.when(key.isin(MALE_WORDS), F.lit("Male"))
            .when(key.isin(FEMALE_WORDS), F.lit("Female"))
            .when(c.isNull() | (t == ""), F.lit("Unknown"))
            .otherwise(sentence_case(t)))


def text_or_unknown(c: str | Column, missing: str = "Unknown") -> Column:
    """Trim and sentence-case; blank or null gives ``missing``."""
    t = trim_ws(col(c))
    return F.when(t.isNull() | (t == ""), F.lit(missing)).otherwise(sentence_case(t))


def rating(c: str | Column) -> Column:
    """Performance rating as DECIMAL(3,1).

    Words and the integers 1..5 map to fixed scores, 'x/y' gives x, other
    numbers are held to 0..9.9 and anything else gives 3.
    """
    c = col(c)
    key = F.upper(trim_ws(F.coalesce(c, F.lit(""))))
    numerator = to_decimal(squeeze(F.substring_index(c, "/", 1)), 10, 4)
    number = to_decimal(squeeze(c), 10, 4)

    def held(v: Column) -> Column:
        return (F.when(v.isNull(), F.lit(3.0))
                .when(v > 9.9, F.lit(9.9))
                .when(v < 0, F.lit(0.0))
                .otherwise(v.cast("double")))

    out = None
    for score, words in RATING_WORDS:
        cond = key.isin(words)
        out = F.when(cond, F.lit(score)) if out is None else out.when(cond, F.lit(score))
    out = (out.when(c.contains("/"), held(numerator).cast("decimal(3,1)"))
              .otherwise(held(number).cast("decimal(3,1)")))
    return out.cast("decimal(3,1)")


def overtime(flag: str | Column, salary: str | Column) -> Column:
    """Overtime pay as DECIMAL(18,2).

    Yes-like gives 10% of the parsed salary before its bounds (0 when the
    salary does not parse or the result does not fit); No-like or 'NONE' gives 0; other text is parsed as
    money.
    """
    flag = col(flag)
    key = F.upper(trim_ws(F.coalesce(flag, F.lit(""))))
    tenth = F.round(F.coalesce(money_value(salary), F.lit(0)) * F.lit(0.10), 2)
    return (F.when(key.isin(YES_WORDS), F.coalesce(tenth.try_cast("decimal(18,2)"), F.lit(0)))
            .when(key.isin(NO_WORDS + ["NONE"]), F.lit(0).cast("decimal(18,2)"))
            .otherwise(money(flag))).cast("decimal(18,2)")


def shift_hours(c: str | Column, wrap_midnight: bool = False) -> Column:
    """Hours of a shift as DECIMAL(5,2).

    'HH:mm-HH:mm' gives the minutes between the two times divided by 60 (an
    overnight range is negative unless ``wrap_midnight``); a plain number is
    kept if it is below 1000; anything else gives 8.
    """
    t = trim_ws(col(c))
    pattern = r"^([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?-([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?$"
    h1 = F.regexp_extract(t, pattern, 1).try_cast("int")
    m1 = F.regexp_extract(t, pattern, 2).try_cast("int")
    h2 = F.regexp_extract(t, pattern, 4).try_cast("int")
    m2 = F.regexp_extract(t, pattern, 5).try_cast("int")
    valid = t.rlike(pattern) & (h1 < 24) & (h2 < 24) & (m1 < 60) & (m2 < 60)
    minutes = (h2 * 60 + m2) - (h1 * 60 + m1)
    if wrap_midnight:
        minutes = F.when(minutes < 0, minutes + 1440).otherwise(minutes)
    number = to_decimal(squeeze(c), 10, 4).try_cast("decimal(5,2)")
    ranged = (minutes.cast("decimal(10,2)") / F.lit(60)).cast("decimal(5,2)")
    return (F.when(valid, ranged)
            .when(t.rlike(r".*-.*:.*|.*:.*-.*"), F.lit(8).cast("decimal(5,2)"))
            .when(number.isNotNull(), number)
            .otherwise(F.lit(8).cast("decimal(5,2)"))).cast("decimal(5,2)")


def shift_format_class(c: str | Column) -> Column:
    """Classify shift-hour text as 'range', 'numeric' or 'other'."""
    t = trim_ws(col(c))
    return (F.when(t.rlike(r"^[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}$"), F.lit("range"))
            .when(to_decimal(squeeze(c)).isNotNull(), F.lit("numeric"))
            .otherwise(F.lit("other")))
