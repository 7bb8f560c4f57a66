"""Parsing raw text into typed values.

Raw extracts deliver numbers padded with spaces or line breaks, money with
currency words and thousands separators, and dates in several layouts.  These
helpers turn such text into typed columns, returning null where the text does
not parse so that callers choose the default.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Largest value of DECIMAL(18,2), the money type.
MONEY_MAX = "9999999999999999.99"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze(c: str | Column) -> Column:
    """Remove every space, carriage return and line feed."""
    return F.regexp_replace(col(c), r"[ \r\n]", "")


def trim_ws(c: str | Column) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds at both ends."""
    return F.regexp_replace(col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def is_decimal_text(c: str | Column) -> Column:
    """True when the text (already stripped) reads as a plain decimal number."""
    return col(c).rlike(DECIMAL_PATTERN)


def to_decimal(c: str | Column, precision: int = 38, scale: int = 10) -> Column:
    """Parse plain decimal text; null when it does not parse or does not fit."""
    c = col(c)
    return F.when(is_decimal_text(c), c.try_cast(DecimalType(precision, scale)))


def to_int(c: str | Column, kind: str = "int") -> Column:
    """Parse integer text (no fraction); null when it does not parse or fit."""
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(kind))


def to_double(c: str | Column) -> Column:
    """Parse plain decimal text as a double after trimming both ends."""
    s = trim_ws(c)
    return F.when(is_decimal_text(s), s.try_cast("double"))


def clamp(value: Column, low, high, dtype: str) -> Column:
    """Hold a non-null value within [low, high] (either bound optional); null stays null."""
    if low is not None:
        lo = F.lit(low).cast(dtype)
        value = F.when(value < lo, lo).otherwise(value)
    if high is not None:
        hi = F.lit(high).cast(dtype)
        value = F.when(value > hi, hi).otherwise(value)
    return value


def number_or(c: str | Column, default, precision: int, scale: int,
              low=None, high=None, parse: tuple[int, int] | None = None,
              strip: str = "squeeze") -> Column:
    """Parse, use ``default`` when it fails, then hold within [low, high].

    Text is parsed as DECIMAL(``parse``) (by default the target type), so a
    value too wide for it counts as unparseable.  The default is applied
    before the bounds.  The result is DECIMAL(precision, scale), rounded half up.
    """
    text = squeeze(c) if strip == "squeeze" else trim_ws(c)
    pp, ps = parse or (precision, scale)
    dtype = f"decimal({pp},{ps})"
    value = F.coalesce(to_decimal(text, pp, ps), F.lit(default).cast(dtype))
    value = clamp(value, low, high, dtype)
    return value.cast(DecimalType(precision, scale))


def int_or(c: str | Column, default: int, low: int | None = None,
           high: int | None = None, strip: str = "squeeze") -> Column:
    """Parse integer text, hold within bounds, as INT; ``default`` if it fails or does not fit."""
    text = squeeze(c) if strip == "squeeze" else trim_ws(c)
    value = F.coalesce(to_int(text, "bigint"), F.lit(default).cast("bigint"))
    if low is not None:
        value = F.greatest(value, F.lit(low).cast("bigint"))
    if high is not None:
        value = F.least(value, F.lit(high).cast("bigint"))
    return F.coalesce(value.try_cast("int"), F.lit(default))


def money(c: str | Column, negative_to_zero: bool = True) -> Column:
    """Parse money text such as 'Ksh 45,000' or 'KES 45000' into DECIMAL(18,2).

    Currency words (any case), commas and spaces are removed; text that still
    does not parse gives 0, a negative amount gives 0 and an amount above the
    DECIMAL(18,2) maximum is capped.
    """
    raw = money_value(c)
    value = F.coalesce(raw, F.lit(0).cast("decimal(38,10)"))
    if negative_to_zero:
        value = F.when(value < 0, F.lit(0).cast("decimal(38,10)")).otherwise(value)
    value = F.when(value > F.lit(MONEY_MAX).cast("decimal(38,10)"),
                   F.lit(MONEY_MAX).cast("decimal(38,10)")).otherwise(value)
    return value.cast("decimal(18,2)")


def money_value(c: str | Column, currency: str = "ksh|kes") -> Column:
    """Money text parsed to DECIMAL(38,10) without defaults or bounds (null if unparseable).

    ``currency`` lists the currency words that may stand in it, in any case.
    """
    text = F.regexp_replace(col(c), f"(?i){currency}", "")
    text = F.regexp_replace(text, r"[, \r\n]", "")
    return to_decimal(text)


def date_text_prefix(c: str | Column) -> Column:
    return F.substring(trim_ws(c), 1, 10)


def parse_date(c: str | Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "MM/dd/yyyy")) -> Column:
    """Read the first ten characters as a date in the first matching format.

    Blank, 'N/A', 'NA', 'NULL' and impossible dates give null.
    """
    prefix = date_text_prefix(c)
    return F.coalesce(*[F.try_to_date(prefix, f) for f in formats])


def parse_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.try_to_timestamp(trim_ws(c), F.lit(fmt))


def sentence_case(c: str | Column) -> Column:
    """First letter upper case and the rest lower case ('HOMA BAY' -> 'Homa bay')."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(trim_ws(c) == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """True when the value is null or empty after trimming."""
    c = col(c)
    return c.isNull() | (trim_ws(c) == "")


def county_key(c: str | Column) -> Column:
    """The normalised county name every geographic join and grouping uses."""
    return F.lower(F.trim(col(c)))
