"""Strict numeric conversion of loosely typed JSON values.

Log producers write integers as numbers, as numeric text or as floats with a
zero fraction. These expressions accept all of those forms, turn blank text
into NULL and flag every value that is not a whole number within the target
range, so a loader can either fail or quarantine the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunestar.functions.text import is_blank

INT_RANGE = (-(2**31), 2**31 - 1)
BIGINT_RANGE = (-(2**63), 2**63 - 1)

# Wide enough for any 64-bit integer with room for a long fraction.
_DECIMAL = "decimal(38,18)"
# A cast to double alone would also take type suffixes (12f), NaN and Infinity.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed_number(text: Column) -> Column:
    """The text without surrounding blanks where it is written as a number, else NULL."""
    return F.when(F.trim(text).rlike(_NUMBER), F.trim(text))


def _numeric_text(text: Column) -> tuple[Column, Column]:
    """(decimal value, usable) of numeric text; blank text is NULL and usable."""
    blank = text.isNull() | is_blank(text)
    as_dec = _trimmed_number(text).try_cast(_DECIMAL)
    # Exponent forms such as 1.733E12 do not cast to decimal directly.
    as_dbl = _trimmed_number(text).try_cast("double")
    value = F.coalesce(as_dec, as_dbl.try_cast(_DECIMAL))
    return F.when(~blank, value), blank | value.isNotNull()


def whole_number(text: Column, bounds: tuple[int, int]) -> tuple[Column, Column]:
    """(long value, error flag) of numeric text that must be a whole number in `bounds`.

    Plain integer text takes a direct cast. Other forms (fractions, exponents,
    junk) are checked as double when the bounds are within 32 bits, where a
    double is exact, and as decimal otherwise.
    """
    lo, hi = bounds
    blank = text.isNull() | is_blank(text)
    direct = text.try_cast("long")
    if -(2**31) <= lo and hi <= 2**31 - 1:
        number = F.coalesce(direct.cast("double"), _trimmed_number(text).try_cast("double"))
        whole = number.try_cast("long")
        value = F.when(whole.between(lo, hi) & (whole == number), whole)
        return value, ~blank & value.isNull()
    dec, usable = _numeric_text(text)
    slow_ok = usable & dec.isNotNull() & (dec == F.floor(dec)) & (dec >= F.lit(lo)) & (dec <= F.lit(hi))
    in_range = (direct >= F.lit(lo)) & (direct <= F.lit(hi))
    value = (
        F.when(blank, F.lit(None).cast("long"))
        .when(direct.isNotNull(), F.when(in_range, direct))
        .when(slow_ok, dec.cast("long"))
    )
    bad = F.when(blank, F.lit(False)).when(direct.isNotNull(), ~in_range).otherwise(~slow_ok)
    return value, bad


def any_number(text: Column) -> tuple[Column, Column]:
    """(double value, error flag) of numeric text; blank text gives NULL."""
    blank = text.isNull() | is_blank(text)
    value = _trimmed_number(text).try_cast("double")
    ok = blank | value.isNotNull()
    return F.when(~blank, value), ~ok


def long_to_int(c: Column) -> tuple[Column, Column]:
    """(int value, error flag) of a long column that must fit in 32 bits."""
    lo, hi = INT_RANGE
    bad = c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))
    return F.when(~bad, c.cast("int")), bad


def or_fail(value: Column, given: Column, message: str) -> Column:
    """`value`, or fail the whole job with `message` where it is NULL although `given` holds."""
    return F.coalesce(value, F.when(given, F.raise_error(F.lit(message))))
