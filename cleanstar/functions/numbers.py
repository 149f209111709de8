"""Number parsing expressions for dirty text.

Two readings exist:

* strict (table profile): integer targets accept only an optional sign and ASCII
  digits; double targets accept decimal and exponent notation and the words nan
  and inf(inity) in any case.
* lenient (file profile): every target reads a decimal number (optional sign,
  digits, optional fraction and exponent); integer targets truncate toward zero;
  inf words are infinity for doubles and null for integers; nan words are null.

Each rule is a regular-expression guard followed by Spark's own cast, so the
result never depends on how lenient the session's cast is (ANSI or not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanstar.functions.values import computed_once

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN_TEXT = r"(?i)^[+-]?nan\z"
_POS_INF_TEXT = r"(?i)^\+?inf(inity)?\z"
_NEG_INF_TEXT = r"(?i)^-inf(inity)?\z"

# White space that a lenient reader strips from both ends: every Unicode space
# character, plus the ASCII separators U+001C to U+001F.
UNICODE_SPACE_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_INTEGER_RANGES = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def trim_spaces(text: Column) -> Column:
    """Remove ASCII spaces from both ends."""
    return F.trim(text, F.lit(" "))


# The same characters as a plain set, for trimming without a regular expression.
UNICODE_SPACE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column) -> Column:
    """Remove any Unicode white space from both ends."""
    return F.trim(text, F.lit(UNICODE_SPACE_CHARS))


def strict_integer(text: Column, target: str) -> Column:
    """Sign and ASCII digits only, surrounding spaces ignored; out of range is null."""
    def read(trimmed: Column) -> Column:
        return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))

    as_long = computed_once(trim_spaces(text.cast("string")), read)
    return as_long if target == "bigint" else as_long.try_cast(target)


def strict_double(text: Column) -> Column:
    """Decimal or exponent notation, or nan/inf words kept as NaN/infinity."""
    return computed_once(
        trim_spaces(text.cast("string")),
        lambda trimmed: F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast("double"))
        .when(trimmed.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(trimmed.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(trimmed.rlike(_NEG_INF_TEXT), F.lit(float("-inf"))),
    )


def lenient_double(text: Column) -> Column:
    """A decimal number, surrounding white space ignored; inf words are infinity; nan is null."""
    trimmed = trim_white_space(text.cast("string"))
    return (
        F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast("double"))
        .when(trimmed.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(trimmed.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
    )


def lenient_integer(text: Column, target: str = "bigint") -> Column:
    """A decimal number truncated toward zero; out of range, inf and nan are null.

    The digits before the point are read as they stand, so nothing is rounded; only
    exponent notation goes through a wide decimal.
    """
    trimmed = trim_white_space(text.cast("string"))
    low, high = _INTEGER_RANGES[target]
    number = F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed)
    digits = F.regexp_extract(number, r"^([+-]?[0-9]*)(?:\.[0-9]*)?$", 1)
    scaled = number.try_cast("decimal(38,18)")
    truncated = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled))
    with_exponent = F.when(truncated.between(low, high), truncated.cast("bigint"))
    whole = (
        F.when(number.rlike("[eE]"), with_exponent)
        .when(digits.rlike("[0-9]"), digits.try_cast("bigint"))
        .when(number.isNotNull(), F.lit(0).cast("bigint"))
    )
    return F.when(whole.between(low, high), whole.cast(target))


def is_number_text(text: Column) -> Column:
    """True when the text, white space trimmed, is a finite decimal number."""
    return trim_white_space(text.cast("string")).rlike(_DECIMAL_TEXT)


def drop_negative(value: Column) -> Column:
    """Null for values below zero; zero, NaN and positives stay."""
    return F.when(~(value < 0), value)


def absolute_if_negative(value: Column) -> Column:
    """Treat a negative amount as a sign error."""
    return F.when(value < 0, F.abs(value)).otherwise(value)
