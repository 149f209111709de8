"""Blank-text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleanstar.functions.numbers import UNICODE_SPACE_CLASS, trim_spaces


def is_space_blank(text: Column) -> Column:
    """Empty once ASCII spaces are removed from both ends (tabs and other spaces count as text)."""
    return trim_spaces(text) == ""


def is_white_space_blank(text: Column) -> Column:
    """Empty or made only of white space, any Unicode space character included."""
    return text.rlike(rf"(?U)^{UNICODE_SPACE_CLASS}*\z")


def null_if(condition: Column, value: Column) -> Column:
    """``value``, or null where ``condition`` holds; keeps the value's type."""
    return F.when(condition, F.lit(None)).otherwise(value)
