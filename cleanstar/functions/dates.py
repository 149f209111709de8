"""Date standardization expressions.

A date layout is a whole-text shape: an anchored regular expression whose groups
hold the year, month (number or English name) and day. The shape rejects outer
spaces, two-digit years, year 0000, ``T`` separators and trailing junk, and checks
the time of day, which is then dropped.

The layouts of a profile are tried in order and the first *shape* that matches
decides the reading; the date it names is then checked once (a real day). This
equals "the first layout that reads the value": shapes with different separators
or year positions never match the same text, and where day-first and
month-first both match, the day-first reading can only fail on a day above 28,
which then cannot be a month. All layouts of a profile form one
alternation, which Java's regular expressions try in order; the matching text is
rewritten to ``year-month-day`` by group references and cast to a date. Each value
costs one rewrite, and the generated code stays small enough for the JIT compiler.

Everything here is a native Catalyst expression: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from cleanstar.functions.values import computed_once

# Texts that mean "no date", compared after lower-casing, without trimming.
NULL_TOKENS = ("", "nan", "nat", "none", "null")

_DAY = r"(0?[1-9]|[12][0-9]|3[01])"
_MONTH = r"(0?[1-9]|1[0-2])"
_YEAR = r"((?!0000)[0-9]{4})"
_TIME = r" +(?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]"
_FRACTION = r"\.[0-9]{1,6}"
# English month names, as a C-locale strptime reads them with %b and %B.
_SHORT_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_LONG_MONTHS = (
    "january|february|march|april|may|june|july|august|september|october|november|december"
)
_MONTH_PREFIXES = tuple(_SHORT_MONTHS.split("|"))


@dataclass(frozen=True)
class DateLayout:
    """One accepted date layout: its pattern and which of its three groups hold year, month, day."""

    name: str
    body: str
    year_group: int
    month_group: int
    day_group: int

    @property
    def shape(self) -> str:
        """The layout as a whole-text, case-insensitive regular expression."""
        return rf"(?i)^{self.body}\z"


# The table profile's fourteen layouts in priority order, named by the strptime
# formats they stand for.
TABLE_LAYOUTS: tuple[DateLayout, ...] = (
    DateLayout("%Y-%m-%d %H:%M:%S.%f", rf"{_YEAR}-{_MONTH}-{_DAY}{_TIME}{_FRACTION}", 1, 2, 3),
    DateLayout("%Y-%m-%d %H:%M:%S", rf"{_YEAR}-{_MONTH}-{_DAY}{_TIME}", 1, 2, 3),
    DateLayout("%Y-%m-%d", rf"{_YEAR}-{_MONTH}-{_DAY}", 1, 2, 3),
    DateLayout("%d/%m/%Y", rf"{_DAY}/{_MONTH}/{_YEAR}", 3, 2, 1),
    DateLayout("%m/%d/%Y", rf"{_MONTH}/{_DAY}/{_YEAR}", 3, 1, 2),
    DateLayout("%Y/%m/%d", rf"{_YEAR}/{_MONTH}/{_DAY}", 1, 2, 3),
    DateLayout("%d-%m-%Y", rf"{_DAY}-{_MONTH}-{_YEAR}", 3, 2, 1),
    DateLayout("%m-%d-%Y", rf"{_MONTH}-{_DAY}-{_YEAR}", 3, 1, 2),
    DateLayout("%d.%m.%Y", rf"{_DAY}\.{_MONTH}\.{_YEAR}", 3, 2, 1),
    DateLayout("%Y.%m.%d", rf"{_YEAR}\.{_MONTH}\.{_DAY}", 1, 2, 3),
    DateLayout("%b %d %Y", rf"({_SHORT_MONTHS}) +{_DAY} +{_YEAR}", 3, 1, 2),
    DateLayout("%d %b %Y", rf"{_DAY} +({_SHORT_MONTHS}) +{_YEAR}", 3, 2, 1),
    DateLayout("%B %d %Y", rf"({_LONG_MONTHS}) +{_DAY} +{_YEAR}", 3, 1, 2),
    DateLayout("%d %B %Y", rf"{_DAY} +({_LONG_MONTHS}) +{_YEAR}", 3, 2, 1),
)

# The file profile's six layouts in priority order.
FILE_LAYOUTS: tuple[DateLayout, ...] = (
    DateLayout("%Y-%m-%d", rf"{_YEAR}-{_MONTH}-{_DAY}", 1, 2, 3),
    DateLayout("%d/%m/%Y", rf"{_DAY}/{_MONTH}/{_YEAR}", 3, 2, 1),
    DateLayout("%m/%d/%Y", rf"{_MONTH}/{_DAY}/{_YEAR}", 3, 1, 2),
    DateLayout("%d-%m-%Y", rf"{_DAY}-{_MONTH}-{_YEAR}", 3, 2, 1),
    DateLayout("%Y/%m/%d", rf"{_YEAR}/{_MONTH}/{_DAY}", 1, 2, 3),
    DateLayout("%d.%m.%Y", rf"{_DAY}\.{_MONTH}\.{_YEAR}", 3, 2, 1),
)


def combined_shape(layouts: tuple[DateLayout, ...]) -> str:
    """All layouts as one whole-text alternation, tried in priority order."""
    return rf"(?i)^(?:{'|'.join(layout.body for layout in layouts)})\z"


def _canonical_replacement(layouts: tuple[DateLayout, ...]) -> str:
    """``year-month-day`` built from the groups of whichever alternative matched.

    Each layout has exactly three groups, so layout ``k`` owns groups ``3k+1`` to
    ``3k+3``; groups of the alternatives that did not match are empty.
    """
    def refs(role: str) -> str:
        return "".join(f"${3 * k + getattr(layout, role)}" for k, layout in enumerate(layouts))

    # No layout accepts a text that ends in a space, so the space tells rewritten texts from others.
    return f"{refs('year_group')}-{refs('month_group')}-{refs('day_group')} "


ISO_DATE = "yyyy-MM-dd"
_ISO_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_temporal(data_type: DataType) -> bool:
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def is_null_token(text: Column) -> Column:
    """True when the text, lower-cased and untrimmed, is one of the null tokens."""
    return F.lower(text).isin(*NULL_TOKENS)


def _date_from_parts(canonical: Column) -> Column:
    """The date named by ``year-month-day`` text (month as number or English name); null if impossible."""
    parts = F.split(canonical, "-")
    # Names are ASCII here, and plain replacement of letters is much faster than lower().
    prefix = F.translate(F.substring(parts[1], 1, 3), ascii_uppercase, ascii_lowercase)
    month = F.floor((F.instr(F.lit("".join(_MONTH_PREFIXES)), prefix) + 2) / 3)
    # Few texts name the month, so only those that don't read as numbers are taken apart.
    return F.coalesce(canonical.try_cast("date"), F.concat_ws("-", parts[0], month, parts[2]).try_cast("date"))


def parse_date(text: Column, layouts: tuple[DateLayout, ...]) -> Column:
    """The date read by the first layout that reads the text, else null (null tokens too).

    One rewrite of the text to ``year-month-day`` by the combined alternation, which
    leaves any other text as it is; the date is then read by a plain cast (no time
    zone, null for an impossible day such as 31 February).
    """
    rewritten = F.regexp_replace(text, combined_shape(layouts), _canonical_replacement(layouts))
    return computed_once(rewritten, lambda r: _date_from_parts(F.when(r != text, r)))


def read_iso_date(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text; null for any other text."""
    return F.when(text.rlike(_ISO_TEXT), text.try_cast("date"))


def layout_number(text: Column, layouts: tuple[DateLayout, ...]) -> Column:
    """1-based number of the first layout whose shape matches the text, else null."""
    number = None
    for i, layout in enumerate(layouts, start=1):
        matched = text.rlike(layout.shape)
        number = F.when(matched, F.lit(i)) if number is None else number.when(matched, F.lit(i))
    return number


def parse_date_with_layout(text: Column, layouts: tuple[DateLayout, ...]) -> Column:
    """Struct ``(date, layout)``: the date and the 1-based number of the layout that read it.

    Both fields are null for nulls, null tokens and unreadable text.
    """
    date = parse_date(text, layouts)
    return F.struct(date.alias("date"), F.when(date.isNotNull(), layout_number(text, layouts)).alias("layout"))


def standardize_date_text(value: Column, data_type: DataType, layouts: tuple[DateLayout, ...]) -> Column:
    """A date column's value as ``yyyy-MM-dd`` text, whatever its input type."""
    if is_temporal(data_type):
        return F.date_format(value, ISO_DATE)
    return parse_date(value.cast("string"), layouts).cast("string")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(later, earlier)
