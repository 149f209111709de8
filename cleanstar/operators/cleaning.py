"""Value-cleaning operators: ``DataFrame -> DataFrame``, one projection each.

No rule drops a row: a bad value becomes null or is repaired. Rules whose column
is absent are skipped, and columns no rule names pass through unchanged in name,
position and type. Every operator is a single ``withColumns``/``select`` of native
expressions, so a chain of them compiles into one whole-stage-codegen projection
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cleanstar.clock import RunClock
from cleanstar.functions import dates, numbers, text

# Age window in whole days: 16 years (16*365+4) to 110 years (110*365+27), inclusive.
MIN_AGE_DAYS = 5844
MAX_AGE_DAYS = 40177
MIN_YEAR = 1900


@dataclass(frozen=True)
class DateColumnSelector:
    """Which columns hold dates: a name containing any of ``name_parts`` (case-sensitive),
    or, when ``temporal_types`` is set, any date or timestamp column."""

    name_parts: tuple[str, ...]
    temporal_types: bool

    def select(self, df: DataFrame) -> list[str]:
        chosen = []
        for field in df.schema.fields:
            by_name = any(part in field.name for part in self.name_parts)
            by_type = self.temporal_types and dates.is_temporal(field.dataType)
            if by_name or by_type:
                chosen.append(field.name)
        return chosen


@dataclass(frozen=True)
class NumericRule:
    """Target type of a numeric column and what a negative value means.

    ``negative`` is ``"abs"`` (a sign error, keep the magnitude) or ``"null"``.
    """

    column: str
    target: str
    negative: str = "null"

    @property
    def is_integer(self) -> bool:
        return self.target in ("int", "bigint", "smallint")


def standardize_dates(
    df: DataFrame, layouts: tuple[dates.DateLayout, ...], columns: Iterable[str]
) -> DataFrame:
    """Rewrite each named column as ``yyyy-MM-dd`` text (null when unreadable)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = [c for c in columns if c in fields]
    if not targets:
        return df
    return df.withColumns(
        {c: dates.standardize_date_text(F.col(c), fields[c], layouts) for c in targets}
    )


def strict_number(value: Column, rule: NumericRule) -> Column:
    """Table-profile reading of one numeric value, before the sign rule."""
    if rule.is_integer:
        return numbers.strict_integer(value, rule.target)
    return numbers.strict_double(value)


def lenient_number(value: Column, rule: NumericRule) -> Column:
    """File-profile reading of one numeric value, before the sign rule (integers become bigint)."""
    if rule.is_integer:
        return numbers.lenient_integer(value, "bigint")
    return numbers.lenient_double(value)


def apply_sign_rule(value: Column, rule: NumericRule, lenient: bool) -> Column:
    if rule.negative == "abs":
        return numbers.absolute_if_negative(value)
    kept = numbers.drop_negative(value)
    if lenient and not rule.is_integer:
        # The lenient reader keeps magnitudes of the values it keeps, so -0.0 reads as 0.0.
        return F.abs(kept)
    return kept


def clean_numbers(df: DataFrame, rules: Iterable[NumericRule], lenient: bool = False) -> DataFrame:
    """Cast each rule's column through text and apply its sign rule; absent columns are skipped."""
    present = set(df.columns)
    reader = lenient_number if lenient else strict_number
    rules = [rule for rule in rules if rule.column in present]
    if not rules:
        return df
    # The sign rule uses a number several times, so the text is read in a step of its own.
    read = df.withColumns({rule.column: reader(F.col(rule.column).cast("string"), rule) for rule in rules})
    return read.withColumns({rule.column: apply_sign_rule(F.col(rule.column), rule, lenient) for rule in rules})


def year_value(value: Column, lenient: bool) -> Column:
    """The year as a number: strict reads sign and digits into int, lenient truncates into bigint."""
    as_text = value.cast("string")
    return numbers.lenient_integer(as_text, "bigint") if lenient else numbers.strict_integer(as_text, "int")


def check_year_range(df: DataFrame, column: str, clock: RunClock, lenient: bool = False) -> DataFrame:
    """Keep years from 1900 to the year of the run clock, inclusive; anything else is null."""
    if column not in df.columns:
        return df
    year = F.col(column)
    read = df.withColumn(column, year_value(year, lenient))
    return read.withColumn(column, F.when(year.between(MIN_YEAR, clock.year), year))


def birth_age_days(iso_text: Column, clock: RunClock) -> Column:
    return dates.days_between(clock.date_column(), dates.read_iso_date(iso_text))


def in_age_window(iso_text: Column, clock: RunClock) -> Column:
    return birth_age_days(iso_text, clock).between(MIN_AGE_DAYS, MAX_AGE_DAYS)


def check_birth_age(df: DataFrame, column: str, clock: RunClock) -> DataFrame:
    """Null ``yyyy-MM-dd`` birth dates that put the age outside 16 to 110 years at the run date."""
    if column not in df.columns:
        return df
    c = F.col(column)
    return df.withColumn(column, F.when(in_age_window(c, clock), c))


def null_zero_placeholders(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """A zero (either sign) in a placeholder column means missing; the type is kept."""
    present = set(df.columns)
    exprs = {c: F.when(~(F.col(c) == 0), F.col(c)) for c in columns if c in present}
    return df.withColumns(exprs) if exprs else df


def null_blank_strings(df: DataFrame, any_white_space: bool = False) -> DataFrame:
    """Blank values of every string column become null; other text is not trimmed.

    Blank means empty once ASCII spaces are trimmed, or, with ``any_white_space``,
    empty or only white space of any Unicode kind.
    """
    test = text.is_white_space_blank if any_white_space else text.is_space_blank
    exprs = {
        f.name: text.null_if(test(F.col(f.name)), F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(exprs) if exprs else df
