"""File-profile cleaning with a per-cell change audit.

The cleaned value and the reason it changed come from one definition: for each
row, one projection computes every cleaned column and an array of change events
(column, reason, old value, new value, detail). The audit is that array
flattened with a generator, so cleaning and auditing share a single scan and no
shuffle; no unique row key is needed to pair raw and cleaned values.

Reasons:

* ``date_standardized``: a date read by a layout whose ``yyyy-MM-dd`` text differs from the raw text.
* ``date_unparsable``: a non-null date text that is no null token and that no layout reads.
* ``birth_date_invalid``: whenever ``date_unparsable`` fires on the birth date.
* ``age_unrealistic``: a read birth date outside the age window; detail is the age in years
  (days / 365.25) to one decimal.
* ``year_out_of_range``: a year number outside 1900 to the run year.
* ``year_invalid``: a non-null year that is not a number.
* ``negative_removed``: a numeric value below zero after truncation.
* ``numeric_invalid``: a non-null numeric value that does not read as a number.

Nulls, null tokens and blank cleanup raise no event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.functions import dates, numbers
from cleanstar.operators import cleaning
from cleanstar.plans.profiles import BIRTH_COLUMN, FILE_PROFILE, YEAR_COLUMN, CleaningProfile

EVENTS_COLUMN = "_change_events"
CONTEXT_COLUMN = "_audit_context"
DEFAULT_CONTEXT = ("ID", "Date_start_contract")
AUDIT_FIELDS = ("column_name", "reason", "old_value", "new_value", "detail")


def _event(column: str, reason: str, old: Column, new: Column | None = None, detail: Column | None = None) -> Column:
    null_text = F.lit(None).cast("string")
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(reason).alias("reason"),
        old.cast("string").alias("old_value"),
        (new if new is not None else null_text).cast("string").alias("new_value"),
        (detail if detail is not None else null_text).cast("string").alias("detail"),
    )


def clean_with_audit(
    df: DataFrame,
    clock: RunClock,
    profile: CleaningProfile = FILE_PROFILE,
    context: Sequence[str] = DEFAULT_CONTEXT,
) -> DataFrame:
    """File-profile cleaning of every column, plus an array column of change events.

    Steps per row, as the file profile orders them: dates, year, birth-date age,
    numbers, then blank text to null. Returns the input columns (cleaned, in
    order) followed by :data:`EVENTS_COLUMN` and :data:`CONTEXT_COLUMN`, a struct
    of the raw ``context`` values that identify a row in the audit.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    date_columns = [c for c in profile.date_columns.select(df) if not dates.is_temporal(fields[c])]
    typed_dates = [c for c in profile.date_columns.select(df) if dates.is_temporal(fields[c])]
    rules = [r for r in profile.numeric_rules if r.column in fields]
    reader = cleaning.lenient_number if profile.lenient else cleaning.strict_number

    # First projection: every parse runs once per value, into its own column. The
    # second projection refers to these columns several times; Spark keeps the two
    # projections apart rather than repeat the parsing.
    parsed = {f"_iso_{c}": dates.parse_date(F.col(c).cast("string"), profile.layouts).cast("string")
              for c in date_columns}
    parsed.update({f"_num_{r.column}": reader(F.col(r.column).cast("string"), r) for r in rules})
    has_year = YEAR_COLUMN in fields
    if has_year:
        parsed["_year"] = cleaning.year_value(F.col(YEAR_COLUMN), profile.lenient)
    step = df.select("*", *[e.alias(n) for n, e in parsed.items()])
    if BIRTH_COLUMN in fields:
        birth_iso = F.col(f"_iso_{BIRTH_COLUMN}") if BIRTH_COLUMN in date_columns else F.col(BIRTH_COLUMN)
        step = step.withColumn("_age_days", cleaning.birth_age_days(birth_iso, clock))

    cleaned: dict[str, Column] = {}
    events: list[Column] = []
    for name in typed_dates:
        cleaned[name] = F.date_format(F.col(name), dates.ISO_DATE)
    for name in date_columns:
        text = F.col(name).cast("string")
        iso = F.col(f"_iso_{name}")
        cleaned[name] = iso
        unparsable = text.isNotNull() & ~dates.is_null_token(text) & iso.isNull()
        events.append(F.when(iso.isNotNull() & (iso != text), _event(name, "date_standardized", text, iso)))
        events.append(F.when(unparsable, _event(name, "date_unparsable", text)))
        if name == BIRTH_COLUMN:
            events.append(F.when(unparsable, _event(name, "birth_date_invalid", text)))

    if has_year:
        raw = F.col(YEAR_COLUMN)
        year = F.col("_year")
        in_range = year.between(cleaning.MIN_YEAR, clock.year)
        cleaned[YEAR_COLUMN] = F.when(in_range, year)
        # A number too large for an integer is out of range, not invalid.
        is_number = year.isNotNull() | numbers.is_number_text(raw)
        events.append(F.when(is_number & ~F.coalesce(in_range, F.lit(False)), _event(YEAR_COLUMN, "year_out_of_range", raw)))
        events.append(F.when(raw.isNotNull() & ~is_number, _event(YEAR_COLUMN, "year_invalid", raw)))

    if BIRTH_COLUMN in fields:
        days = F.col("_age_days")
        inside = days.between(cleaning.MIN_AGE_DAYS, cleaning.MAX_AGE_DAYS)
        age = F.format_string("%.1f", days / F.lit(365.25))
        events.append(
            F.when(days.isNotNull() & ~inside, _event(BIRTH_COLUMN, "age_unrealistic", F.col(BIRTH_COLUMN), None, age))
        )
        cleaned[BIRTH_COLUMN] = F.when(inside, cleaned.get(BIRTH_COLUMN, F.col(BIRTH_COLUMN)))

    for rule in rules:
        raw = F.col(rule.column)
        value = F.col(f"_num_{rule.column}")
        cleaned[rule.column] = cleaning.apply_sign_rule(value, rule, profile.lenient)
        too_large = value.isNull() & numbers.is_number_text(raw)
        below_zero = (value < 0) | (too_large & numbers.trim_white_space(raw.cast("string")).startswith("-"))
        events.append(F.when(below_zero, _event(rule.column, "negative_removed", raw)))
        events.append(F.when(raw.isNotNull() & value.isNull() & ~too_large, _event(rule.column, "numeric_invalid", raw)))

    projected = step.select(
        *[cleaned.get(name, F.col(name)).alias(name) for name in df.columns],
        F.filter(F.array(*events), lambda e: e.isNotNull()).alias(EVENTS_COLUMN),
        F.struct(*[F.col(c).cast("string").alias(c) for c in context if c in fields]).alias(CONTEXT_COLUMN),
    )
    return cleaning.null_blank_strings(projected, any_white_space=True)


def cleaned_rows(with_events: DataFrame) -> DataFrame:
    return with_events.drop(EVENTS_COLUMN, CONTEXT_COLUMN)


def audit_events(with_events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per change event: ``keys``, the raw context values, then the event fields.

    The outer generator keeps Spark from inferring a non-empty-array filter and
    pushing it below the generator, where it would evaluate every rule a second
    time; rows without events are dropped after the generator instead.
    """
    return with_events.select(
        *[F.col(k) for k in keys],
        F.col(f"{CONTEXT_COLUMN}.*"),
        F.inline_outer(F.col(EVENTS_COLUMN)),
    ).where(F.col("reason").isNotNull())
