"""The two cleaning profiles of the motor-policy data, as presets over generic operators.

* The **table profile** cleans the catalog table: fourteen date layouts found by
  name (any case of "date") or type, strict casts, money sign errors repaired,
  zero placeholders and space-only text nulled, lineage stamps added.
* The **file profile** cleans delivered CSV files: six date layouts on columns
  named with "Date", lenient casts with truncation, every negative nulled,
  white-space-only text nulled, and a per-cell change audit.

Insurance column names appear only here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cleanstar.clock import RunClock
from cleanstar.functions.dates import FILE_LAYOUTS, TABLE_LAYOUTS, DateLayout
from cleanstar.operators import cleaning, lineage, privacy
from cleanstar.operators.cleaning import DateColumnSelector, NumericRule

KEY_COLUMN = "ID"
YEAR_COLUMN = "Year_matriculation"
BIRTH_COLUMN = "Date_birth"
ZERO_PLACEHOLDER_COLUMNS = ("Weight", "Length", "Seniority")

# Numeric columns of the table profile: target type and meaning of a negative.
TABLE_NUMERIC_RULES: tuple[NumericRule, ...] = (
    NumericRule("Premium", "double", "abs"),
    NumericRule("Cost_claims_year", "double", "abs"),
    NumericRule("Value_vehicle", "double", "abs"),
    NumericRule("Power", "double"),
    NumericRule("Cylinder_capacity", "int"),
    NumericRule("Weight", "double"),
    NumericRule("Length", "double"),
    NumericRule("Seniority", "int"),
    NumericRule("Policies_in_force", "bigint"),
    NumericRule("Max_policies", "bigint"),
    NumericRule("Max_products", "bigint"),
    NumericRule("N_claims_year", "bigint"),
    NumericRule("N_claims_history", "bigint"),
)

# Numeric columns of the file profile: every negative is null, integers are bigint.
FILE_NUMERIC_RULES: tuple[NumericRule, ...] = (
    NumericRule("Premium", "double"),
    NumericRule("Cost_claims_year", "double"),
    NumericRule("Value_vehicle", "double"),
    NumericRule("Power", "double"),
    NumericRule("Cylinder_capacity", "bigint"),
    NumericRule("Weight", "double"),
    NumericRule("Length", "double"),
    NumericRule("Seniority", "bigint"),
    NumericRule("Policies_in_force", "bigint"),
    NumericRule("Max_policies", "bigint"),
    NumericRule("Max_products", "bigint"),
    NumericRule("N_claims_year", "bigint"),
    NumericRule("N_claims_history", "bigint"),
)


@dataclass(frozen=True)
class CleaningProfile:
    name: str
    date_columns: DateColumnSelector
    layouts: tuple[DateLayout, ...]
    numeric_rules: tuple[NumericRule, ...]
    lenient: bool


TABLE_PROFILE = CleaningProfile(
    name="table",
    date_columns=DateColumnSelector(("Date", "DATE", "date"), temporal_types=True),
    layouts=TABLE_LAYOUTS,
    numeric_rules=TABLE_NUMERIC_RULES,
    lenient=False,
)

FILE_PROFILE = CleaningProfile(
    name="file",
    date_columns=DateColumnSelector(("Date",), temporal_types=False),
    layouts=FILE_LAYOUTS,
    numeric_rules=FILE_NUMERIC_RULES,
    lenient=True,
)


def standardize_dates(df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Rewrite the profile's date columns as ``yyyy-MM-dd`` text."""
    return cleaning.standardize_dates(df, profile.layouts, profile.date_columns.select(df))


def clean_numbers(df: DataFrame, profile: CleaningProfile) -> DataFrame:
    return cleaning.clean_numbers(df, profile.numeric_rules, lenient=profile.lenient)


def check_year(df: DataFrame, profile: CleaningProfile, clock: RunClock) -> DataFrame:
    return cleaning.check_year_range(df, YEAR_COLUMN, clock, lenient=profile.lenient)


def check_birth_age(df: DataFrame, clock: RunClock) -> DataFrame:
    return cleaning.check_birth_age(df, BIRTH_COLUMN, clock)


def null_placeholders(df: DataFrame) -> DataFrame:
    """Table profile: zero Weight, Length, Seniority and space-only text mean missing."""
    df = cleaning.null_zero_placeholders(df, ZERO_PLACEHOLDER_COLUMNS)
    return cleaning.null_blank_strings(df, any_white_space=False)


def clean_table_profile(
    df: DataFrame,
    clock: RunClock,
    version_suffix: str = lineage.DEFAULT_VERSION_SUFFIX,
    salt: str | None = None,
    hash_columns: tuple[str, ...] = (),
    drop_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Dates, numbers, year, age, placeholders, stamps and the privacy stage, in that order.

    The privacy stage passes rows unchanged unless columns to hash or drop are named.
    """
    profile = TABLE_PROFILE
    df = standardize_dates(df, profile)
    df = clean_numbers(df, profile)
    df = check_year(df, profile, clock)
    df = check_birth_age(df, clock)
    df = null_placeholders(df)
    df = lineage.stamp_run(df, clock, version_suffix)
    return privacy.mask_columns(df, salt, hash_columns, drop_columns)
