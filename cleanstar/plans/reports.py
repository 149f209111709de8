"""Data-quality and business reports over the policy data.

Each report is a DataFrame function. Aggregations use Spark's partial (map-side)
aggregation, so a hot key such as a fleet account collapses to one row per task
before any shuffle. Reports that relate two tables aggregate each side by key
first and join the aggregates, never the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cleanstar.clock import RunClock
from cleanstar.functions import dates
from cleanstar.operators import audit
from cleanstar.plans import profiles

RAW_COLUMN = "_raw_row"


def unpivot_counts(agg_row: DataFrame, columns: Sequence[str], value_names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<value_name>_<i>`` columns into one row per column."""
    pieces = []
    for i, c in enumerate(columns):
        values = ", ".join(f"{v}_{i}" for v in value_names)
        pieces.append(f"'{c}', {values}")
    names = ", ".join(value_names)
    return agg_row.selectExpr(f"stack({len(columns)}, {', '.join(pieces)}) as (column_name, {names})")


def cleaning_null_profile(raw: DataFrame, clean) -> DataFrame:
    """Per raw column: nulls before cleaning, after cleaning, and how many cleaning created.

    ``clean`` maps a DataFrame to its cleaned form. The raw values ride along in a
    struct column (which no cleaning rule touches), so one scan counts both.
    """
    columns = raw.columns
    carried = raw.withColumn(RAW_COLUMN, F.struct(*[F.col(c) for c in columns]))
    cleaned = clean(carried)
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(f"{RAW_COLUMN}.{c}").isNull()).alias(f"null_before_{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_after_{i}"))
    counts = unpivot_counts(cleaned.agg(*aggs), columns, ["null_before", "null_after"])
    return counts.select(
        "column_name",
        F.col("null_before").cast("bigint"),
        F.col("null_after").cast("bigint"),
        (F.col("null_after") - F.col("null_before")).cast("bigint").alias("nulled"),
    )


def _comparable(value: Column, data_type) -> Column:
    """A value in the form two profiles' outputs are compared in."""
    if dates.is_temporal(data_type):
        return F.date_format(value, dates.ISO_DATE)
    if isinstance(data_type, NumericType):
        return value.cast("double")
    return value.cast("string")


def profile_difference_report(enriched: DataFrame, clock: RunClock, columns: Sequence[str]) -> DataFrame:
    """Per column, rows whose table-profile and file-profile cleaned values differ.

    Both profiles clean the same row in one pass: the table-profile result is
    parked in a struct while the raw values are restored and cleaned again with
    the file profile. Numbers compare as numbers (NaN equals NaN), timestamps by
    their date, everything else as text; null versus a value differs.
    """
    table_struct, raw_struct = "_table_profile", RAW_COLUMN
    carried = enriched.withColumn(raw_struct, F.struct(*[F.col(c) for c in columns]))
    by_table = profiles.clean_table_profile(carried, clock)
    table_types = {f.name: f.dataType for f in by_table.schema.fields}
    restored = by_table.select(
        F.struct(*[F.col(c) for c in columns]).alias(table_struct),
        F.col(f"{raw_struct}.*"),
    )
    by_file = audit.cleaned_rows(audit.clean_with_audit(restored, clock))
    file_types = {f.name: f.dataType for f in by_file.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        left = _comparable(F.col(f"{table_struct}.{c}"), table_types[c])
        right = _comparable(F.col(c), file_types[c])
        aggs.append(F.count_if(~left.eqNullSafe(right)).alias(f"differing_rows_{i}"))
    counts = unpivot_counts(by_file.agg(*aggs), columns, ["differing_rows"])
    return counts.select("column_name", F.col("differing_rows").cast("bigint"))


def date_text_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, raw_value, occurrences)`` over the given text columns, nulls included."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")) for c in columns]
    )
    unpivoted = raw.select(F.inline(pairs))
    return unpivoted.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def date_value_catalog(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct non-null raw date text with its count, standardized value and reading layout.

    Texts are counted first and parsed afterwards, so each distinct text is
    parsed once however often it occurs.
    """
    counts = date_text_counts(raw, columns).where(F.col("raw_value").isNotNull())
    parsed = dates.parse_date_with_layout(F.col("raw_value"), profiles.TABLE_PROFILE.layouts)
    return counts.select(
        "column_name",
        "raw_value",
        F.col("occurrences").cast("bigint"),
        F.date_format(parsed["date"], dates.ISO_DATE).alias("iso_value"),
        parsed["layout"].cast("int").alias("layout"),
    )


def date_layout_usage(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (date column, outcome): ``layout_N``, ``null``, ``token`` or ``unreadable``."""
    counts = date_text_counts(raw, columns)
    text = F.col("raw_value")
    parsed = dates.parse_date_with_layout(text, profiles.TABLE_PROFILE.layouts)
    outcome = (
        F.when(text.isNull(), F.lit("null"))
        .when(dates.is_null_token(text), F.lit("token"))
        .when(parsed["layout"].isNotNull(), F.concat(F.lit("layout_"), parsed["layout"].cast("string")))
        .otherwise(F.lit("unreadable"))
    )
    return (
        counts.groupBy(F.col("column_name"), outcome.alias("outcome"))
        .agg(F.sum("occurrences").cast("bigint").alias("row_count"))
    )


_DAY_FIRST, _MONTH_FIRST = (
    tuple(layout for layout in dates.TABLE_LAYOUTS if layout.name in names) for names in (("%d/%m/%Y", "%d-%m-%Y"), ("%m/%d/%Y", "%m-%d-%Y"))
)


def dates_against_habit(raw: DataFrame, columns: Sequence[str], loader: str = "Updated_by") -> DataFrame:
    """Ambiguous dates, read day first, of loaders that otherwise write the month first.

    A date with a day above 12 tells the order its loader used. Only loaders whose telling
    dates mostly have the month first are listed, with their votes. Texts are counted by
    loader before they are parsed, so a loader with very many rows costs no more than others.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    texts = raw.where(F.col(loader).isNotNull()).select(loader, F.inline(pairs)).where("raw_value is not null")
    counted = texts.groupBy(loader, "column_name", "raw_value").agg(F.count("*").alias("occurrences"))
    day_first, month_first = (dates.parse_date(F.col("raw_value"), layouts) for layouts in (_DAY_FIRST, _MONTH_FIRST))
    read = counted.withColumns({"read_as": day_first, "habit_date": month_first})
    votes = read.groupBy(loader).agg(
        F.coalesce(F.sum(F.when(F.col("habit_date").isNull() & F.col("read_as").isNotNull(), F.col("occurrences"))), F.lit(0)).alias("day_first"),
        F.coalesce(F.sum(F.when(F.col("read_as").isNull() & F.col("habit_date").isNotNull(), F.col("occurrences"))), F.lit(0)).alias("month_first"),
    )
    # A null on either side, or equal dates, fails the comparison.
    return read.where("read_as <> habit_date").join(votes.where("month_first > day_first"), loader).select(
        loader, "column_name", "raw_value", "occurrences", "read_as", "habit_date", "day_first", "month_first"
    )


def loss_ratios(mart: DataFrame, by: Sequence[str] = ("Distribution_channel", "Type_risk", "Area")) -> DataFrame:
    """Claims cost against premium for every combination of the ``by`` columns, with all subtotals.

    ``grouped_by`` tells which columns a row is grouped by; the others are null in it.
    """
    amount = "decimal(20,2)"
    totals = mart.cube(*by).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]).alias("grouped_by"),
        F.count("*").alias("policies"),
        F.sum("Premium").cast(amount).alias("premium"),
        F.sum("Cost_claims_current_year").cast(amount).alias("claims_cost"),
        F.sum("N_claims_current_year").cast("bigint").alias("claims"),
    )
    ratio = F.when(F.col("premium") != 0, F.col("claims_cost").cast("double") / F.col("premium").cast("double"))
    return totals.select("grouped_by", *by, "policies", "premium", "claims_cost", "claims", ratio.alias("loss_ratio"))


def customers_with_conflicting_attributes(dim_customer: DataFrame) -> DataFrame:
    """Customer IDs with two or more dimension rows, and how many distinct attribute values they hold."""
    return (
        dim_customer.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("Area").alias("areas"),
            F.count_distinct("Date_birth").alias("birth_dates"),
            F.count_distinct("Date_driving_licence").alias("licence_dates"),
        )
        .where(F.col("variants") >= 2)
        .select(
            "customer_id",
            *[F.col(c).cast("bigint") for c in ("variants", "areas", "birth_dates", "licence_dates")],
        )
    )


def fanout(fact: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """How an inner equi-join of the fact to a non-unique dimension multiplies rows.

    Both sides are reduced to per-key counts before they meet, so the join costs
    one row per key on each side, and a hot key costs no more than any other.
    """
    fact_keys = fact.groupBy(key).agg(F.count(F.lit(1)).alias("f"))
    dim_keys = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("m"))
    joined = fact_keys.join(dim_keys, key, "left")
    return joined.agg(
        F.lit(name).alias("dimension"),
        F.sum("f").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.col("f") * F.col("m")), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("f"))), F.lit(0)).cast("bigint").alias("unmatched_fact_rows"),
        F.coalesce(F.sum(F.when(F.col("m") >= 2, F.col("f"))), F.lit(0)).cast("bigint").alias("multiplied_fact_rows"),
    )


def premium_by_renewal_year(cleaned: DataFrame) -> DataFrame:
    """Policies and premium by year of last renewal; premiums rounded half up to cents first."""
    year = F.year(dates.read_iso_date(F.col("Date_last_renewal"))).alias("renewal_year")
    premium = F.col("Premium")
    usable = premium.isNotNull() & ~F.isnan(premium)
    cents = F.when(usable, premium.cast("decimal(20,2)"))
    return cleaned.groupBy(year).agg(
        F.count(F.lit(1)).cast("bigint").alias("policies"),
        F.count_if(usable).cast("bigint").alias("premium_rows"),
        F.sum(cents).cast("decimal(20,2)").alias("premium_total"),
    )


def claims_by_contract_month(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(F.trunc("Date_start_contract", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("policies"),
            F.sum("Premium").cast("decimal(20,2)").alias("premium"),
            F.sum("Cost_claims_current_year").cast("decimal(20,2)").alias("claims_cost"),
            F.sum("N_claims_current_year").cast("bigint").alias("claims"),
            F.sum("Lapse").cast("bigint").alias("lapses"),
        )
    )


def lapse_rate_by_channel(fact: DataFrame) -> DataFrame:
    lapses = F.count_if(F.col("Lapse") == 1)
    known = F.count("Lapse")
    return fact.groupBy("Distribution_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("policies"),
        lapses.cast("bigint").alias("lapses"),
        F.when(known > 0, lapses / known).cast("double").alias("lapse_rate"),
    )


def claims_frequency_by_risk_type(fact: DataFrame) -> DataFrame:
    claims = F.sum("N_claims_current_year")
    claim_rows = F.count("N_claims_current_year")
    cost_rows = F.count("Cost_claims_current_year")
    return fact.groupBy("Type_risk").agg(
        F.count(F.lit(1)).cast("bigint").alias("policies"),
        claims.cast("bigint").alias("claims"),
        F.when(claim_rows > 0, claims / claim_rows).cast("double").alias("claims_per_policy"),
        F.when(cost_rows > 0, F.sum("Cost_claims_current_year").cast("double") / cost_rows)
        .cast("double")
        .alias("cost_per_policy"),
    )


def premium_quantiles_by_risk_type(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per risk type in one pass.

    Each group keeps a bounded quantile summary (relative rank error 1/accuracy),
    merged across tasks, so memory does not grow with the group.
    """
    with_premium = fact.where(F.col("Premium").isNotNull())
    quantiles = F.percentile_approx("Premium", [0.5, 0.9, 0.99], accuracy)
    return with_premium.groupBy("Type_risk").agg(
        F.count(F.lit(1)).cast("bigint").alias("premium_rows"), quantiles.alias("q")
    ).select(
        "Type_risk",
        "premium_rows",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )


def rows_per_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def plate_collisions(identity_map: DataFrame) -> DataFrame:
    """Plates held by two or more distinct IDs."""
    return (
        identity_map.where(F.col("LicensePlateNumber").isNotNull())
        .groupBy("LicensePlateNumber")
        .agg(F.count_distinct("ID").cast("bigint").alias("ids"))
        .where(F.col("ids") >= 2)
    )


def late_rows(raw: DataFrame, min_days: int) -> DataFrame:
    """Policy rows that landed ``min_days`` or more after their last renewal, with the delay.

    Rows whose renewal date is missing or unreadable have no known delay and are left out.
    """
    start, renewal = (dates.parse_date(F.col(c), dates.TABLE_LAYOUTS) for c in ("Date_start_contract", "Date_last_renewal"))
    read = raw.select("ID", start.alias("Date_start_contract"), renewal.alias("Date_last_renewal"), "Ingest_ts", "Updated_by")
    delay = F.datediff(F.col("Ingest_ts").cast("date"), F.col("Date_last_renewal"))
    return read.withColumn("delay_days", delay).where(F.col("delay_days") >= min_days).select(
        "ID", "Date_start_contract", "Date_last_renewal", "Ingest_ts", "delay_days", "Updated_by"
    )


def audit_reason_summary(audit_rows: DataFrame) -> DataFrame:
    """Events and lines by column and reason; a line has one event of a kind at most."""
    events = audit_rows.groupBy("column_name", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    return events.withColumn("lines", F.col("events"))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def latest_versions(rows: DataFrame, version_columns: Sequence[str] = ("Ingest_ts", "Premium")) -> DataFrame:
    """One row per record, keeping its latest landed version.

    A record is identified by every column except ``version_columns``; among rows
    of one record the greatest ``version_columns`` tuple wins (latest landing
    time first, then the larger value, nulls lowest), so exact repeats collapse
    and a later correction replaces the row it corrects. This is a hash
    aggregate with partial aggregation, so a record with many copies is reduced
    on each task before the shuffle.
    """
    key = [c for c in rows.columns if c not in version_columns]
    latest = F.max(F.struct(*[F.col(c) for c in version_columns])).alias("_latest")
    grouped = rows.groupBy(*key).agg(latest)
    return grouped.select(
        *[F.col(f"_latest.{c}").alias(c) if c in version_columns else F.col(c) for c in rows.columns]
    )
