"""Star-schema builders: typed dimensions and a date-partitioned fact.

A table is declared as a list of :class:`WarehouseColumn` specs. Building it is one
projection from the cleaned table: every conversion is an explicit, checked cast,
so the result never depends on the session's ANSI setting. NOT NULL columns and
overflowing values fail the writing job through ``raise_error`` inside the same
projection; because a table version commits only when its job succeeds, a failed
check leaves the previous table in place without a separate validation scan.

Dimensions keep each distinct combination of their cleaned source values (nulls
equal) and convert afterwards, so their keys are not unique: a customer with two
``Area`` values has two rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from cleanstar.clock import RunClock, utc_text_to_timestamp
from cleanstar.functions.dates import read_iso_date
from cleanstar.operators.checks import not_null_guard

_INTEGER_BOUNDS = {"smallint": (-32768, 32767), "int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


@dataclass(frozen=True)
class WarehouseColumn:
    """A target column: name, SQL type, and the cleaned column it comes from.

    ``source`` may be one of the run stamps ``"@load_time"``; ``not_null`` marks a
    NOT NULL column.
    """

    name: str
    sql_type: str
    source: str
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[WarehouseColumn, ...]
    key_filter: str | None = None
    distinct: bool = False
    partition_by: tuple[str, ...] = ()

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.sql_type}" for c in self.columns)


LOAD_TIME = "@load_time"

DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    columns=(
        WarehouseColumn("customer_id", "int", "ID", not_null=True),
        WarehouseColumn("First_Name", "string", "First_Name"),
        WarehouseColumn("Last_Name", "string", "Last_Name"),
        WarehouseColumn("Date_birth", "date", "Date_birth"),
        WarehouseColumn("Date_driving_licence", "date", "Date_driving_licence"),
        WarehouseColumn("ZipCode", "string", "ZipCode"),
        WarehouseColumn("Area", "string", "Area"),
        WarehouseColumn("SSN", "string", "SSN"),
        WarehouseColumn("dw_created_timestamp", "timestamp", LOAD_TIME),
        WarehouseColumn("dw_updated_timestamp", "timestamp", LOAD_TIME),
        WarehouseColumn("dw_data_version", "string", "Data_Version"),
    ),
    key_filter="ID",
    distinct=True,
)

DIM_VEHICLE = TableSpec(
    name="dim_vehicle",
    columns=(
        WarehouseColumn("vehicle_id", "string", "LicensePlateNumber", not_null=True),
        WarehouseColumn("Value_vehicle", "decimal(10,2)", "Value_vehicle"),
        WarehouseColumn("Type_fuel", "string", "Type_fuel"),
        WarehouseColumn("Year_matriculation", "int", "Year_matriculation"),
        WarehouseColumn("Power", "smallint", "Power"),
        WarehouseColumn("Cylinder_capacity", "int", "Cylinder_capacity"),
        WarehouseColumn("Weight", "int", "Weight"),
        WarehouseColumn("Length", "decimal(4,2)", "Length"),
        WarehouseColumn("N_doors", "smallint", "N_doors"),
        WarehouseColumn("dw_created_timestamp", "timestamp", LOAD_TIME),
        WarehouseColumn("dw_updated_timestamp", "timestamp", LOAD_TIME),
        WarehouseColumn("dw_data_version", "string", "Data_Version"),
    ),
    key_filter="LicensePlateNumber",
    distinct=True,
)

FACT_POLICY_ACTIVITY = TableSpec(
    name="fact_policy_activity",
    columns=(
        WarehouseColumn("customer_id", "int", "ID", not_null=True),
        WarehouseColumn("vehicle_id", "string", "LicensePlateNumber", not_null=True),
        WarehouseColumn("Date_start_contract", "date", "Date_start_contract", not_null=True),
        WarehouseColumn("Date_last_renewal", "date", "Date_last_renewal"),
        WarehouseColumn("Date_next_renewal", "date", "Date_next_renewal"),
        WarehouseColumn("Distribution_channel", "smallint", "Distribution_channel"),
        WarehouseColumn("Seniority", "smallint", "Seniority"),
        WarehouseColumn("Policies_in_force", "smallint", "Policies_in_force"),
        WarehouseColumn("Max_policies", "smallint", "Max_policies"),
        WarehouseColumn("Max_products", "smallint", "Max_products"),
        WarehouseColumn("Lapse", "smallint", "Lapse"),
        WarehouseColumn("Date_lapse", "date", "Date_lapse"),
        WarehouseColumn("Payment", "smallint", "Payment"),
        WarehouseColumn("Type_risk", "smallint", "Type_risk"),
        WarehouseColumn("Second_driver", "smallint", "Second_driver"),
        WarehouseColumn("Premium", "decimal(10,2)", "Premium"),
        WarehouseColumn("Cost_claims_current_year", "decimal(10,2)", "Cost_claims_year"),
        WarehouseColumn("N_claims_current_year", "smallint", "N_claims_year"),
        WarehouseColumn("N_claims_total_history", "smallint", "N_claims_history"),
        WarehouseColumn("R_Claims_total_history", "decimal(10,2)", "R_Claims_history"),
        WarehouseColumn("source_data_version", "string", "Data_Version"),
        WarehouseColumn("source_processing_timestamp", "timestamp", "Processing_Timestamp"),
        WarehouseColumn("source_last_modified", "date", "Last_Modified"),
        WarehouseColumn("dw_fact_load_timestamp", "timestamp", LOAD_TIME),
    ),
    partition_by=("Date_start_contract",),
)

# One row for each licence plate, with the customer who holds it.
VEHICLE_CURRENT = replace(
    DIM_VEHICLE,
    name="vehicle_dimension_current",
    columns=(DIM_VEHICLE.columns[0], WarehouseColumn("customer_id", "int", "ID"), *DIM_VEHICLE.columns[1:]),
)

WAREHOUSE_TABLES = (DIM_CUSTOMER, DIM_VEHICLE, FACT_POLICY_ACTIVITY)


def _overflow(table: str, column: str) -> Column:
    return F.raise_error(F.lit(f"{table}.{column}: value does not fit its column type"))


def _is_fractional(source_type) -> bool:
    return isinstance(source_type, (DoubleType, FloatType, DecimalType))


def integer_violation(value: Column, sql_type: str, fractional: bool) -> Column:
    """True when the value cannot become ``sql_type``: NaN, infinity, or out of range after truncation."""
    low, high = _INTEGER_BOUNDS[sql_type]
    if fractional:
        truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
        return F.isnan(value) | (value == float("inf")) | (value == float("-inf")) | ~truncated.between(low, high)
    return ~value.between(low, high)


def decimal_violation(value: Column, precision: int, scale: int, fractional: bool) -> Column:
    """True when the value, rounded half up to ``scale`` digits, needs more than ``precision`` digits.

    NaN is no violation (it becomes null); infinity is.
    """
    limit = 10 ** (precision - scale)
    if fractional:
        infinite = (value == float("inf")) | (value == float("-inf"))
        return ~F.isnan(value) & (infinite | (F.abs(F.round(value, scale)) >= limit))
    return F.abs(value) >= limit


def _decimal_parts(sql_type: str) -> tuple[int, int]:
    precision, scale = sql_type[len("decimal(") : -1].split(",")
    return int(precision), int(scale)


def conform(value: Column, source_type, column: WarehouseColumn, table: str) -> Column:
    """Checked conversion of one cleaned value to its warehouse type."""
    t = column.sql_type
    fractional = _is_fractional(source_type)
    if t in _INTEGER_BOUNDS:
        return F.when(value.isNull(), F.lit(None).cast(t)).when(
            integer_violation(value, t, fractional), _overflow(table, column.name)
        ).otherwise(value.cast(t))
    if t.startswith("decimal("):
        precision, scale = _decimal_parts(t)
        nan_to_null = F.when(~F.isnan(value), value) if fractional else value
        return F.when(decimal_violation(value, precision, scale, fractional), _overflow(table, column.name)).otherwise(
            nan_to_null.cast(t)
        )
    if t == "date":
        return read_iso_date(F.substring(value.cast("string"), 1, 10))
    if t == "timestamp":
        return utc_text_to_timestamp(value.cast("string"))
    return value.cast(t)


def build_table(cleaned: DataFrame, spec: TableSpec, clock: RunClock, guard: bool = True) -> DataFrame:
    """Project the cleaned rows into ``spec``'s typed columns, in spec order.

    A number that overflows its column raises while the rows are computed (so inside
    the writing job). With ``guard`` set, a null in a NOT NULL column does so too;
    :func:`cast_violations` reports bad casts without raising.
    """
    types = {f.name: f.dataType for f in cleaned.schema.fields}
    rows = cleaned
    if spec.key_filter:
        rows = rows.where(F.col(spec.key_filter).isNotNull())
    sources = [c.source for c in spec.columns if c.source != LOAD_TIME]
    unique_sources = list(dict.fromkeys(sources))
    rows = rows.select(*unique_sources)
    if spec.distinct:
        rows = rows.distinct()
    out = []
    load_time = clock.timestamp_column()
    for column in spec.columns:
        if column.source == LOAD_TIME:
            value = load_time
        else:
            value = conform(F.col(column.source), types[column.source], column, spec.name)
        if guard and column.not_null:
            value = not_null_guard(value, f"{spec.name}.{column.name}")
        out.append(value.cast(column.sql_type).alias(column.name))
    return rows.select(*out)


def cast_violations(cleaned: DataFrame, specs: tuple[TableSpec, ...] = WAREHOUSE_TABLES) -> DataFrame:
    """Cleaned values that would not fit their warehouse column, with row counts.

    One row per (target_table, column_name, bad_value); all tables and columns are
    checked in a single scan: each row emits its violations through an array
    generator, then one aggregate counts them.
    """
    types = {f.name: f.dataType for f in cleaned.schema.fields}
    events = []
    for spec in specs:
        key_ok = F.col(spec.key_filter).isNotNull() if spec.key_filter else F.lit(True)
        for column in spec.columns:
            t = column.sql_type
            if column.source == LOAD_TIME or column.source not in types:
                continue
            value = F.col(column.source)
            fractional = _is_fractional(types[column.source])
            if t in _INTEGER_BOUNDS:
                bad = integer_violation(value, t, fractional)
            elif t.startswith("decimal("):
                precision, scale = _decimal_parts(t)
                bad = decimal_violation(value, precision, scale, fractional)
            else:
                continue
            if not fractional and not _numeric(types[column.source]):
                continue
            events.append(
                F.when(
                    key_ok & value.isNotNull() & bad,
                    F.struct(
                        F.lit(spec.name).alias("target_table"),
                        F.lit(column.name).alias("column_name"),
                        value.cast("double").alias("bad_value"),
                    ),
                )
            )
    # An outer generator, filtered above it, keeps Spark from pushing a
    # non-empty-array filter (and every check with it) below the generator.
    flagged = cleaned.select(F.explode_outer(F.filter(F.array(*events), lambda e: e.isNotNull())).alias("e")).where(
        F.col("e").isNotNull()
    )
    return (
        flagged.groupBy("e.target_table", "e.column_name", "e.bad_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("target_table", "column_name", "bad_value", "row_count")
    )


def _numeric(data_type) -> bool:
    from pyspark.sql.types import NumericType

    return isinstance(data_type, NumericType)
