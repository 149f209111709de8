"""Customer history and the flat reporting table (mart) of the policy warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.operators import warehouse
from cleanstar.operators.asof import on_record
from cleanstar.operators.warehouse import TableSpec, WarehouseColumn
from cleanstar.sources.named_tables import NamedTables

TRACKED = ("Date_birth", "Date_driving_licence", "Area")
IDENTITY = ("First_Name", "Last_Name", "ZipCode", "SSN")

CUSTOMER_ON_RECORD = TableSpec(
    name="customer_on_record",
    columns=(
        *[c for c in warehouse.DIM_CUSTOMER.columns if c.name in ("customer_id", *IDENTITY, *TRACKED)],
        WarehouseColumn("landed", "timestamp_ntz", "landed"),
    ),
    key_filter="ID",
)

FACT_COLUMNS = (
    "customer_id", "vehicle_id", "Date_start_contract", "Date_last_renewal", "Distribution_channel", "Lapse",
    "Type_risk", "Premium", "Cost_claims_current_year", "N_claims_current_year",
)
VEHICLE_COLUMNS = ("Value_vehicle", "Type_fuel", "Year_matriculation", "Power")


def customer_history(cleaned: DataFrame, clock: RunClock) -> DataFrame:
    """What each customer had on record, and from when to when.

    ``cleaned`` has the cleaned policy columns and ``landed``. Of rows that landed
    together the greatest combination counts, null lowest. Unchanged rows are dropped
    within each month first, so a customer with very many rows reaches the last step
    with its changes and one row a month.
    """
    rows = warehouse.build_table(cleaned, CUSTOMER_ON_RECORD, clock)
    # An ID has one identity, so the greatest value is the only one.
    identity = [F.max(c).alias(c) for c in IDENTITY]
    states = rows.groupBy("customer_id", "landed").agg(*identity, F.max(F.struct(*TRACKED)).alias("state"))
    month = F.date_trunc("month", F.col("landed").cast("timestamp"))
    changes = _changes(_changes(states.withColumn("month", month), "customer_id", "month"), "customer_id")
    later = F.lead("landed").over(Window.partitionBy("customer_id").orderBy("landed"))
    return changes.withColumn("valid_to", later).select(
        "customer_id", *IDENTITY, "state.*", F.col("landed").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def _changes(states: DataFrame, *keys: str) -> DataFrame:
    """The rows whose state differs from the one before it under the same keys."""
    previous = F.lag("state").over(Window.partitionBy(*keys).orderBy("landed"))
    return states.withColumn("_previous", previous).where(~F.col("state").eqNullSafe(F.col("_previous"))).drop("_previous")


def policies_at_start(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with what its customer had on record at the start of the contract.

    If the customer's first data landed later, they are taken and ``known_at_start`` is false.
    """
    keys = ["customer_id", "Date_start_contract"]
    values = on_record(fact, history, *keys, "valid_from", TRACKED).withColumnRenamed("known", "known_at_start")
    policies = fact.select("customer_id", "vehicle_id", "Date_start_contract", "Date_last_renewal", "Type_risk", "Premium")
    return policies.join(values, keys).select(*policies.columns, *TRACKED, "valid_from", "known_at_start")


def flat_policies(fact: DataFrame, customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each fact row with the current attributes of its customer and its vehicle.

    ``customers`` has one row per ``customer_id`` and ``vehicles`` one per ``vehicle_id``,
    so no fact row is multiplied.
    """
    return (
        fact.select(*FACT_COLUMNS)
        .join(customers.select("customer_id", *TRACKED), "customer_id", "left")
        .join(vehicles.select("vehicle_id", *VEHICLE_COLUMNS), "vehicle_id", "left")
        .select(*FACT_COLUMNS, *TRACKED, *VEHICLE_COLUMNS)
    )


def publish(tables: NamedTables, fact: DataFrame, history: DataFrame, vehicles: DataFrame, new_schema: bool = False) -> DataFrame:
    """Save the fact, both dimensions and the mart by name; return the mart."""
    inputs = {"fact_policy_activity": fact, "customer_dimension_history": history, "vehicle_dimension_current": vehicles}
    for name, rows in inputs.items():
        tables.replace(name, rows, new_schema)
    current = tables.read("customer_dimension_history").where("is_current")
    mart = flat_policies(tables.read("fact_policy_activity"), current, tables.read("vehicle_dimension_current"))
    tables.replace("policy_mart", mart, new_schema)
    return tables.read("policy_mart")
