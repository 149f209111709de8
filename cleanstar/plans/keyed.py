"""The star schema with integer keys.

Every dimension row gets a key, and each fact row carries the keys of exactly the customer
row and the vehicle row that it came with, so joins don't multiply rows. A key belongs to
the cleaned values of a dimension row, whatever its stamps and version. The stored key maps
only grow: a later load finds the keys of rows seen before and numbers new ones onward.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.functions.hashing import row_digest
from cleanstar.operators import warehouse
from cleanstar.operators.checks import ConstraintViolation
from cleanstar.operators.numbering import number_rows
from cleanstar.operators.warehouse import TableSpec, WarehouseColumn
from cleanstar.sources.tables import TableStore

STAGED_TABLE = "keyed_policies_staged"
FACT = replace(warehouse.FACT_POLICY_ACTIVITY, name="fact_policy_activity_keyed")


@dataclass(frozen=True)
class KeyedDimension:
    """A dimension whose rows have an integer key; ``digest`` names the column that identifies a row."""

    spec: TableSpec
    key: str
    digest: str

    @property
    def table(self) -> str:
        return f"{self.spec.name}_keyed"

    @property
    def key_map(self) -> str:
        return f"{self.spec.name}_keys"

    @property
    def values(self) -> list[str]:
        return [c.source for c in self.spec.columns if c.source not in (warehouse.LOAD_TIME, "Data_Version")]


CUSTOMER = KeyedDimension(warehouse.DIM_CUSTOMER, "customer_key", "customer_row")
VEHICLE = KeyedDimension(warehouse.DIM_VEHICLE, "vehicle_key", "vehicle_row")
DIMENSIONS = (CUSTOMER, VEHICLE)


def _check(staged: DataFrame) -> None:
    """Refuse the load, before any table is replaced, if a value would not fit its column."""
    violations = warehouse.cast_violations(staged).limit(5).collect()
    needed = {c.source for spec in warehouse.WAREHOUSE_TABLES for c in spec.columns if c.not_null}
    nulls = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in sorted(needed)]).first().asDict()
    missing = {column: n for column, n in nulls.items() if n}
    if violations or missing:
        raise ConstraintViolation(f"nothing was loaded; nulls: {missing}; values that don't fit: {violations}")


def _with_column(spec: TableSpec, dimensions: tuple[KeyedDimension, ...]) -> TableSpec:
    return replace(spec, columns=(*spec.columns, *[WarehouseColumn(d.digest, "string", d.digest) for d in dimensions]))


def assign_keys(store: TableStore, rows: DataFrame, dimension: KeyedDimension) -> DataFrame:
    """The key map with a key for every dimension row in ``rows``; stored keys never change."""
    new, highest = rows.where(F.col(dimension.spec.key_filter).isNotNull()).select(dimension.digest).distinct(), 0
    known = store.read_all_versions(dimension.key_map)
    if known is not None:
        new = new.join(known, dimension.digest, "left_anti")
        highest = known.agg(F.max(dimension.key)).first()[0] or 0
    store.write(dimension.key_map, number_rows(new, dimension.key, start=highest + 1))
    return store.read_all_versions(dimension.key_map)


def load_keyed_star(store: TableStore, cleaned: DataFrame, clock: RunClock) -> None:
    """Write both dimensions with their keys and the fact that refers to them.

    ``cleaned`` is read once. Customers with very many policies meet their key in a shuffle
    join that Spark splits where it is skewed; small key maps are broadcast instead.
    """
    store.write(STAGED_TABLE, cleaned.withColumns({d.digest: row_digest(cleaned, d.values) for d in DIMENSIONS}))
    staged = store.read(STAGED_TABLE)
    _check(staged)
    fact = warehouse.build_table(staged, _with_column(FACT, DIMENSIONS), clock)
    for dimension in DIMENSIONS:
        keys = assign_keys(store, staged, dimension)
        rows = warehouse.build_table(staged, _with_column(dimension.spec, (dimension,)), clock)
        store.write(dimension.table, rows.join(keys, dimension.digest).select(dimension.key, *[c.name for c in dimension.spec.columns]))
        fact = fact.join(keys, dimension.digest).drop(dimension.digest)
    store.write(FACT.name, fact, partition_by=FACT.partition_by)


def joined_star(store: TableStore) -> DataFrame:
    """Each fact row with the values of its customer and its vehicle, joined by key alone."""
    fact = store.read(FACT.name).select(
        "customer_key", "vehicle_key", "customer_id", "vehicle_id", "Date_start_contract", "Date_last_renewal", "Premium", "Cost_claims_current_year"
    )
    customers = store.read(CUSTOMER.table).select("customer_key", "Date_birth", "Date_driving_licence", "Area")
    vehicles = store.read(VEHICLE.table).select(
        "vehicle_key", "Value_vehicle", "Type_fuel", "Year_matriculation", "Power", "Cylinder_capacity", "Weight", "Length", "N_doors"
    )
    joined = fact.join(customers, "customer_key").join(vehicles, "vehicle_key")
    return joined.select(*fact.columns, *customers.columns[1:], *vehicles.columns[1:])
