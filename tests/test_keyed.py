"""The star schema with integer keys."""

import pytest
from pyspark.sql import functions as F
from run_date import AS_OF

from cleanstar.clock import RunClock
from cleanstar.operators import warehouse
from cleanstar.operators.checks import ConstraintViolation
from cleanstar.plans import keyed, runs
from cleanstar.sources.tables import TableStore


def _keys(store, dimension):
    return {r[dimension.digest]: r[dimension.key] for r in store.read_all_versions(dimension.key_map).collect()}


def test_keys_stay_and_fact_rows_keep_their_own_values(spark, small_tables, scratch):
    clock = RunClock.of(AS_OF)
    cleaned = runs.cleaned_policies(spark, small_tables, as_of=AS_OF).where("ID % 5 = 0 or ID = 900001").where("Date_start_contract > '2017-06'")
    store = TableStore(spark, scratch)
    keyed.load_keyed_star(store, cleaned.where("ID % 2 = 0"), clock)
    first = {d: _keys(store, d) for d in keyed.DIMENSIONS}
    for found in first.values():
        assert sorted(found.values()) == list(range(1, len(found) + 1))

    later = cleaned.withColumn("Data_Version", F.lit("another run"))
    keyed.load_keyed_star(store, later, clock)
    for dimension, old in first.items():
        new = _keys(store, dimension)
        assert new.items() >= old.items() and sorted(new.values()) == list(range(1, len(new) + 1)) and len(new) > len(old)
        rows = warehouse.build_table(later, dimension.spec, clock)
        stored = store.read(dimension.table)
        assert stored.select(dimension.key).distinct().count() == stored.count() == rows.count()
        assert stored.drop(dimension.key).exceptAll(rows).isEmpty()

    joined = keyed.joined_star(store)
    # The same rows without any key: each policy row with its own dimension values.
    columns = [c for spec in (warehouse.FACT_POLICY_ACTIVITY, warehouse.DIM_CUSTOMER, warehouse.DIM_VEHICLE) for c in spec.columns]
    own = warehouse.TableSpec("own", tuple({c.name: c for c in columns if c.name in joined.columns}.values()))
    expected = warehouse.build_table(later, own, clock).select(*joined.columns[2:])
    assert joined.count() == expected.count()
    assert joined.select(*expected.columns).exceptAll(expected).isEmpty()

    with pytest.raises(ConstraintViolation, match="Date_start_contract"):
        keyed.load_keyed_star(store, later.withColumn("Date_start_contract", F.lit(None).cast("string")), clock)
    assert keyed.joined_star(store).count() == expected.count()
