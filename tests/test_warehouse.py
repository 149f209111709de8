import datetime as dt

import pytest
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.operators import warehouse
from cleanstar.plans import runs
from cleanstar.sources.tables import TableStore
from run_date import AS_OF

CLOCK = RunClock.of(AS_OF)


@pytest.fixture(scope="module")
def cleaned(spark, small_tables):
    return runs.cleaned_policies(spark, small_tables, as_of=AS_OF).cache()


@pytest.mark.parametrize("spec", warehouse.WAREHOUSE_TABLES, ids=lambda s: s.name)
def test_schemas_follow_specs(cleaned, spec):
    built = warehouse.build_table(cleaned, spec, CLOCK)
    assert [(f.name, f.dataType.simpleString()) for f in built.schema.fields] == [
        (c.name, c.sql_type) for c in spec.columns
    ]


def test_fact_keeps_every_row_and_dims_keep_variants(cleaned):
    fact = warehouse.build_table(cleaned, warehouse.FACT_POLICY_ACTIVITY, CLOCK)
    assert fact.count() == cleaned.count()
    customers = warehouse.build_table(cleaned, warehouse.DIM_CUSTOMER, CLOCK)
    expected = cleaned.select(
        "ID", "First_Name", "Last_Name", "Date_birth", "Date_driving_licence", "ZipCode", "Area", "SSN", "Data_Version"
    ).distinct().count()
    assert customers.count() == expected
    assert customers.groupBy("customer_id").count().where("count > 1").count() > 0
    row = customers.first()
    assert row["dw_created_timestamp"] == dt.datetime(2025, 6, 1, 12, 0, 0)


def test_failed_checks_keep_previous_table(spark, cleaned, scratch):
    store = TableStore(spark, scratch)
    good = warehouse.build_table(cleaned, warehouse.FACT_POLICY_ACTIVITY, CLOCK)
    store.write("fact_policy_activity", good, partition_by=("Date_start_contract",))
    before = store.current_path("fact_policy_activity")
    with_null = cleaned.withColumn("ID", F.when(F.col("Premium") > 500, F.lit(None).cast("bigint")).otherwise(F.col("ID")))
    with pytest.raises(Exception):
        store.write("fact_policy_activity", warehouse.build_table(with_null, warehouse.FACT_POLICY_ACTIVITY, CLOCK))
    assert store.current_path("fact_policy_activity") == before
    too_long = cleaned.withColumn("Length", F.lit(100.0))
    with pytest.raises(Exception):
        store.write("dim_vehicle", warehouse.build_table(too_long, warehouse.DIM_VEHICLE, CLOCK))
    assert not store.exists("dim_vehicle")


def test_cast_violations(spark, cleaned):
    bad = cleaned.withColumn("Power", F.when(F.col("ID") == F.lit(900001), F.lit(40000.0)).otherwise(F.col("Power")))
    bad = bad.withColumn("Length", F.lit(99.996))
    rows = {(r["target_table"], r["column_name"], r["bad_value"]): r["row_count"] for r in warehouse.cast_violations(bad).collect()}
    fleet_rows = cleaned.where("ID = 900001").count()
    assert rows[("dim_vehicle", "Power", 40000.0)] == fleet_rows
    assert rows[("dim_vehicle", "Length", 99.996)] == cleaned.count()
    assert warehouse.cast_violations(cleaned).count() == 0
    nan_value = cleaned.withColumn("Premium", F.lit(float("nan")))
    assert warehouse.cast_violations(nan_value).where("column_name = 'Premium'").count() == 0


def test_date_range_read_prunes_partitions(spark, small_tables, scratch):
    fact = runs.fact_rows_for_start_range(spark, small_tables, as_of=AS_OF, root=scratch)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Date_start_contract" in plan
    lows = fact.agg(F.min("Date_start_contract"), F.max("Date_start_contract")).first()
    assert lows[0] >= dt.date(2015, 1, 1) and lows[1] <= dt.date(2015, 3, 31)
    expected = runs.fact_rows(spark, small_tables, as_of=AS_OF).where(
        F.col("Date_start_contract").between(dt.date(2015, 1, 1), dt.date(2015, 3, 31))
    )
    assert fact.exceptAll(expected).count() == 0 and expected.exceptAll(fact).count() == 0
