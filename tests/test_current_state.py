"""Late rows, the current vehicle of each plate, and drifted identities."""

import datetime as dt

from pyspark.sql import functions as F
from run_date import AS_OF

from cleanstar.functions.identity import IdentityKeying
from cleanstar.plans import identity_store, reports, runs


def test_late_rows(spark):
    rows = [(1, "01/02/2020", "2020-01-01", "2020-03-31 23:00:00"), (2, "x", "2020-01-01", "2020-03-30 23:00:00"), (3, "x", "NaT", "2024-01-01 00:00:00"), (4, "x", "01/01/2020", "2021-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "ID long, Date_start_contract string, Date_last_renewal string, t string")
    df = df.select("*", F.col("t").cast("timestamp_ntz").alias("Ingest_ts"), F.lit(" a ").alias("Updated_by"))
    late = {r.ID: r for r in reports.late_rows(df, 90).collect()}
    assert {i: r.delay_days for i, r in late.items()} == {1: 90, 4: 366}
    assert late[1].Date_start_contract == dt.date(2020, 2, 1) and late[1].Updated_by == " a "


def test_current_vehicle_has_the_latest_row_of_each_plate(spark, small_tables):
    current = runs.vehicle_dimension_current(spark, small_tables, as_of=AS_OF).collect()
    raw = runs.raw_policies(spark, small_tables)
    assert sorted(r.customer_id for r in current) == sorted(r.ID for r in raw.select("ID").distinct().collect())
    assert len({r.vehicle_id for r in current}) == len(current)
    latest = {}
    for r in raw.collect():
        latest.setdefault(r.ID, {}).setdefault(r.Ingest_ts, set()).add(r.N_doors)
    assert all(r.N_doors in latest[r.customer_id][max(latest[r.customer_id])] for r in current)


def test_drifted_identities_are_those_of_the_old_seed(spark, small_tables):
    pool = runs._name_pool(spark, small_tables)
    old = runs.synthetic_identity_map(spark, small_tables, seed=41)
    assert identity_store.identity_drift(old, pool, IdentityKeying(seed=41)).count() == 0
    assert identity_store.identity_drift(old, pool, IdentityKeying(seed=42)).count() == old.where("ID is not null").count()
