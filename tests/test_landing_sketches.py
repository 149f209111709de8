"""Distinct customers of landing periods."""

import datetime as dt

from pyspark.sql import functions as F

from cleanstar.plans import landing_sketches, runs
from cleanstar.sources.tables import TableStore


def _near(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_every_period_is_near_the_exact_count(spark, medium_tables):
    landed = runs.raw_policies(spark, medium_tables).select("ID", F.to_date(F.date_trunc("month", "Ingest_ts")).alias("month")).distinct().collect()
    months = {}
    for r in landed:
        months.setdefault(r.month, set()).add(r.ID)
    number = {m: m.year * 12 + m.month for m in months}
    rows = runs.customers_by_landing_period(spark, medium_tables).collect()
    assert {r.month_start for r in rows} == months.keys()
    for r in rows:
        now = number[r.month_start]
        assert _near(r.customers_month, len(months[r.month_start]))
        assert _near(r.customers_12_months, len(set().union(*[ids for m, ids in months.items() if now - 11 <= number[m] <= now])))
        assert _near(r.customers_to_date, len(set().union(*[ids for m, ids in months.items() if number[m] <= now])))


def test_days_may_be_added_in_parts_and_again(spark, scratch):
    # Made up for the test: 20,000 customers, of whom half land again on the next day.
    first = spark.range(20_000).select(F.col("id").alias("ID"), F.lit(dt.datetime(2024, 1, 1, 8)).cast("timestamp_ntz").alias("Ingest_ts"))
    second = first.where("ID % 2 = 0").withColumn("Ingest_ts", F.expr("Ingest_ts + interval 1 day"))
    store = TableStore(spark, scratch)
    for part in (first.where("ID < 5000"), first.where("ID >= 4000"), second, second):
        landing_sketches.add_landed_rows(store, part)
    day = dt.date(2024, 1, 1)
    assert _near(landing_sketches.customers_between(store, day, day), 20_000)
    assert _near(landing_sketches.customers_between(store, day, day + dt.timedelta(1)), 20_000)
    assert _near(landing_sketches.customers_between(store, day + dt.timedelta(1), day + dt.timedelta(9)), 10_000)
    assert landing_sketches.customers_between(store, dt.date(2023, 1, 1), dt.date(2023, 2, 1)) == 0
