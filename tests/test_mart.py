"""Customer history, the flat mart and its named tables."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F
from run_date import AS_OF

from cleanstar.clock import RunClock
from cleanstar.plans import mart, runs
from cleanstar.sources.named_tables import NamedTables, SchemaChanged


def _expected_history(rows):
    """Periods of equal states per customer, found row by row."""
    states = {}
    for customer, landed, birth, area in rows:
        state = (birth or "", area or "")
        at = states.setdefault(customer, {})
        at[landed] = max(at.get(landed, state), state)
    found = set()
    for customer, at in states.items():
        times = sorted(at)
        starts = [t for i, t in enumerate(times) if i == 0 or at[t] != at[times[i - 1]]]
        found |= {(customer, a, b, at[a][0] or None) for a, b in zip(starts, [*starts[1:], None], strict=True)}
    return found


def test_history_equals_a_row_by_row_search(spark):
    draw = random.Random(5)
    first = dt.datetime(2020, 1, 28)
    rows = [
        (draw.choice([1, 1, 1, 2, 3]), first + dt.timedelta(days=draw.randrange(90)), draw.choice([None, "1980-01-01", "1980-01-02"]), draw.choice([None, "0", "1"]))
        for _ in range(300)
    ]
    df = spark.createDataFrame([*rows, *rows[:50], (None, first, None, None)], "ID long, landed timestamp_ntz, Date_birth string, Area string")
    named = {c: F.lit("x") for c in mart.IDENTITY}
    cleaned = df.withColumns(named | {"Date_driving_licence": F.lit(None).cast("string")})
    history = mart.customer_history(cleaned, RunClock.of(AS_OF)).collect()
    assert {(r.customer_id, r.valid_from, r.valid_to, r.Date_birth and str(r.Date_birth)) for r in history} == _expected_history(rows)
    assert all(r.is_current == (r.valid_to is None) for r in history)


def test_mart_has_one_row_for_each_fact_row(spark, odd_tables):
    flat = runs.publish_policy_mart(spark, odd_tables, as_of=AS_OF)
    fact = runs.fact_rows(spark, odd_tables, as_of=AS_OF).select(*mart.FACT_COLUMNS)
    assert flat.select(*mart.FACT_COLUMNS).exceptAll(fact).isEmpty() and flat.count() == fact.count()


def test_a_changed_schema_is_refused_unless_asked_for(spark, scratch):
    tables = NamedTables(spark, f"check_{uuid.uuid4().hex[:8]}", scratch)
    tables.replace("numbers", spark.range(3))
    tables.replace("numbers", spark.range(5))
    assert tables.read("numbers").count() == 5
    with pytest.raises(SchemaChanged):
        tables.replace("numbers", spark.range(7).select(F.col("id").cast("string")))
    assert tables.read("numbers").count() == 5
    with pytest.raises(Exception, match="made to fail"):
        tables.replace("numbers", spark.range(7).select(F.when(F.col("id") < 6, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id")))
    assert tables.read("numbers").count() == 5
    tables.replace("numbers", spark.range(7).select(F.col("id").cast("string").alias("name")), new_schema=True)
    assert tables.read("numbers").columns == ["name"] and tables.read("numbers").count() == 7
