"""Merging corrected and re-sent policy rows into the fact."""

import pytest
from pyspark.sql import functions as F
from run_date import AS_OF

from cleanstar.clock import RunClock
from cleanstar.operators import warehouse
from cleanstar.plans import corrections, jobs, reports, runs
from cleanstar.sources.tables import TableStore


def test_any_order_of_batches_gives_the_latest_versions(spark, small_tables, scratch):
    raw, pool, clock = runs.raw_policies(spark, small_tables), runs._name_pool(spark, small_tables), RunClock.of(AS_OF)
    # Made up for the test: corrections of some rows, which land a day later.
    later = raw.where("ID % 3 = 0").withColumns({"Premium": F.lit("77.5"), "Ingest_ts": F.expr("Ingest_ts + interval 1 day")})
    every = raw.unionByName(later)
    cleaned = jobs.clean_table(jobs.enrich(reports.latest_versions(every), pool), clock)
    expected = warehouse.build_table(cleaned, warehouse.FACT_POLICY_ACTIVITY, clock)
    store = TableStore(spark, scratch)
    for batch in (later, raw.where("ID % 2 = 0"), raw, later):
        corrections.merge_policy_rows(store, batch, pool, clock)
    merged = corrections.merged_fact(store)
    assert merged.count() == expected.count()
    assert merged.exceptAll(expected).isEmpty()

    with pytest.raises(Exception, match="Date_start_contract"):
        corrections.merge_policy_rows(store, raw.limit(5).withColumn("Date_start_contract", F.lit("never")), pool, clock)
    assert corrections.merged_fact(store).count() == expected.count()


def _state(rows):
    return sorted(map(str, rows.collect()))


def test_a_batch_rewrites_only_its_dates(spark, small_tables, scratch):
    raw, pool, clock = runs.raw_policies(spark, small_tables).where("ID % 7 = 0"), runs._name_pool(spark, small_tables), RunClock.of(AS_OF)
    store = TableStore(spark, scratch)
    assert corrections.merged_fact(store).count() == 0
    corrections.merge_policy_rows(store, raw, pool, clock)
    before, old = corrections.fact_index(store), _state(corrections.merged_fact(store))
    one_layout = raw.where("Date_start_contract rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'").select("Date_start_contract").distinct()
    later = raw.join(one_layout.orderBy("Date_start_contract").limit(3), "Date_start_contract", "left_semi").withColumns({"Premium": F.lit("88"), "Ingest_ts": F.expr("Ingest_ts + interval 1 day")})
    corrections.merge_policy_rows(store, later, pool, clock)
    after = corrections.fact_index(store)
    changed = {date for date in after if after[date] != before[date]}
    assert len(changed) == 3 and after.keys() == before.keys()
    assert {r[0] for r in corrections.merged_fact(store).where("Premium = 88").select("Date_start_contract").distinct().collect()} == changed
    assert len(_state(corrections.merged_fact(store))) == len(old)
    corrections.merge_policy_rows(store, later.limit(0), pool, clock)
    assert corrections.fact_index(store) == after


def test_a_merge_that_stopped_can_run_again(spark, small_tables, scratch, monkeypatch):
    raw, pool, clock = runs.raw_policies(spark, small_tables), runs._name_pool(spark, small_tables), RunClock.of(AS_OF)
    store, first, second = TableStore(spark, scratch), raw.where("ID % 14 = 0"), raw.where("ID % 14 = 7")
    corrections.merge_policy_rows(store, first, pool, clock)
    before = _state(corrections.merged_fact(store))
    with monkeypatch.context() as stopped:
        write = TableStore.write
        stopped.setattr(TableStore, "write", lambda self, name, *a, **k: 1 / 0 if name == corrections.INDEX_TABLE else write(self, name, *a, **k))
        with pytest.raises(ZeroDivisionError):
            corrections.merge_policy_rows(store, second, pool, clock)
    assert _state(corrections.merged_fact(store)) == before
    corrections.merge_policy_rows(store, second, pool, clock)
    whole = TableStore(spark, f"{scratch}/whole")
    corrections.merge_policy_rows(whole, raw.where("ID % 7 = 0"), pool, clock)
    assert _state(corrections.merged_fact(store)) == _state(corrections.merged_fact(whole))
