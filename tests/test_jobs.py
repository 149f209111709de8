



from cleanstar.clock import RunClock
from cleanstar.functions.identity import IdentityKeying
from cleanstar.plans import identity_store, incremental, jobs, runs
from cleanstar.sources import csv_files
from cleanstar.sources.tables import TableStore
from run_date import AS_OF

CLOCK = RunClock.of(AS_OF)


def test_refresh_resumes_after_a_stop(spark, small_tables, scratch):
    raw, pool = runs.raw_policies(spark, small_tables), runs._name_pool(spark, small_tables)
    store = TableStore(spark, scratch)
    tag = jobs.run_tag(CLOCK, IdentityKeying(), "input")
    jobs.run_enrich(store, raw, pool, tag=tag)
    results = jobs.run_refresh(store, raw, pool, CLOCK, run_key="input")
    by_table = {r.table: r for r in results}
    assert by_table[jobs.ENRICHED_TABLE].skipped
    assert not by_table[jobs.HIGH_QUALITY_TABLE].skipped
    again = {r.table: r for r in jobs.run_refresh(store, raw, pool, CLOCK, run_key="input")}
    assert all(r.skipped for r in again.values())
    assert {t: r.rows_written for t, r in again.items()} == {t: r.rows_written for t, r in by_table.items()}
    assert by_table["fact_policy_activity"].rows_written == raw.count()


def test_csv_export_round_trip(spark, scratch):
    # Made-up values that stress CSV quoting: separators, quotes, outer spaces, tabs, line breaks.
    rows = [
        (1, ' a, "b" ', "\tx\t", 1.5, None),
        (2, "line\nbreak", "", float("nan"), 3),
        (3, None, "x" * 5000, float("inf"), -4),
    ]
    df = spark.createDataFrame(rows, "ID bigint, a string, b string, v double, n int")
    folder = f"{scratch}/csv"
    assert csv_files.write_csv_folder(df, folder) == 3
    back = csv_files.read_csv_folder(spark, folder, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_incremental_runs_append_each_row_once(spark, small_tables, scratch):
    raw, pool = runs.raw_policies(spark, small_tables), runs._name_pool(spark, small_tables)
    store = TableStore(spark, scratch)
    bounds = runs.landing_cut_points(spark, raw, 3)
    assert len(bounds) >= 2
    appended = 0
    for until in bounds:
        appended += incremental.clean_new_rows(store, raw, pool, CLOCK, until).count()
    assert appended == raw.count()
    assert incremental.clean_new_rows(store, raw, pool, CLOCK, bounds[-1]).count() == 0
    everything = incremental.high_quality_rows(store)
    expected = runs.cleaned_policies(spark, small_tables, as_of=AS_OF)
    assert everything.exceptAll(expected).count() == 0 and expected.exceptAll(everything).count() == 0


def test_identity_map_merges_are_order_free_and_repeatable(spark, small_tables, scratch):
    raw, pool = runs.raw_policies(spark, small_tables), runs._name_pool(spark, small_tables)
    one = TableStore(spark, f"{scratch}/one")
    identity_store.merge_identity_map(one, raw, pool)
    split = TableStore(spark, f"{scratch}/split")
    batches = identity_store.ingest_time_batches(raw, 3)
    for batch in reversed(batches):
        identity_store.merge_identity_map(split, batch, pool)
    assert identity_store.merge_identity_map(split, batches[1], pool) == 0
    a, b = identity_store.read_identity_map(one), identity_store.read_identity_map(split)
    assert a.count() == raw.select("ID").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
