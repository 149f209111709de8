import datetime as dt

from cleanstar.plans import reports, runs
from run_date import AS_OF


def test_latest_versions_keeps_the_last_correction(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1)
    rows = [
        (1, "a", t1, "100.0"),
        (1, "a", t2, "120.0"),
        (1, "a", t2, "120.0"),
        (1, None, t1, "5"),
        (1, None, t1, None),
        (2, "b", t1, "7"),
    ]
    df = spark.createDataFrame(rows, "ID bigint, note string, Ingest_ts timestamp_ntz, Premium string")
    got = sorted(reports.latest_versions(df).collect(), key=lambda r: (r["ID"], r["note"] or ""))
    assert [tuple(r) for r in got] == [(1, None, t1, "5"), (1, "a", t2, "120.0"), (2, "b", t1, "7")]
    assert reports.latest_versions(df).columns == df.columns


def test_fanout_counts_match_a_join(spark, small_tables):
    fact = runs.fact_rows(spark, small_tables, as_of=AS_OF)
    dim = runs.dimension_rows(spark, small_tables, runs.warehouse.DIM_CUSTOMER, as_of=AS_OF)
    row = reports.fanout(fact, dim, "customer_id", "dim_customer").first()
    assert row["joined_rows"] == fact.join(dim, "customer_id").count()
    assert row["fact_rows"] == fact.count()
    per_key = dim.groupBy("customer_id").count()
    multiplied = fact.join(per_key.where("count >= 2"), "customer_id").count()
    assert row["multiplied_fact_rows"] == multiplied


def test_approx_distinct_within_five_percent(spark, medium_tables):
    exact = runs.raw_policies(spark, medium_tables).where("ID IS NOT NULL").select("ID").distinct().count()
    approx = runs.approx_distinct_policy_ids(spark, medium_tables).first()["approx_distinct_ids"]
    assert abs(approx - exact) <= 0.05 * exact


def test_quantiles_are_present_values_near_the_exact_rank(spark, small_tables):
    fact = runs.fact_rows(spark, small_tables, as_of=AS_OF)
    values = {}
    for r in fact.where("Premium IS NOT NULL").select("Type_risk", "Premium").collect():
        values.setdefault(r["Type_risk"], []).append(r["Premium"])
    for row in runs.premium_quantiles_by_risk_type(spark, small_tables, as_of=AS_OF).collect():
        group = sorted(values[row["Type_risk"]])
        n = len(group)
        assert row["premium_rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(group) if v == row[name]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_null_profile_matches_direct_counts(spark, small_tables):
    raw = runs.raw_policies(spark, small_tables)
    cleaned = runs.cleaned_policies(spark, small_tables, as_of=AS_OF)
    profile = {r["column_name"]: r for r in runs.cleaning_null_profile(spark, small_tables, as_of=AS_OF).collect()}
    assert set(profile) == set(raw.columns)
    for column in raw.columns:
        before = raw.where(f"`{column}` IS NULL").count()
        after = cleaned.where(f"`{column}` IS NULL").count()
        assert (profile[column]["null_before"], profile[column]["null_after"]) == (before, after)
        assert profile[column]["nulled"] == after - before >= 0


def test_audit_summary_matches_audit_rows(spark, small_tables):
    rows = runs.audit_policy_csv_changes(spark, small_tables, as_of=AS_OF).collect()
    expected = {}
    for r in rows:
        key = (r["column_name"], r["reason"])
        events, lines = expected.get(key, (0, set()))
        lines.add((r["file_name"], r["line_no"]))
        expected[key] = (events + 1, lines)
    got = {(r["column_name"], r["reason"]): (r["events"], r["lines"]) for r in runs.audit_reason_summary(spark, small_tables, as_of=AS_OF).collect()}
    assert got == {k: (e, len(lines)) for k, (e, lines) in expected.items()}


def test_conflicting_customers_match_dimension_rows(spark, small_tables):
    dim = runs.dimension_rows(spark, small_tables, runs.warehouse.DIM_CUSTOMER, as_of=AS_OF).collect()
    by_id = {}
    for r in dim:
        by_id.setdefault(r["customer_id"], []).append(r)
    expected = {
        k: (len(v), len({r["Area"] for r in v} - {None}), len({r["Date_birth"] for r in v} - {None}),
            len({r["Date_driving_licence"] for r in v} - {None}))
        for k, v in by_id.items() if len(v) >= 2
    }
    got = {r["customer_id"]: tuple(r)[1:] for r in runs.customers_with_conflicting_attributes(spark, small_tables, as_of=AS_OF).collect()}
    assert got == expected
