"""Reruns, late input and the run clock."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from run_date import AS_OF

from cleanstar.clock import RunClock
from cleanstar.functions.numbers import lenient_integer
from cleanstar.operators import audit, cleaning
from cleanstar.plans import incremental, jobs, runs
from cleanstar.sources.csv_lines import POLICY_FILE_COLUMNS, parse_csv_lines
from cleanstar.sources.tables import TableStore


def test_default_clock_is_now_and_keeps_new_registrations(spark):
    assert abs(RunClock.of(None).utc - dt.datetime.now(dt.timezone.utc)) < dt.timedelta(minutes=1)
    df = spark.createDataFrame([("2026",), ("2028",)], "Year_matriculation string")
    years = cleaning.check_year_range(df, "Year_matriculation", RunClock.of("2027-03-01")).collect()
    assert [r.Year_matriculation for r in years] == [2026, None]


def test_preview_does_not_shuffle(spark, small_tables):
    plan = runs.preview_policies(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan


def test_stopped_run_goes_on_with_another_bound_and_clock(spark, small_tables, scratch, monkeypatch):
    raw, pool = runs.raw_policies(spark, small_tables), runs._name_pool(spark, small_tables)
    store = TableStore(spark, scratch)
    first, second = runs.landing_cut_points(spark, raw, 2)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "read", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped after the append")))
        with pytest.raises(RuntimeError):
            incremental.clean_new_rows(store, raw, pool, RunClock.of(AS_OF), first)
    incremental.clean_new_rows(store, raw, pool, RunClock.of(AS_OF + dt.timedelta(days=1)), second)
    assert incremental.high_quality_rows(store).count() == raw.count()


def test_refresh_loads_rows_that_landed_since(spark, small_tables, scratch):
    raw = runs.raw_policies(spark, small_tables)
    tables = f"{scratch}/tables"
    runs._name_pool(spark, small_tables).write.parquet(f"{tables}/name_pool.parquet")
    raw.limit(60).write.parquet(f"{tables}/motor_policies.parquet")

    def fact_rows():
        runs.refresh_policy_warehouse(spark, tables, as_of=AS_OF, root=f"{scratch}/warehouse")
        return TableStore(spark, f"{scratch}/warehouse").read("fact_policy_activity").count()

    assert fact_rows() == 60
    assert fact_rows() == 60
    raw.limit(40).write.mode("append").parquet(f"{tables}/motor_policies.parquet")
    assert fact_rows() == 100


@pytest.mark.parametrize(
    "text,expected",
    [("1.9999999", 1), ("-0.9999999", 0), ("-1.9999999", -1), (".5", 0), ("7.", 7), ("1.5e1", 15), ("-2.5e0", -2),
     ("9223372036854775807.9", 2**63 - 1), ("9223372036854775808", None), ("1e30", None), (" +3.7 ", 3), ("x", None), (None, None)],
)
def test_integers_are_cut_not_rounded(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_integer(F.col("t"))).first()[0] == expected


def test_numbers_beyond_an_integer_are_numbers(spark):
    columns = ("Year_matriculation", "Seniority")
    rows = [(1, "99999999999999999999", "1e30"), (2, "x", "-99999999999999999999"), (3, "1899.5", "two")]
    df = spark.createDataFrame(rows, "ID long, Year_matriculation string, Seniority string")
    events = audit.audit_events(audit.clean_with_audit(df, RunClock.of(AS_OF)), ()).collect()
    assert sorted((r.column_name, r.old_value, r.reason) for r in events if r.column_name in columns) == [
        ("Seniority", "-99999999999999999999", "negative_removed"),
        ("Seniority", "two", "numeric_invalid"),
        ("Year_matriculation", "1899.5", "year_out_of_range"),
        ("Year_matriculation", "99999999999999999999", "year_out_of_range"),
        ("Year_matriculation", "x", "year_invalid"),
    ]


def test_header_may_lack_and_reorder_columns(spark):
    lines = [("a.csv", 1, "Premium,ID"), ("a.csv", 2, '"1,5",7'), ("b.csv", 1, "ID,Area"), ("b.csv", 2, "8,1"), ("b.csv", 3, "9")]
    parsed = parse_csv_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    rows = {r.ID: r for r in parsed.accepted.collect()}
    assert set(parsed.accepted.columns) == {"file_name", "line_no", *POLICY_FILE_COLUMNS}
    assert (rows["7"].Premium, rows["7"].Area, rows["8"].Premium, rows["8"].Area) == ("1,5", None, None, "1")
    assert [r.line_no for r in parsed.quarantined.collect()] == [3]


def test_csv_job_counts_quarantined_lines_as_read(spark, small_tables, scratch):
    lines = runs._csv_lines(spark, small_tables)
    report = jobs.run_csv_cleaning(TableStore(spark, scratch), lines, runs._name_pool(spark, small_tables), RunClock.of(AS_OF), f"{scratch}/csv")
    assert report["rows_read"] == lines.where("line_no > 1 and trim(TRAILING '\r' FROM line) <> ''").count()
    assert report["rows_written"] == report["rows_read"] - report["quarantined"]
