

from cleanstar.clock import RunClock
from cleanstar.operators import audit
from cleanstar.plans import runs
from run_date import AS_OF

REASONS = {
    "date_standardized", "date_unparsable", "negative_removed", "numeric_invalid",
    "year_out_of_range", "year_invalid", "age_unrealistic", "birth_date_invalid",
}


def test_events_for_made_up_rows(spark):
    schema = "file_name string, line_no bigint, ID string, Date_start_contract string, Date_birth string, Year_matriculation string, Premium string, Seniority string, Type_fuel string"
    rows = [
        ("f", 2, "1", "5/1/2020", "unknown", "1899", "-3", "1.7", "  "),
        ("f", 3, "2", "2020-01-05", "2015-01-01", "n.d.", "abc", "-0.5", "P"),
        ("f", 4, "3", "NaT", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    with_events = audit.clean_with_audit(df, RunClock.of(AS_OF))
    events = {(r["line_no"], r["column_name"], r["reason"]): r for r in audit.audit_events(with_events, ("file_name", "line_no")).collect()}
    assert set(events) == {
        (2, "Date_start_contract", "date_standardized"),
        (2, "Date_birth", "date_unparsable"),
        (2, "Date_birth", "birth_date_invalid"),
        (2, "Year_matriculation", "year_out_of_range"),
        (2, "Premium", "negative_removed"),
        (3, "Date_birth", "age_unrealistic"),
        (3, "Year_matriculation", "year_invalid"),
        (3, "Premium", "numeric_invalid"),
    }
    assert events[(2, "Date_start_contract", "date_standardized")]["new_value"] == "2020-01-05"
    assert events[(2, "Date_start_contract", "date_standardized")]["old_value"] == "5/1/2020"
    assert events[(3, "Date_birth", "age_unrealistic")]["detail"] == "10.4"
    assert events[(2, "Premium", "negative_removed")]["ID"] == "1"
    assert events[(2, "Premium", "negative_removed")]["Date_start_contract"] == "5/1/2020"
    cleaned = {r["line_no"]: r for r in audit.cleaned_rows(with_events).collect()}
    assert cleaned[2]["Seniority"] == 1 and cleaned[3]["Seniority"] == 0 and cleaned[2]["Type_fuel"] is None
    assert cleaned[2]["Date_start_contract"] == "2020-01-05" and cleaned[3]["Date_birth"] is None


def test_every_reason_fires_on_delivered_files(spark, medium_tables):
    rows = runs.audit_policy_csv_changes(spark, medium_tables, as_of=AS_OF)
    reasons = {r[0] for r in rows.select("reason").distinct().collect()}
    assert reasons == REASONS
    keys = rows.groupBy("file_name", "line_no", "column_name", "reason").count().where("count > 1").count()
    assert keys == 0


def test_audit_plan_has_no_shuffle_or_python(spark, medium_tables):
    accepted = runs.ingest_policy_csv_files(spark, medium_tables)
    plan = audit.audit_events(audit.clean_with_audit(accepted, RunClock.of(AS_OF)), ("file_name", "line_no"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Exchange hashpartitioning" not in text
