import datetime as dt

from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.operators import cleaning, lineage
from cleanstar.operators.checks import MissingColumnsError, require_columns
from cleanstar.plans import profiles, runs

from run_date import AS_OF

CLOCK = RunClock.of(AS_OF)


def test_year_range_strict_and_lenient(spark):
    texts = ["1900", "2025", "1899", "2026", "n.d.", "2005.0", " 2005", "2O10", "0", None, "1899.9", "2025.9"]
    df = spark.createDataFrame([(t,) for t in texts], "Year_matriculation string")
    out_strict = cleaning.check_year_range(df.withColumn("t", F.col("Year_matriculation")), "Year_matriculation", CLOCK)
    out_lenient = cleaning.check_year_range(
        df.withColumn("t", F.col("Year_matriculation")), "Year_matriculation", CLOCK, lenient=True
    )
    got_strict = {r["t"]: r["Year_matriculation"] for r in out_strict.collect()}
    got_lenient = {r["t"]: r["Year_matriculation"] for r in out_lenient.collect()}
    assert got_strict == {
        "1900": 1900, "2025": 2025, "1899": None, "2026": None, "n.d.": None, "2005.0": None,
        " 2005": 2005, "2O10": None, "0": None, None: None, "1899.9": None, "2025.9": None,
    }
    assert got_lenient["2005.0"] == 2005 and got_lenient["2025.9"] == 2025 and got_lenient["1899.9"] is None
    assert dict(out_strict.dtypes)["Year_matriculation"] == "int"
    assert dict(out_lenient.dtypes)["Year_matriculation"] == "bigint"


def test_age_window_boundaries(spark):
    births = ["2009-06-01", "1915-06-02", "2009-06-02", "1915-06-01", None]
    df = spark.createDataFrame([(b, b) for b in births], "Date_birth string, raw string")
    got = {r["raw"]: r["Date_birth"] for r in cleaning.check_birth_age(df, "Date_birth", CLOCK).collect()}
    assert got == {"2009-06-01": "2009-06-01", "1915-06-02": "1915-06-02", "2009-06-02": None, "1915-06-01": None, None: None}


def test_placeholders_and_blanks(spark):
    rows = [(0.0, -0.0, 0, "  ", "P"), (1.5, 4.2, 3, "\t", " P "), (None, float("nan"), None, "\xa0", "")]
    df = spark.createDataFrame(rows, "Weight double, Length double, Seniority int, Type_fuel string, Other string")
    out = profiles.null_placeholders(df).collect()
    assert (out[0]["Weight"], out[0]["Length"], out[0]["Seniority"], out[0]["Type_fuel"]) == (None, None, None, None)
    assert out[1]["Type_fuel"] == "\t" and out[1]["Other"] == " P " and out[1]["Seniority"] == 3
    assert out[2]["Type_fuel"] == "\xa0" and out[2]["Other"] is None
    file_blank = cleaning.null_blank_strings(df, any_white_space=True).collect()
    assert file_blank[1]["Type_fuel"] is None and file_blank[2]["Type_fuel"] is None
    assert file_blank[1]["Other"] == " P "


def test_stamps(spark):
    df = spark.createDataFrame([("2020-01-05",), (None,)], "Date_last_renewal string")
    out = lineage.stamp_run(df, CLOCK).collect()
    assert out[0]["Processing_Timestamp"] == "2025-06-01 12:00:00"
    assert out[0]["Data_Version"] == "2025-06-01-v1-DQ-Spark-NoMask"
    assert out[0]["Last_Modified"] == "2020-01-05"
    assert out[1]["Last_Modified"] == "2025-06-01 12:00:00"
    kept = lineage.stamp_run(df.withColumn("Last_Modified", F.lit("keep")), CLOCK).collect()
    assert kept[1]["Last_Modified"] == "keep"


def test_stamps_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(None,)], "Date_last_renewal string")
        row = lineage.stamp_run(df, RunClock.of(dt.datetime(2025, 6, 1, 23, 30))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["Processing_Timestamp"] == "2025-06-01 23:30:00"
    assert row["Data_Version"].startswith("2025-06-01")


def test_require_columns_runs_no_job(spark, small_tables):
    raw = runs.raw_policies(spark, small_tables)
    assert require_columns(raw, ["ID"]) is raw
    try:
        require_columns(raw.withColumnRenamed("ID", "id"), ["ID"])
    except MissingColumnsError as error:
        assert "ID" in str(error)
    else:
        raise AssertionError("missing ID was not reported")


def test_table_profile_keeps_rows_and_is_idempotent(spark, small_tables):
    cleaned = runs.cleaned_policies(spark, small_tables, as_of=AS_OF)
    raw_count = runs.raw_policies(spark, small_tables).count()
    assert cleaned.count() == raw_count
    again = profiles.clean_table_profile(cleaned.drop("Processing_Timestamp", "Data_Version"), CLOCK).select(
        *cleaned.columns
    )
    assert again.exceptAll(cleaned).count() == 0
    assert cleaned.exceptAll(again).count() == 0


def test_values_used_several_times_are_read_once(spark):
    df = spark.createDataFrame([(1, "-2.5", "2020")], "ID long, Premium string, Year_matriculation string")
    cleaned = cleaning.check_year_range(profiles.clean_numbers(df, profiles.TABLE_PROFILE), "Year_matriculation", CLOCK)
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    # One such expression reads the text of one column.
    assert plan.count("transform(") == 2
