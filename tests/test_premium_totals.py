"""Live premium totals against the latest versions of all rows."""

from pyspark.sql import functions as F

from cleanstar.functions.dates import TABLE_LAYOUTS, parse_date
from cleanstar.plans import profiles, reports, runs
from cleanstar.streaming import policies, premium_totals


def _expected(rows):
    latest = profiles.clean_numbers(reports.latest_versions(rows), profiles.TABLE_PROFILE)
    finite = (F.abs("Premium") < float("inf")) & ~F.isnan("Premium")
    month = F.trunc(parse_date(F.col("Date_start_contract"), TABLE_LAYOUTS), "month").alias("month_start")
    return latest.groupBy(month, "Type_risk").agg(
        F.count("*").alias("policies"), F.count_if(finite).alias("premium_rows"), F.sum(F.when(finite, F.col("Premium").cast("decimal(20,2)"))).cast("decimal(20,2)").alias("total")
    )


def test_any_order_and_a_restart_give_the_latest_versions(spark, small_tables, scratch):
    raw = runs.raw_policies(spark, small_tables)
    # Made up for the test: corrections that land before the rows they correct, and words for premiums.
    newer = raw.where("ID % 3 = 0").withColumns({"Premium": F.expr("if(ID % 2 = 0, '77.505', 'unknown')"), "Ingest_ts": F.expr("Ingest_ts + interval 1 day")})
    for part in (newer, raw.where("ID % 2 = 0"), raw, newer.limit(50)):
        part.coalesce(2).write.mode("append").parquet(f"{scratch}/landing")
        # Each start goes on from the saved progress of the one before.
        query = premium_totals.start_premium_totals_stream(spark, f"{scratch}/landing", raw.schema, f"{scratch}/totals", f"{scratch}/progress", 2)
        policies.run_to_completion(query)
    found = {tuple(r) for r in premium_totals.read_premium_totals(spark, f"{scratch}/totals").collect()}
    assert found == {tuple(r) for r in _expected(raw.unionByName(newer)).collect()}


def test_versions_are_merged_by_joins_and_not_one_record_at_a_time(spark, small_tables):
    versions = premium_totals.record_versions(runs.raw_policies(spark, small_tables))
    plan = premium_totals.changes(versions, versions)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Pandas" not in plan


def test_only_a_later_version_changes_the_totals(spark):
    # Made-up versions: record a is corrected, b is sent again, c is older than what is known, d is new.
    schema = "record string, landed long, premium_text string, cents long, month_start date, Type_risk int"
    rows = spark.createDataFrame(
        [("a", 1, "1", 100), ("b", 1, "2", 200), ("c", 5, "3", 300), ("a", 2, "x", None), ("b", 1, "2", 200), ("c", 4, "9", 900), ("d", 1, "4", 400)],
        "record string, landed long, premium_text string, cents long",
    ).selectExpr("*", "date'2020-01-01' as month_start", "1 as Type_risk").coalesce(1).collect()
    earlier, new = (spark.createDataFrame(part, schema) for part in (rows[:3], rows[3:]))
    found = premium_totals.changes(new, earlier).select("policies", "premium_rows", "cents").collect()
    assert [tuple(r) for r in found] == [(1, 0, 300)]
