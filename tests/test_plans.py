import os

from pyspark.sql import functions as F

from cleanstar.plans import runs
from run_date import AS_OF


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_or_key_shuffle(spark, medium_tables):
    plan = _plan(runs.cleaned_policies(spark, medium_tables, as_of=AS_OF))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(ID" not in plan
    assert "BroadcastHashJoin" in plan


def test_file_profile_has_no_python(spark, medium_tables):
    plan = _plan(runs.clean_policies_file_profile(spark, medium_tables, as_of=AS_OF))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, medium_tables):
    plan = _plan(runs.distinct_policy_ids(spark, medium_tables))
    assert "ReadSchema: struct<ID:bigint>" in plan
    plan = _plan(runs.fact_rows_per_partition(spark, medium_tables, as_of=AS_OF))
    assert "Updated_by" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_csv_lines_are_split_once(spark, medium_tables):
    for query in (runs.ingest_policy_csv_files, runs.quarantined_csv_lines, runs.csv_file_summary):
        plan = _plan(query(spark, medium_tables))
        # One step for the data lines and one for the header line of each file.
        assert plan.count("FileScan") == 2
        assert len([step for step in plan.split("\n") if "regexp_extract_all" in step]) == 2


def test_small_tables_are_cleaned_on_every_task_slot(spark, data_root):
    slots = spark.sparkContext.defaultParallelism
    rows = runs.raw_policies(spark, os.path.join(data_root, "sf0.1"), spread=True)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == slots and max(sizes) < 2 * min(sizes)


def test_previews_are_read_without_a_shuffle(spark, small_tables):
    assert "RoundRobinPartitioning" not in _plan(runs.preview_policies(spark, small_tables))
