from run_date import AS_OF

from cleanstar.clock import RunClock
from cleanstar.plans import jobs, runs
from cleanstar.streaming import policies


def test_enrich_stream_restarts_without_loss_or_repeat(spark, small_tables, scratch):
    raw = runs.raw_policies(spark, small_tables)
    pool = runs._name_pool(spark, small_tables)
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    first.write.mode("append").parquet(landing)
    policies.run_to_completion(policies.start_enrich_stream(spark, landing, raw.schema, pool, sink, checkpoint))
    second.write.mode("append").parquet(landing)
    policies.run_to_completion(policies.start_enrich_stream(spark, landing, raw.schema, pool, sink, checkpoint))
    policies.run_to_completion(policies.start_enrich_stream(spark, landing, raw.schema, pool, sink, checkpoint))
    streamed = spark.read.parquet(sink)
    batch = jobs.enrich(raw, pool)
    assert streamed.count() == raw.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_few_delivered_files_are_cleaned_by_many_tasks(spark, small_tables, scratch):
    lines = runs._csv_lines(spark, small_tables)
    lines.coalesce(1).write.parquet(f"{scratch}/landing")
    query = policies.start_csv_audit_stream(
        spark, f"{scratch}/landing", runs._name_pool(spark, small_tables), f"{scratch}/out", f"{scratch}/checkpoint", RunClock.of(AS_OF)
    )
    policies.run_to_completion(query)
    assert len(spark.read.parquet(f"{scratch}/out/_staged").inputFiles()) > 1
    streamed, batch = policies.read_stream_output(spark, f"{scratch}/out", "audit"), runs.audit_policy_csv_changes(spark, small_tables, AS_OF)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
