"""Structured Streaming versions of the policy jobs.

Sources are folders that files land in. Policy rows arrive as Parquet files of
the raw table's schema; delivered CSV files arrive as Parquet files of their
text lines (``file_name, line_no, line``). Each landed lines file must hold
whole delivered files (header included), since a file is parsed by its own
header within the micro-batch that reads it.

Exactly-once output:

* :func:`start_enrich_stream` and :func:`start_clean_stream` are stateless
  projections written by the Parquet file sink, whose commit log in the sink
  folder makes every micro-batch visible once, across restarts.
* :func:`start_fact_stream` and :func:`start_csv_audit_stream` use
  ``foreachBatch``; each batch overwrites only its own ``ingest_batch=<id>``
  folder, so a batch replayed after a restart replaces its earlier output
  instead of adding to it. Readers see ``ingest_batch`` as a partition column;
  the fact stays partitioned by contract start below it.

No stage keeps state or a watermark: late rows are cleaned like any other and
never dropped, and an ID's identity is a pure function of the ID, so it is the
same in every batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cleanstar.clock import RunClock
from cleanstar.functions.identity import IdentityKeying
from cleanstar.operators import warehouse
from cleanstar.plans import jobs

log = logging.getLogger(__name__)

BATCH_COLUMN = "ingest_batch"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def read_landed_files(spark: SparkSession, source: str, schema: StructType | str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _to_file_sink(df: DataFrame, sink: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start(sink)
    )


def start_enrich_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    name_pool: DataFrame,
    sink: str,
    checkpoint: str,
    keying: IdentityKeying = IdentityKeying(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every landed policy row, with its identity, to the enriched table at ``sink``."""
    rows = read_landed_files(spark, source, schema, max_files_per_trigger)
    return _to_file_sink(jobs.enrich(rows, name_pool, keying), sink, checkpoint, "enrich_policies")


def start_clean_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    name_pool: DataFrame,
    sink: str,
    checkpoint: str,
    clock: RunClock,
    keying: IdentityKeying = IdentityKeying(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Enrich and clean (table profile) every landed policy row into the high-quality table."""
    rows = read_landed_files(spark, source, schema, max_files_per_trigger)
    cleaned = jobs.clean_table(jobs.enrich(rows, name_pool, keying), clock)
    return _to_file_sink(cleaned, sink, checkpoint, "clean_policies")


def start_fact_stream(
    spark: SparkSession,
    cleaned_source: str,
    cleaned_schema: StructType | str,
    fact_folder: str,
    checkpoint: str,
    clock: RunClock,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append fact rows for newly cleaned rows, batch by batch, partitioned by contract start.

    Each batch is checked while it is written: a null in a NOT NULL column or an
    overflowing value fails the batch, and nothing of it is appended.
    """
    cleaned = read_landed_files(spark, cleaned_source, cleaned_schema, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = warehouse.build_table(batch, warehouse.FACT_POLICY_ACTIVITY, clock, guard=True)
        (
            rows.hint("rebalance", "Date_start_contract")
            .write.mode("overwrite")
            .partitionBy("Date_start_contract")
            .parquet(f"{fact_folder}/{BATCH_COLUMN}={batch_id}")
        )

    return (
        cleaned.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .queryName("append_fact")
        .trigger(availableNow=True)
        .start()
    )


def read_stream_fact(spark: SparkSession, fact_folder: str) -> DataFrame:
    """The fact table appended by :func:`start_fact_stream`, columns in table order."""
    spec = warehouse.FACT_POLICY_ACTIVITY
    stored = spark.read.parquet(fact_folder)
    return stored.select(*[F.col(c.name).cast(c.sql_type).alias(c.name) for c in spec.columns])


def start_csv_audit_stream(
    spark: SparkSession,
    landing: str,
    name_pool: DataFrame,
    output_folder: str,
    checkpoint: str,
    clock: RunClock,
    keying: IdentityKeying = IdentityKeying(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean delivered CSV files as they land; append cleaned rows, audit events and quarantined lines.

    Outputs are three tables under ``output_folder`` (``cleaned``, ``audit``,
    ``quarantine``), each partitioned by micro-batch id. A file is processed in
    exactly one batch (the source's log), and a replayed batch overwrites its
    own partitions. A micro-batch of few files is still cleaned on all cores.
    """
    lines = read_landed_files(spark, landing, LINES_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        file_count = batch.select("file_name").distinct().count()
        staged_path = f"{output_folder}/_staged/{BATCH_COLUMN}={batch_id}"
        # Cleaning a line costs far more than moving it, and several tasks a core even out slow ones.
        dealt = batch.repartition(4 * spark.sparkContext.defaultParallelism)
        jobs.clean_csv_lines(dealt, clock, file_count).lines.write.mode("overwrite").parquet(staged_path)
        staged = jobs.CsvCleaning(spark.read.parquet(staged_path))
        outputs = {"cleaned": staged.cleaned(name_pool, keying), "audit": staged.audit(), "quarantine": staged.quarantined()}
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{output_folder}/{name}/{BATCH_COLUMN}={batch_id}")

    return (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName("audit_policy_csv")
        .trigger(availableNow=True)
        .start()
    )


def read_stream_output(spark: SparkSession, output_folder: str, name: str) -> DataFrame:
    """One of the CSV stream's output tables, without its batch column."""
    return spark.read.parquet(f"{output_folder}/{name}").drop(BATCH_COLUMN)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
