"""A policy fact that stays current as corrected and re-sent rows land.

Rows that are equal in every raw column but the premium and the landing time are versions
of one record, and the latest one counts. The stored fact keeps each row's record and
version, so merging a batch is one aggregate that keeps the greatest version: batches may
come in any order, and merging one again changes nothing. A batch rewrites the contract
starts that it touches and no others, so its cost follows the batch and not the fact.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.functions.hashing import row_digest
from cleanstar.functions.identity import IdentityKeying
from cleanstar.operators import warehouse
from cleanstar.operators.warehouse import WarehouseColumn
from cleanstar.plans import jobs, reports
from cleanstar.sources.tables import TableStore

VERSION = ("landed", "premium_text")
START = "Date_start_contract"
MERGE_COLUMN = "merge"
CHANGES_TABLE = "fact_policy_activity_changes"
INDEX_TABLE = "fact_policy_activity_index"
INDEX_SCHEMA = f"{START} date, {MERGE_COLUMN} string"
MERGED_FACT = replace(
    warehouse.FACT_POLICY_ACTIVITY,
    name="fact_policy_activity_merged",
    columns=(
        *warehouse.FACT_POLICY_ACTIVITY.columns,
        WarehouseColumn("record", "string", "record"),
        WarehouseColumn("landed", "timestamp_ntz", "landed"),
        WarehouseColumn("premium_text", "string", "premium_text"),
    ),
)


def _record(rows: DataFrame) -> Column:
    """A digest of all columns that versions of a record share."""
    return row_digest(rows, [c for c in rows.columns if c not in ("Ingest_ts", "Premium")])


def merge_policy_rows(
    store: TableStore, batch: DataFrame, name_pool: DataFrame, clock: RunClock, keying: IdentityKeying = IdentityKeying()
) -> None:
    """Merge raw policy rows into the stored fact.

    All versions of a record share its contract start, so only the dates in the batch are
    read and written anew, to a folder of their own. An index says which folder holds each
    date now; writing it puts the batch into effect at once. The fact's checks run before
    that: a batch that fails them, or a run that stops, leaves the fact as it was.
    """
    latest = reports.latest_versions(batch)
    # Cleaning leaves a struct alone, so the raw values pass through it unchanged.
    marked = latest.withColumn("_version", F.struct(_record(latest).alias("record"), F.col("Ingest_ts").alias("landed"), F.col("Premium").alias("premium_text")))
    cleaned = jobs.clean_table(jobs.enrich(marked, name_pool, keying), clock).select("*", "_version.*")
    store.write(CHANGES_TABLE, warehouse.build_table(cleaned, MERGED_FACT, clock), count_rows=False)
    rows = store.read(CHANGES_TABLE)
    touched = {r[START] for r in rows.select(START).distinct().collect()}
    if not touched:
        return
    index = fact_index(store)
    held = _read_dates(store, {date: folder for date, folder in index.items() if date in touched})
    if held is not None:
        rows = rows.unionByName(held)
    values = F.struct(*[c for c in rows.columns if c != "record"])
    merged = rows.groupBy("record").agg(F.max_by(values, F.struct(*VERSION)).alias("_row")).select("_row.*", "record")
    folder = f"m{uuid.uuid4().hex}"
    merged.hint("rebalance", START).write.partitionBy(START).parquet(f"{_fact_folder(store)}/{MERGE_COLUMN}={folder}")
    index |= dict.fromkeys(touched, folder)
    store.write(INDEX_TABLE, store.spark.createDataFrame(sorted(index.items()), INDEX_SCHEMA).coalesce(1))


def fact_index(store: TableStore) -> dict[dt.date, str]:
    """The folder that holds each contract start of the merged fact: one entry for each date."""
    if not store.exists(INDEX_TABLE):
        return {}
    return {r[START]: r[MERGE_COLUMN] for r in store.read(INDEX_TABLE).collect()}


def _fact_folder(store: TableStore) -> str:
    return f"{store.root}/{MERGED_FACT.name}"


def _read_dates(store: TableStore, index: dict[dt.date, str]) -> DataFrame | None:
    """The rows of these dates, with the columns that mark versions."""
    if not index:
        return None
    base = _fact_folder(store)
    folders = [f"{base}/{MERGE_COLUMN}={folder}/{START}={date}" for date, folder in index.items()]
    return store.spark.read.option("basePath", base).parquet(*folders).drop(MERGE_COLUMN)


def merged_fact(store: TableStore) -> DataFrame:
    """The fact as merged so far, one row per record."""
    columns = warehouse.FACT_POLICY_ACTIVITY.columns
    rows = _read_dates(store, fact_index(store))
    if rows is None:
        return store.spark.createDataFrame([], ", ".join(f"{c.name} {c.sql_type}" for c in columns))
    return rows.select(*[c.name for c in columns])
