"""Incremental cleaning: clean only the policy rows that landed since the last run.

The high-quality table is a set of committed parts in a
:class:`~cleanstar.sources.tables.TableStore`, one for each run. A part's tag names the
inclusive upper bound of ``Ingest_ts`` that it was cleaned up to, so the rows and the
bound are committed together.

A run reads rows with ``previous bound < Ingest_ts <= until`` (the filter reaches the
Parquet scan), cleans them with the table profile and appends them as a new part. A
run that stops leaves either nothing or a whole part, and the next one goes on from
there, whatever its clock and its ``until`` are.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.functions.identity import IdentityKeying
from cleanstar.plans import jobs
from cleanstar.sources.tables import TableStore

LANDING_COLUMN = "Ingest_ts"
_EPOCH = dt.datetime(1970, 1, 1)
_TAG = re.compile(r"-until(-?[0-9]+)$")


def _ntz_literal(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def processed_bound(store: TableStore, target_table: str = jobs.HIGH_QUALITY_TABLE) -> dt.datetime | None:
    """The latest landing time already processed, or None before the first run."""
    tags = map(_TAG.search, store.committed_versions(target_table))
    bounds = [int(tag[1]) for tag in tags if tag]
    return _EPOCH + dt.timedelta(microseconds=max(bounds)) if bounds else None


def _tag(until: dt.datetime) -> str:
    return f"until{(until - _EPOCH) // dt.timedelta(microseconds=1)}"


def clean_new_rows(
    store: TableStore,
    raw: DataFrame,
    name_pool: DataFrame,
    clock: RunClock,
    until: dt.datetime,
    keying: IdentityKeying = IdentityKeying(),
    target_table: str = jobs.HIGH_QUALITY_TABLE,
) -> DataFrame:
    """Clean and append rows landed in ``(previous bound, until]``; return the appended rows."""
    lower = processed_bound(store, target_table)
    if lower is not None and until <= lower:
        return store.spark.createDataFrame([], jobs.clean_table(jobs.enrich(raw, name_pool, keying), clock).schema)
    landed = F.col(LANDING_COLUMN) <= _ntz_literal(until)
    if lower is not None:
        landed = landed & (F.col(LANDING_COLUMN) > _ntz_literal(lower))
    cleaned = jobs.clean_table(jobs.enrich(raw.where(landed), name_pool, keying), clock)
    store.write(target_table, cleaned, tag=_tag(until))
    return store.read(target_table, tag=_tag(until))


def high_quality_rows(store: TableStore, target_table: str = jobs.HIGH_QUALITY_TABLE) -> DataFrame | None:
    """Every row appended so far (the union of all committed parts)."""
    return store.read_all_versions(target_table)
