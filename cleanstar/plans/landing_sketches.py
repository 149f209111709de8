"""Distinct customers of any landing period, from one small summary per day.

A summary is a HyperLogLog sketch of the customer IDs that landed on a day, of 16 KB at
most. Sketches of several days merge into that of all their rows, in which a customer who
landed on many days counts once. The standard error of an estimate is 0.8%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.sources.tables import TableStore

SUMMARIES = "customers_by_landing_day"
LOG_BUCKETS = 14


def add_landed_rows(store: TableStore, rows: DataFrame, key: str = "ID", landed: str = "Ingest_ts") -> None:
    """Store the summaries of the days on which ``rows`` landed.

    Stored summaries stay as they are. Where a day gets rows in several calls its summaries
    merge when they are read, so adding the same rows again changes nothing.
    """
    days = rows.groupBy(F.to_date(landed).alias("day")).agg(F.hll_sketch_agg(key, LOG_BUCKETS).alias("customers"))
    store.write(SUMMARIES, days.where("day is not null"))


def customers_between(store: TableStore, first: dt.date, last: dt.date) -> float:
    """About how many distinct customers landed from ``first`` to ``last``, both included."""
    days = store.read_all_versions(SUMMARIES).where(F.col("day").between(F.lit(first), F.lit(last)))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0)


def customers_by_month(store: TableStore) -> DataFrame:
    """Distinct customers of each month, of the twelve months up to it, and of all time up to it."""
    month = F.trunc("day", "month").alias("month_start")
    months = store.read_all_versions(SUMMARIES).groupBy(month).agg(F.hll_union_agg("customers").alias("customers"))
    number = F.year("month_start") * 12 + F.month("month_start")
    # One row for each calendar month, so a single task can order them all.
    in_order = Window.orderBy(number)
    periods = {
        "customers_month": F.col("customers"),
        "customers_12_months": F.hll_union_agg("customers").over(in_order.rangeBetween(-11, 0)),
        "customers_to_date": F.hll_union_agg("customers").over(in_order.rangeBetween(Window.unboundedPreceding, 0)),
    }
    merged = months.select("month_start", *[sketch.alias(name) for name, sketch in periods.items()])
    return merged.select("month_start", *[F.hll_sketch_estimate(name).cast("double").alias(name) for name in periods])
