"""As-of joins: the value that was on record at a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def on_record(asked: DataFrame, history: DataFrame, key: str, day: str, since: str, values: Sequence[str]) -> DataFrame:
    """For each distinct ``key`` and ``day`` of ``asked``, what ``history`` had on record.

    Of the key's rows whose ``since`` falls on or before that day the latest counts, and
    ``known`` is true; without one the key's earliest row is taken and ``known`` is false.
    Keys without history find nothing. Returns ``key``, ``day``, ``since``, ``values`` and ``known``.

    Both sides are reduced to one row for each key and day and then sorted together, so
    the last row seen can be carried forward. No key has more rows than there are days,
    however much of the data it holds.
    """
    row = F.struct(since, *values)
    # ``since`` comes first in the row, so the greatest row is the latest one.
    recorded = history.groupBy(key, F.to_date(since).alias(day)).agg(F.max(row).alias("_last"), F.min(row).alias("_first"))
    questions = asked.select(key, day).distinct().withColumn("_asked", F.lit(True))
    both = recorded.unionByName(questions, allowMissingColumns=True)
    # On the same day history comes before the question.
    until_now = Window.partitionBy(key).orderBy(F.col(day), F.col("_asked").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumns({"_now": F.last("_last", ignorenulls=True).over(until_now), "_earliest": F.min("_first").over(Window.partitionBy(key))})
    found = carried.where(F.col("_asked") & F.col("_earliest").isNotNull())
    return found.select(key, day, F.coalesce("_now", "_earliest").alias("_row"), F.col("_now").isNotNull().alias("known")).select(key, day, "_row.*", "known")
