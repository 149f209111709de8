"""Dense row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.sources.tables import fresh_root


def number_rows(rows: DataFrame, name: str, *order: Column, start: int | Column = 0) -> DataFrame:
    """``rows`` with a ``bigint`` column ``name`` that counts on from ``start`` without gaps.

    Numbers follow ``order`` where one is given (ties in any order). Each task numbers its
    own rows; adding the sizes of the tasks before it makes the numbers dense, so no task
    sees all rows. The rows are stored in the shared folder first: every later pass, also
    after a lost executor, finds the same numbers.
    """
    spark = rows.sparkSession
    folder = fresh_root(spark, "numbered")
    placed = rows.orderBy(*order) if order else rows
    placed.withColumn("__place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    task = F.shiftright("__place", 33)
    # One row for each writing task, so both the running sum and the broadcast are small.
    sizes = stored.groupBy(task.alias("__task")).agg(F.count("*").alias("__size"), F.min("__place").alias("__first"))
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("__base", F.coalesce(F.sum("__size").over(before), F.lit(0))).drop("__size")
    number = F.col("__base") + F.col("__place") - F.col("__first") + start
    numbered = stored.withColumn("__task", task).join(F.broadcast(bases), "__task")
    return numbered.select(*rows.columns, number.cast("bigint").alias(name))
