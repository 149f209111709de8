"""What searches over vectors share: rows that take part, blocks and ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be searched.

    A null id, a null or empty vector and null, infinite or NaN components leave a row
    out. Of rows that share an id, the one with the least vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def block_of(count: int, size: int) -> Column:
    """The block of a row if ``count`` rows are dealt evenly to blocks of about ``size``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // size)))).cast("int")


def best_ranks(found: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each ``query_id`` in that order, with ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
