"""Folders of delivered CSV files, read as numbered lines.

Files may list their columns in different orders, so each is parsed by its own header
(see ``csv_lines``) and not by Spark's CSV reader, which maps columns by position. Large
files are read in several splits: a line's number follows from its place in its split
and the number of lines in the splits before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_lines(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of every file below ``folder``.

    The lines are stored under ``staging``, a new folder, so that each file is read once
    and every later pass sees the same lines.
    """
    place = F.monotonically_increasing_id()
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        place.alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(staging)
    stored = spark.read.parquet(staging)
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return stored.join(splits, ["file_name", "split"]).select("file_name", number.alias("line_no"), "line")


def drop_resent_files(lines: DataFrame) -> DataFrame:
    """The lines of one file of each set of files with the same text."""
    marks = [F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line")).alias(f"mark_{salt}") for salt in (1, 2)]
    files = lines.groupBy("file_name").agg(F.count("*").alias("lines"), *marks)
    kept = files.groupBy("lines", "mark_1", "mark_2").agg(F.min("file_name").alias("file_name")).select("file_name")
    return lines.join(kept, "file_name", "left_semi")
