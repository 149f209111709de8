"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.sources.tables import fresh_root


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has ``a`` and ``b``, both not null, in any direction, repeated or not.
    Returns ``node`` and ``component`` for every node that has a link to another one.

    Alternates two steps until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest node among them. A long chain takes a number
    of steps that grows with the logarithm of its length. Every step is stored in the
    shared folder, so a lost executor costs that step's tasks only.
    """
    folder = fresh_root(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, step = None, 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = now, step + 1
        links = _smaller_to_least(_larger_to_least(links))


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
