"""Rules for web addresses, looked up in a cascade of Bloom filters.

The first filter holds the listed keys. The second holds those keys of the corpus that
the first one takes for listed though they are not, the third those listed keys that the
second one takes for such errors, and so on until no error is left. Since the cascade
is built over every key that the corpus holds, its answers are exact, and a lookup
reads a few bits in place of a join. The first filter is sized so that it errs about as
often as there are listed keys: all filters together then grow with the list, and hardly
with the corpus. A list too long for filters that every task can hold is dealt into
shares by key, and the addresses pass the cascades of one share after the other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.sources.tables import fresh_root

BITS_PER_KEY, HASHES = 12, 4
#: Words of 64 bits that one filter may have, about; a filter is sent to every task.
MAX_WORDS = 1 << 22
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (lower case) and path of an address; both empty without ``://`` or if null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


@dataclass(frozen=True)
class BloomFilter:
    """The words of a filter in a one-row table, and how many there are."""

    table: DataFrame
    words: int

    def may_hold(self, key: Column, level: int) -> Column:
        # A scalar subquery: evaluated once and handed to all tasks.
        bits = self.table.select("bits").scalar()
        tests = [F.getbit(F.get(bits, (spot / 64).cast("int")), (spot % 64).cast("int")) == 1 for spot in _spots(key, level, self.words)]
        return reduce(lambda a, b: a & b, tests)


def _spots(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(64 * words)) for i in range(HASHES)]


def _build_filter(spark: SparkSession, keys: DataFrame, count: int, bits_per_key: int, level: int, path: str) -> BloomFilter:
    words = max(1, -(-count * bits_per_key // 64))
    spots = keys.select(F.explode(F.array(*_spots(F.col("key"), level, words))).alias("spot"))
    bit = F.expr("shiftleft(1L, cast(spot % 64 as int))")
    held = spots.groupBy((F.col("spot") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    every = held.unionByName(spark.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits")))
    dense = every.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    row = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("bits"))
    row.write.parquet(path)
    return BloomFilter(spark.read.parquet(path), words)


def _first_bits(listed: int, others: int) -> int:
    """Bits for each listed key with which the first filter errs as often as there are listed keys, at most."""
    # A filter errs for a share of (HASHES / bits) ** HASHES of the keys at most.
    return max(BITS_PER_KEY, math.ceil(HASHES * (others / listed) ** (1 / HASHES)))


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe``."""

    def __init__(self, spark: SparkSession, listed: DataFrame, universe: DataFrame):
        """Both tables have ``key``; they are read once for each level, so pass stored ones."""
        self.levels: list[BloomFilter] = []
        folder = fresh_root(spark, "url-filter")
        keys = listed.select("key").dropna().distinct()
        others = universe.select("key").dropna().distinct().join(keys, "key", "left_anti")
        while count := keys.count():
            level = len(self.levels)
            bits = BITS_PER_KEY if level else _first_bits(count, others.count())
            self.levels.append(_build_filter(spark, keys, count, bits, level, f"{folder}/filter-{level}"))
            errors = others.where(self.levels[-1].may_hold(F.col("key"), level))
            errors.write.parquet(f"{folder}/errors-{level}")
            keys, others = spark.read.parquet(f"{folder}/errors-{level}"), keys

    def holds(self, key: Column) -> Column:
        """True where ``key`` is listed: the first filter that rejects it has an odd number."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(~self.levels[level].may_hold(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def _in_share(key: Column, share: int, shares: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("share"), key), F.lit(shares)) == share if shares > 1 else F.lit(True)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that applies to each page's address, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``), none null. A
    rule fits its host and all subdomains if the path starts with the rule's; the longest
    one wins, and a block over an equal allow. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (host and path, null without one) and ``verdict``. An address in no list is
    allowed; so are null ones and those without ``://``. Repeated rows stay; other columns
    are ignored.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    # Only as many as there are combinations of host depth and path length in the rules.
    shapes = [(r["labels"], r["chars"]) for r in listed.select("labels", "chars").distinct().collect()]
    host, path = host_and_path("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    candidates = [
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars) & (F.col("host") != ""),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)),
        )
        for labels, chars in sorted(shapes)
    ]
    names = [f"key_{i}" for i in range(len(candidates))]
    keyed = parsed.select("*", *[key.alias(name) for key, name in zip(candidates, names, strict=True)])
    stored = fresh_root(spark, "url-keys")
    keyed.select(F.explode(F.array(F.lit(None).cast("string"), *names)).alias("key")).dropna().distinct().write.parquet(stored)
    universe = spark.read.parquet(stored)
    count = listed.count()
    shares = -(-count * _first_bits(count, universe.count()) // (64 * MAX_WORDS)) if count else 1
    best = keyed.withColumn("best", F.lit(None).cast("struct<chars:int,verdict:string,rule:string>"))
    for share in range(shares):
        found = [F.col("best")]
        for verdict in ("allow", "block"):
            rules_here = listed.where((F.col("verdict") == verdict) & _in_share(F.col("key"), share, shares))
            cascade = BloomCascade(spark, rules_here, universe.where(_in_share(F.col("key"), share, shares)))
            for name in names:
                match = F.struct(F.length(name).alias("chars"), F.lit(verdict).alias("verdict"), F.col(name).alias("rule"))
                here = F.col(name).isNotNull() & _in_share(F.col(name), share, shares)
                found.append(F.when(here & cascade.holds(F.col(name)), match))
        best = best.withColumn("best", F.array_max(F.array(*found)))
        if shares > 1:  # so that tasks hold the filters of one share at a time
            passed = fresh_root(spark, "url-matches")
            best.write.parquet(passed)
            best = spark.read.parquet(passed)
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
