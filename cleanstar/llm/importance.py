"""Importance resampling: draw documents that read like a target collection.

Words are hashed to a fixed number of buckets. How much more frequent each bucket is in
the target than in the documents gives an array of gains, small enough for every task,
and a document's weight is its mean gain. Random noise of the Gumbel distribution on top
makes the highest scores a sample without replacement in proportion to the weights.

The cutoff score is found without sorting all documents: each part of the table reports
the median of the scores that are still in question, and the median of these medians,
weighted by how many scores each part has left, leaves at least a quarter of them on
either side. One side is discarded, until the cutoff is met exactly. Only the documents
drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.llm.batches import small_batches, texts_of
from cleanstar.operators.numbering import number_rows
from cleanstar.sources.tables import fresh_root

# Upper-case letters become lower case; ASCII characters but letters and digits separate words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: Distinct features whose gain a task remembers.
_REMEMBERED = 500_000

Key = tuple[int, int]


def features_of(text: str, longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, as UTF-8, repeats included."""
    words = text.encode().translate(_FOLDED).split()
    runs = list(words)
    for size in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(size))))
    return runs


class _PerFeature(dict):
    """A function of features that remembers its latest results."""

    def __init__(self, compute):
        self._compute = compute

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[feature] = self._compute(feature)
        return value


def count_buckets(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task adds up its own counts, so at most one row per task and bucket is shuffled.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = _PerFeature(lambda feature: zlib.crc32(feature) % buckets)
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, 500):
            for text in texts_of(batch):
                features = features_of(text, longest)
                total += np.bincount(np.fromiter(map(bucket_of.__getitem__, features), np.int64, len(features)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "features"])

    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, features long")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row.bucket] = row.features
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousandfold log ratio of each bucket's smoothed frequencies, rounded down."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return [
        math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)
    ]


def score_documents(docs: DataFrame, gains: list[int], longest: int, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each document."""
    names = ("doc_id", "n_words", "n_features", "weight", "score")

    def noise(doc_id: int | None) -> int:
        drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of = _PerFeature(lambda feature: gains[zlib.crc32(feature) % len(gains)])
        for batch in small_batches(batches, 500):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                features = features_of(text, longest)
                weight = sum(map(gain_of.__getitem__, features)) // len(features) if features else 0
                n = len(features) if longest == 1 else len(features_of(text, 1))
                rows.append((doc_id, n, len(features), weight, weight + noise(doc_id)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, ", ".join(f"{name} long" for name in names))


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The first key that, with all before it, has half of the weight."""
    half, seen = sum(weight for _, weight in medians) / 2, 0
    for key, weight in sorted(medians):
        seen += weight
        if seen >= half:
            return key
    raise ValueError("no keys left")


def _split_parts(keys: DataFrame, pivot: Key | None) -> list:
    """For each part of ``keys``: how many lie before, at and after ``pivot``, and the median of each side."""
    names = ("n_before", "n_at", "n_after", "before_a", "before_b", "after_a", "after_b")

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.stack([batch.column(i).to_numpy() for i in range(2)]) for batch in batches]
        if not held:
            return
        a, b = np.concatenate(held, axis=1)
        if pivot is None:
            before, at = np.zeros(len(a), bool), np.zeros(len(a), bool)
        else:
            before = (a < pivot[0]) | ((a == pivot[0]) & (b < pivot[1]))
            at = (a == pivot[0]) & (b == pivot[1])
        sides = [before, ~before & ~at]
        medians = []
        for side in sides:
            x, y = a[side], b[side]
            middle = np.lexsort((y, x))[(len(x) - 1) // 2] if len(x) else None
            medians += [None, None] if middle is None else [int(x[middle]), int(y[middle])]
        row = [int(sides[0].sum()), int(at.sum()), int(sides[1].sum()), *medians]
        yield pa.RecordBatch.from_arrays([pa.array([value], pa.int64()) for value in row], names=names)

    return keys.mapInArrow(split, ", ".join(f"{name} long" for name in names)).collect()


def select_key(spark: SparkSession, keys: DataFrame, place: int) -> Key:
    """The key at ``place`` (from 1) in the order of the two ``bigint`` columns of ``keys``.

    Each round reads what is left once and collects a row of numbers from each part. What is
    left is stored anew whenever it has shrunk to a quarter, so all rounds together read a
    small multiple of the table.
    """
    first, second = keys.columns
    folder, stored, left = fresh_root(spark, "keys"), None, keys.count()
    low = high = pivot = None
    for step in range(64 + 4 * left.bit_length()):
        if stored is None or 4 * left <= stored:
            keys.write.parquet(f"{folder}/{step}")
            keys, stored = spark.read.parquet(f"{folder}/{step}"), left
        parts = _split_parts(keys, pivot)
        before, at = sum(p.n_before for p in parts), sum(p.n_at for p in parts)
        if before < place <= before + at:
            return pivot
        if pivot is not None and place <= before:
            side, high = "before", pivot
        else:
            side, low, place = "after", pivot, place - before - at
        medians = [((p[f"{side}_a"], p[f"{side}_b"]), p[f"n_{side}"]) for p in parts if p[f"n_{side}"]]
        left = sum(weight for _, weight in medians)
        keys = _between(keys, first, second, low, high)
        pivot = weighted_median(medians)
    raise ValueError("keys changed while they were searched")


def _between(keys: DataFrame, first: str, second: str, low: Key | None, high: Key | None) -> DataFrame:
    """The keys after ``low`` and before ``high``."""
    a, b = F.col(first), F.col(second)
    if low is not None:
        keys = keys.where((a >= low[0]) & ((a > low[0]) | (b > low[1])))
    if high is not None:
        keys = keys.where((a <= high[0]) & ((a < high[0]) | (b < high[1])))
    return keys


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000,
    longest: int = 1, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more that resemble ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are left out.
    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: from
    1 by falling score, then rising ``doc_id``, and null for those not drawn. Words are runs
    of ASCII letters and digits and of all other characters beyond ASCII. A text that is null
    or has no words has no features and weight 0. A null ``doc_id`` comes last among equal
    scores. Repeated rows count one by one, and at the cutoff only as many of them are drawn
    as are wanted. Without documents of that length none is drawn; an empty target gives
    gains from smoothing alone.
    """
    gains = bucket_gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest))
    folder = fresh_root(spark, "importance")
    score_documents(docs, gains, longest, seed).write.parquet(folder)
    scored = spark.read.parquet(folder)
    long_enough = F.col("n_words") >= min_words
    wanted = scored.where(long_enough).count() * percent // 100
    columns = ("doc_id", "n_features", "weight", "score")
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    by_id = F.coalesce("doc_id", F.lit(2**63 - 1))
    keys = scored.where(long_enough).select((-F.col("score")).alias("falling"), by_id.alias("id"))
    falling, last_id = select_key(spark, keys, wanted)
    better = (F.col("score") > -falling) | ((F.col("score") == -falling) & (by_id <= last_id))
    drawn = number_rows(scored.where(long_enough & better).select(*columns), "rank", F.desc("score"), by_id, start=1)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scored.where(~(long_enough & better)).select(*columns, F.lit(None).cast("long").alias("rank")))
