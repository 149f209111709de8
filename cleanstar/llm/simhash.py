"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, cut into a ring of one more segments than bits may differ.
By the pigeonring principle, two fingerprints that close have a segment from which on
every chain of consecutive segments keeps its differences within its share of the
budget: none in the first segment, at most one in the first two, and so on. The first
segment with an equal half of the second one is the key under which candidates meet;
longer chains prune them before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanstar.llm.batches import small_batches, texts_of
from cleanstar.llm.components import connected_components
from cleanstar.sources.tables import fresh_root

HASH_SEED = 42
#: Fingerprints that meet under one key in one comparison; larger groups are compared block by block.
BLOCK = 2048


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of all word shingles of a text, as a signed 64-bit number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, hash_of = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((hash_of(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - last)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) of every row; a null text is empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            bits = pa.array([fingerprint(text, shingle_words) for text in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(mark, "doc_id long, bits long")


class SegmentRing:
    """The segments of a 64-bit fingerprint for a distance of at most ``distance``."""

    def __init__(self, distance: int):
        self.distance, self.segments = distance, distance + 1
        self._edges = [64 * i // self.segments for i in range(self.segments + 1)]

    def mask(self, segment: int) -> int:
        low, high = self._edges[segment % self.segments], self._edges[segment % self.segments + 1]
        return (1 << high) - (1 << low)

    def chain(self, first: int, length: int) -> tuple[int, int]:
        """The bits of a chain of segments and how many of them may differ."""
        return sum(self.mask(first + i) for i in range(length)), length * self.distance // self.segments

    def key_masks(self) -> list[tuple[int, int]]:
        """Each first segment with the bits that candidates share: it and half of the next."""
        if self.segments == 1:
            return []
        masks = []
        for first in range(self.segments):
            following = [b for b in range(64) if self.mask(first + 1) >> b & 1]
            for half in (following[: len(following) // 2], following[len(following) // 2 :]):
                masks.append((first, self.mask(first) | sum(1 << b for b in half)))
        return masks


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def link_groups(keys: np.ndarray, first: np.ndarray, bits: np.ndarray, ring: SegmentRing) -> np.ndarray:
    """For rows sorted by ``keys``: the row that stands for each row's linked rows of the same key."""
    chains = {s: [ring.chain(s, n) for n in range(2, ring.segments + 1)] for s in range(ring.segments)}
    masks = np.array([[m for m, _ in chains[s]] for s in range(ring.segments)], np.uint64)
    budgets = [budget for _, budget in chains[0]]
    stands = np.arange(len(keys))
    left = np.arange(len(keys) - 1)
    apart = 1
    while len(left := left[left + apart < len(keys)]) and len(left := left[keys[left] == keys[left + apart]]):
        pairs = left[stands[left] != stands[left + apart]]
        differ = bits[pairs] ^ bits[pairs + apart]
        for column, budget in enumerate(budgets):  # the last chain is the whole ring: all bits
            near = np.bitwise_count(differ & masks[first[pairs], column]) <= budget
            pairs, differ = pairs[near], differ[near]
        while len(pairs):
            a, b = stands[pairs], stands[pairs + apart]
            stands[np.maximum(a, b)] = np.minimum(a, b)
            while not np.array_equal(higher := stands[stands], stands):
                stands = higher
            pairs = pairs[stands[pairs] != stands[pairs + apart]]
        apart += 1
    return stands


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in few bits.

    ``prints`` has distinct ``bits`` and a ``node`` for each; it is read twice. The links
    connect all fingerprints that chains of near pairs connect, but a group of near
    copies gets about one link for each member and not one for each pair. A key under
    which very many fingerprints meet is split into blocks, and each pair of blocks is
    compared in its own group.
    """
    ring = SegmentRing(distance)
    if not ring.key_masks():
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    keyed = prints.select(
        "node",
        "bits",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(first).alias("first"), F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(_signed(mask)))).alias("key"))
                    for i, (first, mask) in enumerate(ring.key_masks())
                ]
            )
        ).alias("meets"),
    ).select("node", "bits", "meets.*")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    crowded = keyed.groupBy("key").agg(blocks.alias("blocks")).where("blocks > 1")
    own = F.pmod(F.hash("bits"), F.col("blocks"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    grouped = keyed.join(crowded, "key", "left").select(
        "node", "bits", "first", "key", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(tiles)).alias("tile")
    )
    dealt = grouped.select("node", "bits", "first", F.xxhash64("key", "tile").alias("group"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None

        def links(rows: pa.Table) -> pa.RecordBatch:
            node, bits, first, group = (rows.column(c).to_numpy() for c in ("node", "bits", "first", "group"))
            stands = link_groups(group, first, bits.view(np.uint64), ring)
            linked = np.flatnonzero(stands != np.arange(len(stands)))
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[stands[linked]])], schema=schema)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([kept, rows]) if kept is not None else rows
            group = rows.column("group").to_numpy()
            if not len(group):
                continue
            whole = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if whole:
                yield links(rows.slice(0, whole))
            kept = rows.slice(whole)
        if kept is not None and kept.num_rows:
            yield links(kept)

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def group_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns a row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links of at most ``distance``
    differing bits reach. Null and blank texts have fingerprint zero and link like any
    other. Rows that share a ``doc_id`` are one document. A row without ``doc_id`` links
    nothing and has no ``component_id``. Texts are read once; fingerprints are stored in
    the shared folder.
    """
    stored = fresh_root(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(stored)
    marked = spark.read.parquet(stored)
    prints = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    same_document = (
        marked.where("doc_id is not null").groupBy("doc_id").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high")
    )
    # Rows of one document with different texts: its fingerprints belong together.
    rejoined = (
        marked.join(same_document.select("doc_id"), "doc_id").join(prints, "bits").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    )
    groups = connected_components(spark, near_links(prints, distance).unionByName(rejoined))
    named = prints.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    All columns stay. Of rows that share that ``doc_id``, the one with the least text
    stays; rows without ``doc_id`` all stay.
    """
    groups = group_near_duplicates(spark, docs, shingle_words, distance)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    place = F.row_number().over(Window.partitionBy("__kept").orderBy("text"))
    single = docs.join(first, docs.doc_id == first["__kept"]).withColumn("__place", place).where("__place = 1")
    return single.select(*docs.columns).unionByName(docs.where("doc_id is null"))
