"""Runs of words that repeat with a fixed period, as loops of generated or scraped text do.

A word inside a run that repeats three times occurs at least three times there. So a word
that is rarer than that in a stretch of text belongs to no run in it, and cuts the stretch
in two, in which other words may be rare in turn. Ordinary prose falls apart after a cut
or two. Only stretches that no rare word cuts any more are scanned, lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cleanstar.llm.batches import small_batches, texts_of

_HASH_BASE = 0x9E3779B97F4A7C15 | 1
_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def stable_segments(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int]]:
    """Stretches (start, end) of ``shortest`` words or more in which every word occurs ``repeats`` times or more."""
    stable, waiting = [], [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < shortest:
            continue
        _, place, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        cuts = np.flatnonzero(counts[place] < repeats) + start
        if not len(cuts):
            stable.append((start, end))
            continue
        starts, ends = np.append(start, cuts + 1), np.append(cuts, end)
        long_enough = ends - starts >= shortest
        waiting += zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True)
    return sorted(stable)


def _equal_from(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on (``a < b``)."""
    found, step = 0, 16
    while True:
        differ = words[a + found : a + found + min(step, len(words) - b - found)] != words[b + found : b + found + step]
        if differ.any():
            return found + int(differ.argmax())
        found, step = found + len(differ), 2 * step
        if b + found >= len(words):
            return found


def lag_scan(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in ``words``, whose neighbours on both sides don't belong to it.

    A run with period q that repeats three times holds two whole neighbouring blocks among
    those that start at multiples of q, and they are equal. So only such blocks are compared,
    by hashes, and what is found is extended word by word. For all lags together that takes
    n log n comparisons.
    """
    n = len(words)
    powers = np.full(n + 1, _HASH_BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.zeros(n + 1, np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    np.cumsum((mixed ^ (mixed >> np.uint64(31))) * powers[:n], out=hashes[1:])
    backwards = words[::-1]
    covered = np.zeros(n, np.int64)
    runs = []
    for period in range(1, n // repeats + 1):
        blocks = np.diff(hashes[::period])
        equal = blocks[:-1] * powers[period] == blocks[1:]
        if not equal.any():
            continue
        # Neighbouring equal blocks belong to one run, so the first of them stands for all.
        firsts = np.flatnonzero(equal & ~np.append(False, equal[:-1])) * period
        for first in firsts.tolist():
            # Two blocks within a run of a shorter period only repeat that run.
            if covered[first] >= first + 2 * period:
                continue
            right = first + period + _equal_from(words, first, first + period)
            left = first - _equal_from(backwards, n - first - period, n - first)
            if right - left >= max(shortest, repeats * period):
                runs.append((left, right - left, period))
                np.maximum(covered[left:right], right, out=covered[left:right])
    return runs


def runs_of_words(words: list, repeats: int = 3, shortest: int = 24) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in a list of words, by start, then period."""
    if len(words) < shortest:
        return []
    last = {word: i for i, word in enumerate(words)}
    numbers = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    runs = []
    for start, end in stable_segments(numbers, repeats, shortest):
        runs += [(start + s, length, period) for s, length, period in lag_scan(numbers[start:end], repeats, shortest)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that are left if each run keeps only its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()]


def find_periodic_runs(docs: DataFrame, repeats: int = 3, shortest: int = 24) -> DataFrame:
    """Each document's periodic runs of words, and its text with each run cut to one period.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Words are separated by
    ASCII white space. A run is a stretch of at least ``shortest`` words and ``repeats``
    periods (three or more) in which words one period apart are equal; it is as long, and
    its period as short, as can be. Returns ``doc_id``, ``runs`` (an array of ``start``,
    ``length`` and ``period``, by start, then period) and ``collapsed``, the words left,
    joined by single spaces. Null and empty texts have no runs and collapse to the empty
    text. Each row is judged by itself, so repeated rows, null ids and hot keys don't matter.
    """
    if repeats < 3:
        raise ValueError("runs must repeat at least three times")
    run = pa.struct([(name, pa.int64()) for name in _RUN.names])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            found, collapsed = [], []
            for text in texts_of(batch):
                words = text.encode().split()
                runs = runs_of_words(words, repeats, shortest)
                found.append([dict(zip(_RUN.names, r, strict=True)) for r in runs])
                collapsed.append(b" ".join(without_repeats(words, runs)).decode())
            columns = [batch.column("doc_id"), pa.array(found, schema.field("runs").type), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = StructType([StructField("doc_id", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])
    return rows.mapInArrow(find, result)


def report_runs(found: DataFrame) -> DataFrame:
    """Counts, the strongest run and digests for the rows of :func:`find_periodic_runs`.

    The strongest run repeats its period most often, fractions included; of equal ones the
    first counts. ``runs_sha256`` covers a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` the collapsed text.
    """

    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    strongest = F.reduce("runs", F.lit(None).cast(_RUN), stronger)
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", *[run[name] for name in _RUN.names]))
    return found.withColumn("strongest", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
