"""Exact top-k search by inner product, pruned by segment statistics.

A vector is cut into segments. From the mean and the deviation of each segment follows
the most that an inner product can be, which is the least that the distance can be.
These bounds are computed with one segment, then with more and more; only vectors that
may still reach a query's k-th best score are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.llm.vectors import best_ranks, block_of, usable_vectors

#: Rows of one comparison: its memory is this product times a few numbers.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096
RESOLUTIONS = (1, 4, 16)


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that dot products bound inner products."""
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    columns = [np.sqrt(p.shape[1]) * f(p, axis=1) for p in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


def top_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """For each query its ``k`` best rows of the block as (query, id, score).

    ``ids`` ascends, so that among equal scores the smaller id comes first.
    """
    exact = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 2**52
    numbers = np.float64 if exact else np.int64
    asked, held = queries.astype(numbers), rows.astype(numbers)
    wide_asked, wide_held = queries.astype(np.float64), rows.astype(np.float64)
    bounds = segment_statistics(wide_asked, RESOLUTIONS[0]) @ segment_statistics(wide_held, RESOLUTIONS[0]).T
    own = query_ids[:, None] == ids[None, :]
    bounds[own] = -np.inf
    most = min(k, len(ids))
    # The rows with the highest coarse bounds give a first score to beat.
    first = np.argpartition(-bounds, most - 1, axis=1)[:, :most]
    scores = np.einsum("qkd,qd->qk", held[first], asked).astype(np.float64)
    scores[np.take_along_axis(own, first, axis=1)] = -np.inf
    beat = scores.min(axis=1, keepdims=True)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(beat), beat, 0)))
    alive = (bounds >= beat - slack) & ~own
    for segments in RESOLUTIONS[1:]:
        alive &= segment_statistics(wide_asked, segments) @ segment_statistics(wide_held, segments).T >= beat - slack
    found = []
    for query, vector, left in zip(query_ids.tolist(), asked, alive, strict=True):
        places = np.flatnonzero(left)
        scores = (held[places] @ vector).astype(np.int64)
        if len(places) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            places, scores = places[scores >= least], scores[scores >= least]
        order = np.argsort(-scores, kind="stable")[:k]
        found += zip([query] * len(order), ids[places[order]].tolist(), scores[order].tolist(), strict=True)
    return found


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; each component counts as
    ``floor(scale * x)``. ``is_query`` is a condition on ``vec_id``; a query isn't its own
    result. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the smaller id.
    Rows without a usable vector take no part, and only vectors of the same length are
    compared. All pairs of a block of queries and a block of vectors are one task's work.
    """
    rows = usable_vectors(vectors).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    asked = rows.where(is_query)
    n_rows, n_asked = rows.count(), asked.count()
    q_blocks, v_blocks = max(1, -(-n_asked // QUERY_BLOCK)), max(1, -(-n_rows // VECTOR_BLOCK))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    queries = asked.select("*", F.lit(True).alias("asks"), block_of(n_asked, QUERY_BLOCK).alias("q"), every(v_blocks).alias("v"))
    held = rows.select("*", F.lit(False).alias("asks"), every(q_blocks).alias("q"), block_of(n_rows, VECTOR_BLOCK).alias("v"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return schema.empty_table()
        found = top_of_block(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], [], []))], schema=schema)

    cells = queries.unionByName(held).withColumn("size", F.size("vector")).groupBy("size", "q", "v")
    found = cells.applyInArrow(compare, "query_id long, vec_id long, score long")
    return best_ranks(found, k, F.desc("score"), F.asc("vec_id")).select("query_id", "rank", "vec_id", "score")
