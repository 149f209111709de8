"""Approximate nearest neighbours with a robust-pruned directed graph for each shard.

A greedy search from the entry point proposes neighbours for every vector. Pruning keeps
the nearest one, drops those that are much nearer to it than to the vector itself, and
goes on with the rest, so that the edges point in diverse directions. A query runs a
beam search through each shard's graph; the best of all shards are its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.llm.vectors import best_ranks, block_of, usable_vectors
from cleanstar.sources.tables import fresh_root

SHARD, QUERY_BLOCK = 8192, 4096
DEGREE, RELAXATION = 24, 1.2
BUILD_BEAM, SEARCH_BEAM = 48, 160
_STEP, _BATCH = 4, 512


def _squared(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of ``rows[i]`` to each of ``others[i]``."""
    dots = np.matmul(others, rows[:, :, None])[:, :, 0]
    return np.maximum(np.einsum("nkd,nkd->nk", others, others) - 2 * dots + np.einsum("nd,nd->n", rows, rows)[:, None], 0)


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that greedy searches reach: indices (-1: none) and squared distances."""
    count = len(queries)
    nodes, far = np.full((count, beam), -1), np.full((count, beam), np.inf, np.float32)
    nodes[:, 0], far[:, 0] = entry, _squared(queries, np.broadcast_to(vectors[entry], (count, 1, vectors.shape[1])))[:, 0]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, entry] = seen[:, -1] = True  # the last column stands for missing edges
    opened = np.zeros((count, beam), bool)
    active = np.arange(count)
    while True:
        waiting = np.where(opened[active] | (nodes[active] < 0), np.inf, far[active])
        active = active[going := np.isfinite(waiting.min(axis=1))]
        if not len(active):
            return nodes, far
        width = min(_STEP, beam)
        nearest = np.argpartition(waiting[going], width - 1, axis=1)[:, :width]
        usable = np.isfinite(np.take_along_axis(waiting[going], nearest, axis=1))
        opened[active[:, None], nearest] = True
        step = np.where(usable[:, :, None], edges[nodes[active[:, None], nearest]], -1).reshape(len(active), -1)
        step = np.sort(step, axis=1)
        step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
        step = np.where(seen[active[:, None], step], -1, step)
        seen[active[:, None], step] = True
        distance = np.where(step < 0, np.inf, _squared(queries[active], vectors[step])).astype(np.float32)
        nodes_now, far_now = np.hstack([nodes[active], step]), np.hstack([far[active], distance])
        opened_now = np.hstack([opened[active], np.zeros(step.shape, bool)])
        best = np.argpartition(far_now, beam - 1, axis=1)[:, :beam]
        nodes[active], far[active] = np.take_along_axis(nodes_now, best, axis=1), np.take_along_axis(far_now, best, axis=1)
        opened[active] = np.take_along_axis(opened_now, best, axis=1)


def robust_prune(vectors: np.ndarray, rows: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """For each row up to ``DEGREE`` diverse ones of its proposed neighbours (-1: none)."""
    others = vectors[proposed]
    far = np.where((proposed < 0) | (proposed == rows[:, None]), np.inf, _squared(vectors[rows], others))
    chosen, at = np.full((len(rows), DEGREE), -1), np.arange(len(rows))
    left = far.copy()
    for place in range(DEGREE):
        nearest = left.argmin(axis=1)
        real = np.isfinite(left[at, nearest])
        if not real.any():
            break
        chosen[real, place] = proposed[at, nearest][real]
        left[RELAXATION**2 * _squared(others[at, nearest], others) <= far] = np.inf
        left[at, nearest] = np.inf
    return chosen


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (-1: none) and entry point of a graph over distinct vectors."""
    count = len(vectors)
    edges, degrees = np.full((count + 1, 2 * DEGREE), -1), np.zeros(count + 1, int)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(count).permutation(count)
    order = np.concatenate([[entry], order[order != entry]])
    done = 1
    while done < count:
        rows = order[done : done + min(_BATCH, max(done, 16))]
        near, _ = beam_search(vectors, edges[:, :], entry, vectors[rows], BUILD_BEAM)
        fresh = np.broadcast_to(rows[: min(len(rows), 16)], (len(rows), min(len(rows), 16)))
        chosen = robust_prune(vectors, rows, np.hstack([near, fresh]))
        edges[rows, :DEGREE], edges[rows, DEGREE:] = chosen, -1
        degrees[rows] = DEGREE
        back, to = np.repeat(rows, DEGREE), chosen.ravel()
        back, to = back[to >= 0], to[to >= 0]
        by_target = np.argsort(to, kind="stable")
        back, to = back[by_target], to[by_target]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        width = int(counts.max(initial=0))
        added = np.full((len(targets), width), -1)
        added[np.repeat(np.arange(len(targets)), counts), np.arange(len(to)) - np.repeat(first, counts)] = back
        fits = degrees[targets] + counts <= 2 * DEGREE
        for target, new, number in zip(targets[fits], added[fits], counts[fits], strict=True):
            edges[target, degrees[target] : degrees[target] + number] = new[:number]
        degrees[targets[fits]] += counts[fits]
        full = targets[~fits]
        for start in range(0, len(full), _BATCH):
            part = full[start : start + _BATCH]
            edges[part, :DEGREE] = robust_prune(vectors, part, np.hstack([edges[part], added[~fits][start : start + _BATCH]]))
            edges[part, DEGREE:] = -1
            degrees[part] = DEGREE
        done += len(rows)
    return edges, entry


def build_shards(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Build and store a graph for each shard of about ``SHARD`` vectors.

    Equal vectors are one node. Each row of the result is a shard: its vectors, ids and
    edges as bytes. Vectors of different length are in different shards.
    """
    rows = usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0))
    shards = rows.withColumn("size", F.size("vector")).groupBy("size", block_of(rows.count(), SHARD).alias("shard"))
    names = ("ids", "rows", "node_of", "edges")
    schema = pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("entry", pa.int64()), *[(n, pa.binary()) for n in names]])

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids = table.column("vec_id").to_numpy()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        nodes, node_of = np.unique(matrix + 0.0, axis=0, return_inverse=True)  # -0.0 becomes 0.0
        edges, entry = build_graph(nodes.astype(np.float32))
        parts = [ids, matrix, node_of.astype(np.int64).ravel(), edges.astype(np.int64)]
        return pa.Table.from_pylist([{"size": key[0].as_py(), "shard": key[1].as_py(), "entry": entry} | dict(zip(names, (p.tobytes() for p in parts), strict=True))], schema)

    ddl = "size int, shard int, entry long, " + ", ".join(f"{n} binary" for n in names)
    stored = fresh_root(spark, "neighbour-graph")
    shards.applyInArrow(build, ddl).write.parquet(stored)
    return spark.read.parquet(stored)


def search_shard(shard: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Each query's ``k`` nearest of a shard as (query, id, distance), ties to the smaller id."""
    ids, node_of = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["node_of"], np.int64)
    rows, edges = np.frombuffer(shard["rows"], np.float64).reshape(len(ids), -1), np.frombuffer(shard["edges"], np.int64).reshape(-1, 2 * DEGREE)
    members = np.argsort(node_of, kind="stable")  # within a node, ids ascend
    starts = np.searchsorted(node_of[members], np.arange(len(edges)))
    nodes = rows[members[starts[:-1]]].astype(np.float32)
    found = []
    for start in range(0, len(queries), _BATCH):
        part, part_ids = queries[start : start + _BATCH], query_ids[start : start + _BATCH]
        near, far = beam_search(nodes, edges, shard["entry"], part.astype(np.float32), SEARCH_BEAM)
        order = np.argsort(far, axis=1)[:, : 2 * k + 1]  # some more, since exact distances may order them anew
        near = np.take_along_axis(near, order, axis=1)
        for query, vector, places in zip(part_ids.tolist(), part, near, strict=True):
            rows_of = np.concatenate([members[starts[n] : min(starts[n + 1], starts[n] + k + 1)] for n in places if n >= 0])
            rows_of = rows_of[ids[rows_of] != query]
            distance = np.sqrt(((rows[rows_of] - vector) ** 2).sum(axis=1))
            best = np.lexsort([ids[rows_of], distance])[:k]
            found += zip([query] * len(best), ids[rows_of[best]].tolist(), distance[best].tolist(), strict=True)
    return found


def search_neighbours(shards: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``queries`` has ``vec_id`` and ``embedding``; a vector with the query's id isn't its
    result. Queries whose vector is null, zero or not finite have none. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance), ties to the smaller id.
    """
    asked = usable_vectors(queries).where(F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))
    count = asked.count()
    blocks = max(1, -(-count // QUERY_BLOCK))
    asked = asked.withColumn("block", block_of(count, QUERY_BLOCK)).join(shards.select("size", "shard"), "size")
    held = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    held = held.toDF(*held.columns)  # its columns apart from those joined above
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids = left.column("vec_id").to_numpy()
        matrix = left.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = search_shard(right.to_pylist()[0], ids, matrix, k)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True) if found else ([], [], []), schema, strict=True)], schema=schema)

    keys = ("size", "shard", "block")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    return best_ranks(found, k, F.asc("score"), F.asc("vec_id")).select("query_id", "rank", "vec_id", "score")
