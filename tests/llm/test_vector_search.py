import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanstar.llm import ann, runs, topk
from cleanstar.sources.tables import read_table


def usable(spark, folder):
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    kept = sorted((r.vec_id, r.embedding) for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding))
    return np.array([i for i, _ in kept]), np.array([v for _, v in kept], float)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_top_k_equals_comparing_all(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    ids, rows = usable(spark, path)
    numbers = np.floor(rows * 64).astype(int)
    expected = set()
    for query in np.flatnonzero(ids % 20 == 0):
        scores = numbers @ numbers[query]
        best = [i for i in np.lexsort([ids, -scores]) if i != query][:20]
        expected |= {(ids[query], rank + 1, ids[i], scores[i]) for rank, i in enumerate(best)}
    assert {tuple(r) for r in runs.top_inner_products(spark, path).collect()} == expected


def test_found_neighbours_are_the_nearest(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    ids, rows = usable(spark, path)
    found = runs.nearest_vectors(spark, path).collect()
    exact, place = set(), {i: p for p, i in enumerate(ids)}
    for query in np.flatnonzero(ids % 100 == 0):
        distances = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        exact |= {(ids[query], ids[i]) for i in [i for i in np.lexsort([ids, distances]) if i != query][:10]}
    assert len(found) == len(exact)
    assert len(exact & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(exact)
    for r in found:
        assert r.score == pytest.approx(np.sqrt(((rows[place[r.query_id]] - rows[place[r.vec_id]]) ** 2).sum()), rel=1e-12)


ROWS = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
        (6, [float("inf"), 1.0]), (7, []), (None, [1.0, 1.0]), (8, [0.5, 2.0]), (9, [1.0, 1.0, 1.0]), *((i, [3.0, 3.0]) for i in range(10, 60))]


def test_odd_vectors_ties_and_empty_tables(spark):
    vectors = spark.createDataFrame(ROWS, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    exact = topk.search_top_k(vectors, F.col("vec_id") == 0, k=3).collect()
    assert [(r.rank, r.vec_id, r.score) for r in exact] == [(1, 10, 64 * 192), (2, 11, 64 * 192), (3, 12, 64 * 192)]
    near = ann.search_neighbours(ann.build_shards(spark, vectors), vectors.where("vec_id in (0, 2, 3, 9, 12)"), k=3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in near) == [(0, 1, 1), (0, 2, 8), (0, 3, 10), (12, 1, 10), (12, 2, 11), (12, 3, 13)]
    none = vectors.limit(0)
    assert topk.search_top_k(none, F.col("vec_id") == 0).count() == 0
    assert ann.search_neighbours(ann.build_shards(spark, none), none).count() == 0


def test_recall_of_one_full_shard():
    draw = np.random.default_rng(5)
    rows = np.unique(draw.normal(size=(6000, 64)).astype(np.float32), axis=0)
    edges, entry = ann.build_graph(rows)
    queries = draw.normal(size=(100, 64)).astype(np.float32)
    nodes, far = ann.beam_search(rows, edges, entry, queries, ann.SEARCH_BEAM)
    hits = 0
    for query, found, distance in zip(queries, nodes, far, strict=True):
        nearest = set(np.argsort(((rows - query) ** 2).sum(axis=1))[:10])
        hits += len(nearest & set(found[np.argsort(distance)[:10]]))
    assert hits >= 900
