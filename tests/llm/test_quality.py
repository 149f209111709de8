import os

import numpy as np

from cleanstar.llm import quality, runs
from cleanstar.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in read_table(spark, path, "labels").collect()}
    scored = runs.quality_scores(spark, path).collect()
    held_out = [(r.score, r.predicted, labels[r.doc_id]) for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([s for s, _, q in held_out if q == label] for label in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.95
    assert np.mean([p for _, p, q in held_out if q == 1]) > 0.98
    assert np.mean([p == q for _, p, q in held_out]) > 0.95


def test_learning_separates_and_ignores_unlabelled(spark, documents):
    texts = ["plain words of a text", "### $$$ ###", None, ""] * 20
    docs = documents(texts)
    labels = spark.createDataFrame([(i, None if i % 4 > 1 else 1 - i % 4) for i in range(80)], "doc_id long, quality int")
    weights = quality.train_quality_model(docs, labels)
    rows = quality.score_quality(docs, weights).collect()
    scores = {r.text: r.score for r in rows}
    assert len(rows) == 80 and scores["plain words of a text"] > 0.7 > 0.3 > scores["### $$$ ###"]
    assert 0 <= scores[None] == scores[""] <= 1
    assert not quality.train_quality_model(docs, labels.limit(0)).any()
    assert quality.score_quality(docs.limit(0), weights).columns == docs.columns
