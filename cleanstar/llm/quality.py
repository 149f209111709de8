"""A text quality classifier: hashed word n-grams, logistic regression.

Words and runs of symbols are hashed together with their successor into a fixed
number of weights. The weights are learned follow-the-regularised-leader, one
document at a time, in several groups of labelled documents side by side, and then
averaged. A score is the logistic function of a sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cleanstar.llm.batches import small_batches, texts_of

WEIGHTS = 1 << 18
#: Labelled documents that training reads at most, and groups that learn side by side.
TRAINING_DOCUMENTS = 12_000
TRAINING_GROUPS = 4

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_MASK = np.uint64(WEIGHTS - 1)


class NgramHasher:
    """Hashed counts of the words and word pairs of whole texts.

    A word that repeats the one before it is written as a ditto mark, so that repetition
    counts whatever the word is; a word in capitals counts as such too.
    """

    def __init__(self, remembered: int = 500_000):
        self._remembered = remembered
        self._known: dict[str, int] = {}

    def _hash(self, token: str) -> int:
        if token not in self._known:
            if len(self._known) >= self._remembered:
                self._known.clear()
            self._known[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return self._known[token]

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The indices of weights, ascending, and the value of each; values have length one."""
        tokens = _TOKEN.findall(text)
        if not tokens:
            return np.zeros(1, np.int64), np.ones(1)
        words = np.fromiter(map(self._hash, tokens), np.uint64, len(tokens))
        ditto = np.flatnonzero(words[1:] == words[:-1]) + 1
        words[ditto] = np.uint64(zlib.crc32(b"ditto"))
        pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)
        indices, counts = np.unique(np.concatenate([words & _MASK, pairs & _MASK]).astype(np.int64), return_counts=True)
        values = np.sqrt(counts)
        return indices, values / np.sqrt((values**2).sum())


def learn_weights(
    examples: Iterable[tuple[np.ndarray, np.ndarray, int]],
    passes: int = 5,
    alpha: float = 4.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.0,
) -> np.ndarray:
    """Weights learned by follow-the-regularised-leader, with one rate for each weight."""
    examples = list(examples)
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2))

    for _ in range(passes):
        for indices, values, label in examples:
            w = weights(z[indices], n[indices])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            grown = n[indices] + gradient**2
            z[indices] += gradient - (np.sqrt(grown) - np.sqrt(n[indices])) / alpha * w
            n[indices] = grown
    return weights(z, n)


def train_quality_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn the weights from labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with null are left
    out). Of more than ``limit`` labelled documents, those with the least hash of their
    id are read. Without any label every weight is 0 and every score one half.
    """
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("quality")).dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = rows.withColumn("group", F.pmod(F.hash("doc_id"), F.lit(TRAINING_GROUPS)))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        hasher = NgramHasher()
        group = group.iloc[np.argsort([zlib.crc32(str(i).encode()) for i in group.doc_id], kind="stable")]
        weights = learn_weights((*hasher.features(t or ""), int(q)) for t, q in zip(group.text, group.quality, strict=True))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"index": used, "weight": weights[used]})

    learned = rows.groupBy("group").applyInPandas(learn, "index long, weight double")
    weights = np.zeros(WEIGHTS)
    # One row for each weight at most.
    for row in learned.groupBy("index").agg(F.sum("weight").alias("weight")).collect():
        weights[row["index"]] = row["weight"] / TRAINING_GROUPS
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: 0 to 1, higher for better text.

    Reads whole texts; a null text is empty. All rows and columns stay; a column that is
    already called ``score`` is replaced.
    """
    docs = docs.drop(score)
    model = weights.astype(np.float32)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, learned = NgramHasher(), model.astype(np.float64)
        for batch in small_batches(batches, 1000):
            sums = [learned[i] @ v for i, v in map(hasher.features, texts_of(batch))]
            scores = pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score])

    return docs.mapInArrow(rate, StructType([*docs.schema, StructField(score, DoubleType())]))
