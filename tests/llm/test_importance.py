import hashlib
import math
import os
import re
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cleanstar.llm import importance, runs
from cleanstar.sources.tables import read_table

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_words(text):
    assert importance.features_of(text, 1) == [w.encode() for w in plain_words(text)]


def test_runs_of_words():
    assert importance.features_of("A b, c", 3) == [b"a", b"b", b"c", b"a b", b"b c", b"a b c"]


def plain_resample(docs, target):
    """The same draw in plain Python: a full sort instead of a search for the cutoff."""
    words = {i: plain_words(t) for i, t in docs.items()}
    found, wanted = (Counter(zlib.crc32(w.encode()) % 10_000 for t in texts for w in t) for texts in (words.values(), map(plain_words, target)))
    n_found, n_wanted = found.total() + 10_000, wanted.total() + 10_000
    rows = {}
    for i, text in words.items():
        buckets = [zlib.crc32(w.encode()) % 10_000 for w in text]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n_found / ((found[b] + 1) * n_wanted))) for b in buckets]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(text), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: place for place, i in enumerate(order[: len(order) // 10], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_draw_equals_a_full_sort(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    target = [r.text for r in read_table(spark, folder, "benchmark").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in runs.resampled_documents(spark, folder).collect()}
    assert found == plain_resample(docs, target)


def test_keys_with_many_ties(spark):
    keys = spark.range(0, 3000, numPartitions=5).select((F.col("id") % 3).alias("a"), (F.col("id") * 37 % 100).alias("b"))
    ordered = sorted(tuple(r) for r in keys.collect())
    for place in (1, 2, 999, 1500, 3000):
        assert importance.select_key(spark, keys, place) == ordered[place - 1]


@settings(max_examples=200)
@given(st.lists(st.lists(st.integers(0, 50), min_size=1, max_size=9), min_size=1, max_size=9))
def test_pivot_leaves_a_quarter_on_either_side(parts):
    medians = [((sorted(p)[(len(p) - 1) // 2], 0), len(p)) for p in parts]
    pivot, everything = importance.weighted_median(medians)[0], [x for p in parts for x in p]
    assert 4 * sum(x <= pivot for x in everything) >= len(everything)
    assert 4 * sum(x >= pivot for x in everything) >= len(everything)


def test_odd_documents(spark, documents):
    long_text = "one two three four five " * 5
    docs = documents([None, "", long_text, *[long_text] * 29, "short"], ids=[None, 2, None, *[7] * 29, 8])
    rows = importance.resample(spark, docs, documents([long_text])).collect()
    assert len(rows) == 33
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert importance.resample(spark, docs, docs.limit(0)).count() == 33
    assert importance.resample(spark, docs.limit(0), docs).count() == 0
