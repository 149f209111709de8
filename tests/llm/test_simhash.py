import itertools
import os
import random

import pytest
import xxhash

from cleanstar.llm import runs, simhash
from cleanstar.llm.components import connected_components
from cleanstar.sources.tables import read_table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in prints}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_equal_comparing_all_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    texts = {r.doc_id: r.text for r in read_table(spark, path, "documents").select("doc_id", "text").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    components = plain_components(prints)
    rows = runs.near_duplicates(spark, path).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{p:016x}", components[i]) for i, p in prints.items()}


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_links_connect_every_near_pair(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that crowded keys are split
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(5)] + [0]
    prints = {i: centres[i % 6] ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(6))) for i in range(400)}
    prints = {i: p & (1 << 64) - 1 for p, i in {p: i for i, p in prints.items()}.items()}
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "node long, bits long")
    links = simhash.near_links(rows, distance)
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {i: found.get(i, i) for i in prints} == {i: root(i) for i in prints}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {r.component for r in connected_components(spark, links).collect()} == {0}
    assert connected_components(spark, links.limit(0)).count() == 0


def test_nulls_repeats_and_empty_tables(spark, documents):
    long = "some words that are said once in a while " * 2000
    docs = documents([None, "", "a b c d e", "A b c d e", long, long, "other text is here", "other text is here"], ids=[1, 2, 3, 4, 5, 5, None, 9])
    rows = simhash.group_near_duplicates(spark, docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5), (9, 9)]
    kept = simhash.keep_one_of_each_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 9]
    assert simhash.group_near_duplicates(spark, docs.limit(0)).count() == 0
