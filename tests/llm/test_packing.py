import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cleanstar.llm import packing, runs
from cleanstar.llm.batches import tokenizer_file
from cleanstar.sources.tables import read_table

PATH = tokenizer_file("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = packing.byte_level_encoder(PATH)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_ids_equal_the_library(text):
    assert ENCODER.encode(text, allowed_special="all") == LIBRARY.encode(text, add_special_tokens=False).ids


def test_special_strings_are_special_tokens():
    text = "a  <|endoftext|> b\n\n c's"
    assert ENCODER.encode(text, allowed_special="all") == LIBRARY.encode(text, add_special_tokens=False).ids


def test_very_long_runs_of_one_character():
    encoder = packing.TextEncoder(PATH)
    for text in (" " * 1_100_000 + "x", "a\n" + "\n" * 1_100_000, "^" * 1_100_000):
        assert encoder.encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def best_fit_decreasing(lengths, capacity):
    """Sums of windows, one piece after the other."""
    left = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(left) if room >= length]
        if fitting:
            left[min(fitting, key=left.__getitem__)] -= length
        else:
            left.append(capacity - length)
    return sorted(left)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_equals_packing_one_by_one(lengths):
    pieces = {n: lengths.count(n) for n in set(lengths)}
    windows = {}
    plan = packing.plan_windows(pieces, 20).tolist()
    for place, (length, rank, first, offset) in enumerate(plan):
        following = plan[place + 1] if place + 1 < len(plan) and plan[place + 1][0] == length else None
        for i in range((following[1] if following else pieces[length]) - rank):
            windows.setdefault(first + i, []).append((offset, length))
    for parts in windows.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
    assert sorted(20 - sum(n for _, n in parts) for parts in windows.values()) == best_fit_decreasing(lengths, 20)


def check_sequences(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences


def test_whole_documents_come_back(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
    rows = runs.packed_documents(spark, folder).collect()
    sequences = check_sequences(rows, 2048)
    assert len(sequences) <= 1 + 1.02 * sum(r.length for r in rows) / 2048
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, parts in pieces.items():
        ids = np.array([*LIBRARY.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_nulls_repeats_and_empty_tables(spark, documents):
    docs = documents([None, "", "same", "same", "word " * 30], ids=[None, 2, 3, 3, 5])
    rows = packing.pack_documents(spark, docs, PATH, capacity=8, keep_ids=True).collect()
    check_sequences(rows, 8)
    assert sum(r.length for r in rows) == 1 + 1 + 2 + 2 + 32
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert packing.pack_documents(spark, docs.limit(0), PATH).count() == 0
