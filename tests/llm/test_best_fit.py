import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cleanstar.llm import best_fit, runs
from cleanstar.llm.batches import tokenizer_file
from cleanstar.sources.tables import read_table

PATH = tokenizer_file("byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_windows_equal_a_plain_search(lengths):
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    windows, offsets = best_fit.best_fit_decreasing(lengths, 20)
    rooms = {}
    for length, window, offset in zip(lengths.tolist(), windows.tolist(), offsets.tolist(), strict=True):
        tightest = min((room for room in rooms.values() if room >= length), default=None)
        assert rooms.get(window) == tightest
        room = rooms.get(window, 20)
        assert offset == 20 - room
        rooms[window] = room - length


def gapless(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_whole_documents_come_back(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
    rows = runs.packed_whole_documents(spark, folder).collect()
    assert gapless(rows, 2048) <= 1 + 1.002 * sum(r.length for r in rows) / 2048
    library, pieces = Tokenizer.from_file(PATH), {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, parts in pieces.items():
        ids = np.array([*library.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4")
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(-(-len(ids) // 2048)))
        assert all(r.length == 2048 for r in parts[1:])
        ends = np.cumsum([r.length for r in parts]).tolist()
        assert [r.start for r in parts] == [0, *ends[:-1]] and ends[-1] == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in parts)


def test_odd_rows_and_many_groups(spark, documents):
    docs = documents([None, "", *["same"] * 50, "word " * 30], ids=[None, 2, *[3] * 50, 5])
    rows = best_fit.pack_whole_documents(spark, docs, PATH, capacity=8, group_pieces=10).collect()
    gapless(rows, 8)
    assert len({r.sequence_id >> 32 for r in rows}) > 3
    assert sum(r.length for r in rows) == 1 + 1 + 50 * 2 + 32
    assert best_fit.pack_whole_documents(spark, docs.limit(0), PATH).count() == 0
