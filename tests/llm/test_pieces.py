import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cleanstar.llm import pieces, runs
from cleanstar.llm.batches import tokenizer_file
from cleanstar.sources.tables import read_table

PATH = tokenizer_file("piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
ENCODER = pieces.PieceEncoder(PATH)
ODD = ["", " ", "   a  b ", "a▁b", "\x00\t\n", "<s> x </s>", "😀é\u0301", "aaaaaaaaaaaaaaa" * 20, " " * 100, "the theme themes there"]


def ids(text):
    words = ENCODER.marked_words(text)
    ENCODER.learn(words)
    data = ENCODER.encode(words)
    assert ENCODER.decode(data) == text.replace("▁", " ")
    return [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60) | st.text("aeinrst h.", max_size=60))
def test_ids_equal_the_library(text):
    assert ids(text) == LIBRARY.encode(text)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_equal_the_library(text):
    assert ids(text) == LIBRARY.encode(text)


def test_documents_equal_the_library_and_decode(spark, data_root, documents):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for row in runs.document_pieces(spark, os.path.join(data_root, "sf0.001")).collect():
        assert row.n_pieces == len(LIBRARY.encode(texts[row.doc_id])) and row.round_trip
    encoded = pieces.encode_pieces(documents([None, "a b", "a b"], ids=[1, 2, 2]), PATH, keep_ids=True)
    assert sorted((r.doc_id, r.text) for r in pieces.decode_pieces(encoded, PATH).collect()) == [(1, ""), (2, "a b"), (2, "a b")]
    assert pieces.encode_pieces(docs.limit(0), PATH).count() == 0
