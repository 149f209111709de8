import os
import re
from unicodedata import is_normalized, normalize

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cleanstar.llm import runs, token_counts
from cleanstar.llm.batches import tokenizer_file
from cleanstar.sources.tables import read_table

PATH = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = token_counts.PrefixTokenCounter(PATH)
ODD = ["", " ", "it's <|endoftext|> 12", "a\x1cb\x1f c", "é ́x", "  wide　space\xa0s", "ΑΣ ΑΣ.", "x" * 3000, "İI ﬁ", "​ a"]


def count(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


def total(text):
    words = COUNTER.words(text)
    COUNTER.learn([words])
    counts = COUNTER.at_word_ends(words)
    return int(counts[-1]) if len(counts) else 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_counts_equal_the_library(text):
    assert total(text) == count(text)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_equal_the_library(text):
    assert total(text) == count(text)


def test_every_prefix_and_truncation(spark, documents):
    text = "Some wonderful words, 1234 unbelievable-things!  End"
    row = token_counts.count_prefix_tokens(documents([text]), PATH, budget=9, keep_counts=True).first()
    words = text.split()
    assert list(row.prefix_tokens) == [count(" ".join(words[: i + 1])) for i in range(len(words))]
    assert row.over_limit
    fitting = max(end for end in range(len(text) + 1) if count(text[:end]) <= 9)
    assert text[: row.fitting_chars].rstrip() == text[:fitting].rstrip()


@pytest.mark.parametrize("text", ["unbelievable-things'll1234!!'re" * 12, "汉字分词很有趣，สวัสดีครับ" * 20, "QmFzZTY0+/x9Zw==" * 20, "é😀naïve" * 40])
def test_counts_inside_a_long_word_equal_the_library(text):
    COUNTER.longest_prefix(text, np.array([count(text)]), 5)
    assert COUNTER._counts_inside(text) == [count(text[:end]) for end in range(1, len(text) + 1)]


def cut_places(text):
    """Ends of prefixes that part no special token, and no accent from the letter it is composed with."""
    parts = [m.span() for token in ("<|startoftext|>", "<|endoftext|>") for m in re.finditer(re.escape(token), text)]
    composed = normalize("NFC", text)
    return [e for e in range(1, len(text) + 1) if composed == normalize("NFC", text[:e]) + normalize("NFC", text[e:]) and not any(a < e < b for a, b in parts)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["e\u0301", "o\u0323\u0302", "\u0301", "a", "Z", "\u0130", "\u1112\u1161\u11ab", "<|endoftext|>", "'re", "7", "!", "\u0e31", "\u212b"]), max_size=30))
def test_counts_inside_words_with_separate_accents_equal_the_library(parts):
    text = "".join(parts)
    found = {end: n for end, n in enumerate(COUNTER._counts_inside(text), 1) if n is not None}
    assert found == {end: count(text[:end]) for end in found}
    if is_normalized("NFC", text):
        assert list(found) == cut_places(text)
    assert set(found) <= set(cut_places(text)) and (not text or len(text) in found)


@pytest.mark.parametrize("letters", ["e\u0301", "x\u0303o\u0302", "a" + "\u0301" * 5000])
def test_unbroken_text_with_separate_accents(documents, letters):
    text = (letters * 1_000_000)[:1_000_000]
    row = token_counts.count_prefix_tokens(documents([text]), PATH, 2048).first()
    assert row.over_limit
    assert count(text[: row.fitting_chars]) <= 2048


def test_unbroken_text_of_a_million_characters(documents):
    text = ("QmFzZTY0IGlzIG5vdCB0ZXh0" * 42_000)[:1_000_000]
    row = token_counts.count_prefix_tokens(documents([text]), PATH, 2048).first()
    assert row.over_limit
    assert count(text[: row.fitting_chars]) <= 2048
    assert all(count(text[: row.fitting_chars + more]) > 2048 for more in range(1, 40))


def test_nulls_repeats_and_empty_tables(spark, documents):
    docs = documents([None, "", "two words", "two words"], ids=[1, None, 3, 3])
    rows = token_counts.count_prefix_tokens(docs, PATH, 2048).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == [(0, 0, 0), (1, 0, 0), (3, 9, 2), (3, 9, 2)]
    assert token_counts.count_prefix_tokens(docs.limit(0), PATH, 2048).count() == 0


def test_documents_equal_the_library(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
    for row in runs.document_tokens(spark, folder).collect():
        assert row.n_tokens == count(texts[row.doc_id])
        assert row.n_bytes == len(texts[row.doc_id].encode())
