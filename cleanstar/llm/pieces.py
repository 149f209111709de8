"""SentencePiece encoding of whole texts with work shared between words.

A text is cut into marked words: the space sign and the letters after it. The distinct
words of a batch are sorted, which is a depth-first walk through their trie, and encoded
by a forward pass over prefixes whose states a word takes over from the one before it, as
far as both begin alike.

The state of a prefix is the last piece of its encoding. For a vocabulary of ranked
merges (byte-pair encoding) this piece is unique: it is the one that stays apart from the
last piece of the prefix before it. Best sums of scores, as for a unigram vocabulary,
would give other pieces than the model's own library does.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.llm.batches import small_batches, texts_of

SPACE = "▁"
#: Words of which a Python worker remembers the ids before it starts afresh.
REMEMBERED_WORDS = 1_200_000
_MARKED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceEncoder:
    """Encodes and decodes with a SentencePiece byte-pair model that has byte pieces.

    The model must neither rewrite its input nor hold pieces that join two words.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
        plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._ids = {model.id_to_piece(i): i for i in plain}
        self._packed = {piece: i.to_bytes(4, "little") for piece, i in self._ids.items()}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._longest = max(map(len, self._ids))
        self._text = [b""] * len(numbers)
        for piece, i in self._ids.items():
            self._text[i] = piece.replace(SPACE, " ").encode()
        for value, i in self._bytes.items():
            self._text[i] = bytes([value])
        self._stays_apart = lru_cache(1 << 20)(self._merges_to_pair)
        self._known: dict[str, bytes] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbours by rank, the first of equals first."""
        while len(symbols) > 1:
            score, place = max(
                (self._scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False))
            )
            if score == -np.inf:
                break
            symbols[-place : 2 - place] = [symbols[-place] + symbols[1 - place]]
        return symbols

    def _merges_to_pair(self, left: str, right: str) -> bool:
        return self._merge([*left, *right]) == ([left, right] if left else [right])

    def _ids_of(self, piece: str) -> bytes:
        known = self._packed.get(piece)
        return known or b"".join(self._bytes[b].to_bytes(4, "little") for b in piece.encode())

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are new, in one walk through their trie."""
        new = set(words)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known = {word: self._known[word] for word in new if word in self._known}
        before, last = "", [""]  # last[n]: the last piece of the first n characters
        known, ids, longest, stays_apart = self._known, self._ids, self._longest, self._stays_apart
        for word in sorted(SPACE + word for word in new.difference(known)):
            del last[len(commonprefix((before, word))) + 1 :]
            for end in range(len(last), len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if (piece in ids or start == end - 1) and stays_apart(last[start], piece):
                        last.append(piece)
                        break
                else:
                    raise ValueError(f"the vocabulary has no encoding for {word[:end]!r}")
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            known[word[1:]] = b"".join(map(self._ids_of, reversed(pieces)))
            before = word

    @staticmethod
    def marked_words(text: str) -> list[str]:
        """The words of a text; each stands for itself with a space sign before it."""
        if not text:
            return []
        if text[0] != " " and "  " not in text and SPACE not in text:
            return text.split(" ")
        return [word[1:] for word in _MARKED_WORD.findall(SPACE + text.replace(" ", SPACE))]

    def encode(self, words: list[str]) -> bytes:
        """The ids of learned words as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self._known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids; space signs in the original text have become spaces."""
        text = b"".join(map(self._text.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def _worker_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, which serves one task after the other."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns a row per row of ``docs``: ``doc_id``, ``n_pieces``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``round_trip`` (whether decoding gives the
    text back) and, if kept, the ``ids`` in that form. A null text is empty and has no
    pieces; repeated rows stay; other columns are ignored.
    """
    fields = [("doc_id", pa.int64()), ("n_pieces", pa.int64()), ("ids_crc32", pa.int64()), ("round_trip", pa.bool_()), ("ids", pa.binary())]
    schema = pa.schema(fields if keep_ids else fields[:-1])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model_path)
        for batch in small_batches(batches, 1000):
            texts = texts_of(batch)
            words = [encoder.marked_words(text) for text in texts]
            encoder.learn(chain.from_iterable(words))
            ids = [encoder.encode(w) for w in words]
            same = [encoder.decode(i) == text.replace(SPACE, " ") for i, text in zip(ids, texts, strict=True)]
            columns = [batch.column("doc_id"), [len(i) // 4 for i in ids], [zlib.crc32(i) for i in ids], same, ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, schema, strict=False)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_pieces long, ids_crc32 long, round_trip boolean" + (", ids binary" if keep_ids else ""))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of encoded rows (``doc_id`` and ``ids``); null ids are an empty text."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model_path)
        for batch in small_batches(batches, 1000):
            texts = [encoder.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
