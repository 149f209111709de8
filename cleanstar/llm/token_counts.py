"""Exact token counts of text prefixes.

The count of a prefix that ends with a word is the count of the prefix before that
word plus the word's own tokens, since no token spans white space. One pass over a
text therefore gives the exact count at every word end; a prefix that ends inside a
word adds the tokens of that word's part. For a long word these follow from a forward
pass: the last token of a prefix leads back to the count of a shorter one. Truncation
points and budgets are read from these counts, and a text is never encoded twice.

A text is never cut inside a special token, nor between a letter and a separate accent
that the tokenizer composes with it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.llm.batches import small_batches, texts_of

#: Words of which a task remembers the token counts before it starts afresh.
REMEMBERED_WORDS = 600_000

#: str.split also parts words at these control characters, which tokenizers take as symbols.
_INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[^{_SPACES}]+")
#: A character with the marks and Hangul vowels and finals after it, which composing may join to it.
_CLUSTER = regex.compile(r"(?s).[\p{M}\u1160-\u11ff\U00016d63-\U00016d6a]*")


def _units(text: str) -> Iterator[str]:
    """The characters of a text, but those together that composing would join or reorder."""
    if is_normalized("NFC", text):
        yield from text
        return
    for cluster in _CLUSTER.findall(text):
        yield from cluster if is_normalized("NFC", cluster) else [cluster]


#: Words up to this length are cut by encoding all their prefixes in one call.
SHORT_WORD = 256


class _MergedPrefixes:
    """Token counts of the prefixes of a run of bytes, for ranked merges with a word-end sign."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self._end = model["end_of_word_suffix"] or ""
        self._vocabulary = set(model["vocab"])
        self._ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(model["merges"])}
        self.longest = max(map(len, self._vocabulary))
        self._stays_apart = lru_cache(1 << 18)(self._merges_to_pair)

    def _merges_to_pair(self, left: str, right: str, end: str) -> bool:
        symbols = [*left, *right[:-1], right[-1] + end]
        while len(symbols) > 1:
            rank, place = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == len(self._ranks):
                break
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]
        return symbols == ([left, right + end] if left else [right + end])

    def _last_start(self, run: str, stop: int, last: list[str], end: str) -> int:
        for start in range(max(0, stop - self.longest), stop):
            piece = run[start:stop]
            if piece + end in self._vocabulary and self._stays_apart(last[start], piece, end):
                return start
        raise ValueError(f"the vocabulary has no encoding for {run[:stop][-40:]!r}")

    def counts(self, run: str, stops: Iterable[int]) -> list[int]:
        """The tokens of ``run`` up to each of the stops, as if the word ended there."""
        last, counts = [""], [0]  # of the first n bytes, where the word goes on
        for stop in range(1, len(run) + 1):
            start = self._last_start(run, stop, last, "")
            last.append(run[start:stop])
            counts.append(counts[start] + 1)
        return [counts[self._last_start(run, stop, last, self._end)] + 1 for stop in stops]


class PrefixTokenCounter:
    """Counts the tokens of prefixes as the given tokenizer does.

    The tokenizer must drop white space and never join text across it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}
        self._path = path
        self._merged: _MergedPrefixes | None = None
        self._normal = self._tokenizer.normalizer.normalize_str
        self._normal_length = lru_cache(1 << 16)(lambda unit: len(self._normal(unit)))
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")

    def _encoded_lengths(self, words: list[str]) -> list[int]:
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def words(self, text: str) -> list[str]:
        return _WORD.findall(text) if _INFORMATION_SEPARATORS.search(text) else text.split()

    def learn(self, texts_words: list[list[str]]) -> None:
        """Encode the words that are new, each once."""
        new = set(chain.from_iterable(texts_words))
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known = {word: self._known[word] for word in new if word in self._known}
        words = [word for word in new if word not in self._known]
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            self._known.update(zip(part, self._encoded_lengths(part), strict=True))

    def at_word_ends(self, words: list[str]) -> np.ndarray:
        """The count of the prefix up to the end of each word; all words must be learned."""
        return np.cumsum(np.fromiter(map(self._known.__getitem__, words), np.int64, len(words)))

    def _sections(self, word: str) -> list[str]:
        """The parts of a word between special tokens, and those tokens at the odd places."""
        return self._special.split(word)

    def _cuts(self, word: str) -> list[int]:
        """Where a word may be cut."""
        units = [[part] if place % 2 else _units(part) for place, part in enumerate(self._sections(word))]
        return list(accumulate(map(len, chain.from_iterable(units))))

    def _counts_inside(self, word: str) -> list[int | None]:
        """The count up to every character of a word; None where it may not be cut."""
        self._merged = self._merged or _MergedPrefixes(self._path)
        counts: list[int | None] = []
        for place, section in enumerate(self._sections(word)):
            before = counts[-1] if counts else 0
            if place % 2:
                counts += [*[None] * (len(section) - 1), before + 1]
            elif section:
                at, end = self._normal_counts(self._normal(section)), 0
                for unit in _units(section):
                    end += self._normal_length(unit)
                    counts += [*[None] * (len(unit) - 1), before + at[end - 1]]
        return counts

    def _normal_counts(self, plain: str) -> list[int]:
        """The count up to every character of a normalized text without special tokens."""
        counts: list[int] = []
        for run, (start, stop) in self._tokenizer.pre_tokenizer.pre_tokenize_str(plain):
            before = counts[-1] if counts else 0
            stops = np.cumsum([len(c.encode()) for c in plain[start:stop]]).tolist()
            inside = self._merged.counts(run, stops)
            if run[0] == "'" and run[1:].isalpha():  # a contraction is one only when it is whole
                inside[:-1] = range(1, len(inside))
            counts.extend(before + count for count in inside)
        return counts

    def longest_prefix(self, text: str, counts: np.ndarray, budget: int) -> int:
        """The most characters of ``text`` whose tokens fit the budget."""
        if not len(counts) or counts[-1] <= budget:
            return len(text)
        over = int(np.searchsorted(counts, budget, side="right"))
        word = next(islice(_WORD.finditer(text), over, None))
        left = budget - (int(counts[over - 1]) if over else 0)
        part = word.group()
        if len(part) > SHORT_WORD:
            # A token holds so many bytes at most; composing can join characters to fewer bytes, never to half.
            self._merged = self._merged or _MergedPrefixes(self._path)
            part = part[: 2 * (left + 1) * self._merged.longest]
            ends = enumerate(self._counts_inside(part), 1)
        else:
            cuts = self._cuts(part)
            ends = zip(cuts, self._encoded_lengths([part[:end] for end in cuts]), strict=True)
        return word.start() + max((end for end, count in ends if count is not None and count <= left), default=0)


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str, budget: int, keep_counts: bool = False) -> DataFrame:
    """Token counts and truncation points of whole texts.

    Returns one row per row of ``docs`` with ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``over_limit`` (more tokens than ``budget``) and ``fitting_chars``
    (the longest prefix, in characters, whose tokens fit the budget). With
    ``keep_counts`` the array ``prefix_tokens`` has the count at the end of every
    word. A null text is empty and has no tokens; repeated rows stay repeated; other
    columns are ignored.
    """
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_()), ("fitting_chars", pa.int64())]
    if keep_counts:
        fields.append(("prefix_tokens", pa.list_(pa.int64())))
    schema = pa.schema(fields)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixTokenCounter(tokenizer_path)
        for batch in small_batches(batches, 1000):
            texts = texts_of(batch)
            words = [counter.words(text) for text in texts]
            counter.learn(words)
            counts = [counter.at_word_ends(w) for w in words]
            totals = [int(c[-1]) if len(c) else 0 for c in counts]
            columns = [
                batch.column("doc_id"),
                pa.array([len(text.encode()) for text in texts], pa.int64()),
                pa.array(totals, pa.int64()),
                pa.array([total > budget for total in totals], pa.bool_()),
                pa.array([counter.longest_prefix(t, c, budget) for t, c in zip(texts, counts, strict=True)], pa.int64()),
            ]
            if keep_counts:
                columns.append(pa.array(counts, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ddl = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, ddl + (", prefix_tokens array<long>" if keep_counts else ""))
