"""Packing of tokenized documents into fixed windows.

Documents longer than a window are first cut into full windows; what is left is
packed best-fit decreasing. Only the number of pieces of each length matters for
that, so the plan is made from a histogram of at most one entry per length, however
many documents there are: a segment tree indexed by remaining capacity finds the
tightest open windows, and whole runs of equal pieces go to runs of equal windows.
Each piece then finds its window from its length and its rank among the pieces of
that length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cleanstar.llm.batches import small_batches, texts_of
from cleanstar.sources.tables import fresh_root

_GPT_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Groups into which pieces of one length are dealt to number them in parallel.
RANK_GROUPS = 1024


def byte_level_encoder(path: str):
    """An encoder for a byte-level BPE ``tokenizer.json`` whose ids follow its merge order."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    # The file writes printable bytes as themselves and the others, in order, from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_level", pat_str=_GPT_WORDS, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Ids of whole texts under a byte-level BPE ``tokenizer.json``, as the tokenizers library gives them."""

    def __init__(self, path: str):
        self._path, self._encoder = path, byte_level_encoder(path)

    def encode(self, text: str) -> list[int]:
        try:
            return self._encoder.encode(text, allowed_special="all")
        except ValueError:  # its patterns give up on white space of a million characters
            from tokenizers import Tokenizer

            return Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids


class OpenWindows:
    """Runs of open windows by remaining capacity, in a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, remaining: int, first: int, count: int) -> None:
        self._runs.setdefault(remaining, []).append((first, count))
        self._mark(remaining, True)

    def take(self, remaining: int, most: int) -> tuple[int, int] | None:
        """Up to ``most`` neighbouring windows with that capacity: the first and how many."""
        runs = self._runs.get(remaining)
        if not runs:
            return None
        first, count = runs.pop()
        if count > most:
            runs.append((first + most, count - most))
        elif not runs:
            self._mark(remaining, False)
        return first, min(count, most)

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of ``length`` or more, if there is one."""
        node = length + self._leaves
        if self._open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._open[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node + (not self._open[2 * node])
                return node - self._leaves
            node //= 2
        return None

    def _mark(self, remaining: int, is_open: bool) -> None:
        node = remaining + self._leaves
        self._open[node] = is_open
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]


def plan_windows(pieces: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``pieces`` (length to number of pieces).

    Returns rows of (length, first rank, first window, offset), sorted: pieces of that
    length from that rank on go to the windows from that one on, one each.
    """
    windows, plan, used = OpenWindows(capacity), [], 0
    for length in sorted(pieces, reverse=True):
        rank = 0
        while rank < pieces[length]:
            left = pieces[length] - rank
            remaining = windows.tightest(length) or capacity
            # A window that takes one piece is then the tightest, so it takes all it can.
            each = min(remaining // length, left)
            first, count = windows.take(remaining, left // each) or (used, left // each)
            used = max(used, first + count)
            plan += [(length, rank + i * count, first, capacity - remaining + i * length) for i in range(each)]
            rank += each * count
            if remaining > each * length:
                windows.add(remaining - each * length, first, count)
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def tokenize_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids, with ``end_id`` after them, cut into full windows and a rest.

    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` and ``ids``.
    """
    schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")] + [("ids", pa.binary())]
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        for batch in small_batches(batches, 500):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                ids = np.array([*encoder.encode(text), end_id], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``). It is read
    twice, so pass a stored table. Other columns are kept. An empty table stays empty;
    equal rows are separate pieces; a null ``doc_id`` is a document like any other.
    """
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))
    sizes = pieces.groupBy("length", group.alias("__group")).agg(F.count("*").alias("__size"))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("__base", F.coalesce(F.sum("__size").over(before), F.lit(0))).drop("__size")
    # At most one row for each length up to the capacity.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_windows(histogram, capacity)

    in_group = Window.partitionBy("length", "__group").orderBy("doc_id", "start")
    ranked = (
        pieces.withColumn("__group", group)
        .withColumn("__rank", F.row_number().over(in_group) - 1)
        .join(bases, ["length", "__group"])
        .withColumn("__rank", F.col("__rank") + F.col("__base"))
        .select(*pieces.columns, "__rank")
    )
    span = max(histogram.values(), default=0) + 1
    keys = plan[:, 0] * span + plan[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "__rank"))
            row = plan[np.searchsorted(keys, length * span + rank, side="right") - 1]
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and, with ``keep_ids``, the ``ids`` as
    little-endian unsigned 32-bit numbers. A null or empty text is one piece that holds
    only ``end_id``. The pieces are stored in the shared folder between both passes.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_path, capacity, end_id)
    stored = f"{fresh_root(spark, 'pieces')}"
    (pieces if keep_ids else pieces.drop("ids")).write.parquet(stored)
    return pack(spark, spark.read.parquet(stored), capacity)
