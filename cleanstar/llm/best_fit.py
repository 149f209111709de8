"""Best-fit decreasing for whole documents.

Documents are kept whole where a window can hold them; only longer ones are cut. The
pieces are dealt to groups of bounded size. In each group the longest piece goes first,
each to the open window that it fills best, which a segment tree over the remaining
capacities finds in a logarithmic number of steps. A group wastes at most about one
window, so more groups cost next to nothing, and any number of them run side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.llm.batches import small_batches, texts_of
from cleanstar.llm.packing import TextEncoder
from cleanstar.sources.tables import fresh_root

#: Pieces that are packed together, on average; they take a few megabytes.
GROUP_PIECES = 100_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, sequence_id long, offset long"


class RemainingCapacities:
    """Open windows by what they can still take.

    Leaf ``c`` of the tree holds ``c`` while some open window has exactly that much room,
    and an inner node the least value below it.
    """

    def __init__(self, capacity: int):
        self._none = capacity + 1
        self._leaves = capacity + 1
        self._least = [self._none] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        if len(self._windows[room]) == 1:
            self._set(room, room)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room for ``length``, and that room."""
        least, low, high = self._none, length + self._leaves, 2 * self._leaves
        while low < high:
            if low & 1:
                least = min(least, self._least[low])
                low += 1
            if high & 1:
                high -= 1
                least = min(least, self._least[high])
            low, high = low >> 1, high >> 1
        if least == self._none:
            return None
        window = self._windows[least].pop()
        if not self._windows[least]:
            self._set(least, self._none)
        return window, least

    def _set(self, room: int, value: int) -> None:
        node = room + self._leaves
        self._least[node] = value
        while node > 1:
            node >>= 1
            self._least[node] = min(self._least[2 * node], self._least[2 * node + 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each length and its offset there. ``lengths`` fall; none exceeds ``capacity``."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, used = RemainingCapacities(capacity), 0
    for i, length in enumerate(lengths.tolist()):
        window, room = rooms.take_tightest(length) or (used, capacity)
        used = max(used, window + 1)
        windows[i], offsets[i] = window, capacity - room
        if room > length:
            rooms.put(window, room - length)
    return windows, offsets


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """A row for each piece of each document: its ids, then ``end_id``, cut only where they exceed ``capacity``.

    Counted from the end, all pieces are full; the first takes what is left.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        for batch in small_batches(batches, 500):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                ids = np.array([*encoder.encode(text), end_id], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, _PIECE)


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset``. ``pieces`` is read twice, so pass a stored table.

    Pieces are dealt to groups by their place in the table, so no document, however often
    it repeats, can fill a group.
    """
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        # The order is complete, so a group that runs again packs the same way.
        order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]
        group = group.drop_columns("__group").sort_by(order)
        windows, offsets = best_fit_decreasing(group.column("length").to_numpy(), capacity)
        first = key[0].as_py() << 32
        return group.append_column("sequence_id", pa.array(windows + first)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("__group").applyInArrow(pack, _PLACED)


def pack_whole_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Pack tokenized documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Returns a row per
    piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``. A null or empty
    text is one piece that holds only ``end_id``. Equal rows are packed one by one, a null
    ``doc_id`` is a document like any other, and an empty table gives no rows.
    """
    stored = fresh_root(spark, "whole-documents")
    cut_documents(docs, tokenizer_path, capacity, end_id).write.parquet(stored)
    return pack_pieces(spark.read.parquet(stored), capacity, group_pieces)
