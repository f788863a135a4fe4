"""Packing of documents into fixed-length windows in one pass, with a bounded number of windows open.

Each task fills its own windows while it reads: a document goes into the open window with the
smallest gap that takes it whole. If none does, its first ids fill up the fullest window, which
is then emitted, and the rest goes on. What the windows still open at the end hold is merged
across tasks, so that every window but the last few is full; those have lengths of
powers of two, and nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.memory import bound_batches
from strata.llm.ranks import saved
from strata.llm.tokens import ID_BYTES, encoder, read_definition

CAPACITY = 1024
OPEN_WINDOWS = 32
END_ID = 0
SLICE_ROWS = 256
# A task's windows are numbered from its partition number above this many bits.
WINDOW_BITS = 33

PIECES = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, left_at long"
PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("left_at", pa.int64()),
])
Piece = tuple[int | None, int, int, bytes]


class OpenWindows:
    """At most ``most`` windows that take pieces; full ones are handed out and replaced by empty ones."""

    def __init__(self, capacity: int, most: int):
        self.capacity = capacity
        self._gaps = [capacity] * most
        self._pieces: list[list[Piece]] = [[] for _ in range(most)]

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document and yield the windows that this fills."""
        tokens = len(ids) // ID_BYTES
        start = 0
        while tokens - start >= self.capacity:
            end = start + self.capacity
            yield [(doc_id, start, tokens, ids[start * ID_BYTES : end * ID_BYTES])]
            start = end
        while start < tokens:
            fitting = [gap for gap in self._gaps if gap >= tokens - start]
            gap = min(fitting or self._gaps)
            window = self._gaps.index(gap)
            end = min(start + gap, tokens)
            self._pieces[window].append((doc_id, start, tokens, ids[start * ID_BYTES : end * ID_BYTES]))
            self._gaps[window] -= end - start
            start = end
            if not self._gaps[window]:
                yield self._pieces[window]
                self._gaps[window], self._pieces[window] = self.capacity, []

    def left(self) -> list[Piece]:
        """The pieces of all windows that are not full."""
        return [piece for window in self._pieces for piece in window]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, PIECE_SCHEMA.types, strict=True)], schema=PIECE_SCHEMA)


def _filled_windows(documents: DataFrame, tokenizer_path: str, capacity: int, open_windows: int, end_id: int) -> DataFrame:
    """All pieces in their windows; those of windows left open have ``left_at``, their place among a task's leftovers."""
    bound_batches(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, windows = encoder(definition.value), OpenWindows(capacity, open_windows)
        number = TaskContext.get().partitionId() << WINDOW_BITS
        rows: list[tuple] = []
        for batch in batches:
            for first in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), own.encode(part["text"].to_pylist()), strict=True):
                    for window in windows.add(doc_id, ids + end):
                        offset = 0
                        for piece in window:
                            rows.append((*piece, number, offset, None))
                            offset += len(piece[3]) // ID_BYTES
                        number += 1
                        if len(rows) >= SLICE_ROWS:
                            yield _batch(rows)
                            rows = []
        at = 0
        for piece in windows.left():
            rows.append((*piece, None, None, at))
            at += len(piece[3]) // ID_BYTES
        if rows:
            yield _batch(rows)

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    numbered = columns.mapInArrow(fill, PIECES)
    return numbered.withColumn("part", F.spark_partition_id())


def _final_starts(total: int, capacity: int) -> list[int]:
    """Starts of the last sequences, whose lengths are the powers of two that make up what no full one takes."""
    start, rest, starts = total - total % capacity, total % capacity, []
    while rest:
        starts.append(start)
        length = 1 << (rest.bit_length() - 1)
        start, rest = start + length, rest - length
    return starts


def _merged(left: DataFrame, capacity: int) -> DataFrame:
    """Lay leftovers end to end and cut them into sequences. Only one sum for each task reaches the driver."""
    length = (F.octet_length("ids") / ID_BYTES).cast("long")
    before, total = [], 0
    for part, tokens in sorted(map(tuple, left.groupBy("part").agg(F.sum(length)).collect())):
        before.append((part, total))
        total += tokens
    shifts = left.sparkSession.createDataFrame(before, "part int, before long")
    last = F.array(*map(F.lit, _final_starts(total, capacity))).cast("array<long>")
    at, end = F.col("at"), F.col("at") + length
    placed = left.join(F.broadcast(shifts), "part").withColumn("at", F.col("before") + F.col("left_at"))
    next_full = (F.floor(at / capacity) + 1) * capacity
    cuts = F.filter(F.array_union(F.array(next_full), last), lambda x: (x > at) & (x < end))
    bounds = F.array_sort(F.concat(F.array(at), cuts, F.array(end)))
    placed = placed.withColumn("bounds", bounds)

    def piece(k: Column) -> Column:
        first, until = F.get("bounds", k), F.get("bounds", k + 1)
        full = F.floor(first / capacity) * capacity
        sequence = F.greatest(full, F.array_max(F.filter(last, lambda x: x <= first)))
        skipped = first - F.col("at")
        return F.struct(
            (F.col("start") + skipped).alias("start"),
            F.substring(F.col("ids"), (skipped * ID_BYTES + 1).cast("int"), ((until - first) * ID_BYTES).cast("int")).alias("ids"),
            (-1 - sequence).alias("sequence_id"),
            (first - sequence).alias("offset"),
        )

    pieces = F.transform(F.sequence(F.lit(0), F.size("bounds") - 2), piece)
    return placed.select("doc_id", "doc_tokens", F.inline(pieces))


def pack_windows(
    documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID
) -> DataFrame:
    """Tokenize whole texts, add ``end_id`` to each and pack the ids into sequences of ``capacity``.

    Reads ``doc_id`` and ``text`` and returns a row for each piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every row is packed, whatever its id: repeated rows and null ids too. A null or empty text is its end id
    alone. All sequences are full except the last few, whose lengths are different powers of two below
    ``capacity``. Sequences merged from leftovers have negative numbers.
    """
    filled = saved(_filled_windows(documents, tokenizer_path, capacity, open_windows, end_id), "windows")
    columns = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    full = filled.where("left_at is null").select(*columns)
    left = _merged(filled.where("left_at is not null"), capacity).select(*columns)
    length = (F.octet_length("ids") / ID_BYTES).cast("long")
    return full.unionByName(left).withColumn("length", length)
