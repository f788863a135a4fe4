"""Best-fit packing of token pieces into sequences of a fixed capacity.

Documents and gaps are matched in bulk steps, longest pieces first. Pieces of equal length
are interchangeable, and so are sequences with equal gaps, so a step matches whole classes:
it finds the successor of the length among the gaps (the smallest gap that fits), gives the
gaps to pieces by rank, and puts the sequences back under what is left of their gaps. This
is exact best-fit decreasing. The classes number at most the capacity, whatever the
corpus; the pieces themselves are ranked by a distributed range sort and take their places from
the matched ranks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.ranks import saved, with_positions
from strata.llm.tokens import FEW_REMEMBERED_WORDS, ID_BYTES, REMEMBERED_WORDS, token_ids

CAPACITY = 2048
END_ID = 0


@dataclass
class Placements:
    """Rule k holds for ranks from ``ranks[k]``: sequences from ``sequences[k]``, ``each[k]`` pieces in every one."""

    ranks: list[int] = field(default_factory=list)
    sequences: list[int] = field(default_factory=list)
    offsets: list[int] = field(default_factory=list)
    each: list[int] = field(default_factory=list)


def match_classes(counts: Mapping[int, int], capacity: int) -> Placements:
    """Match length classes to gap classes, longest first, for pieces ranked by falling length."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs (first sequence, sequences)
    sizes: list[int] = []
    rules, rank, opened = Placements(), 0, 0

    def put_back(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, sequences))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, there = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, there = capacity, opened, -(-left // (capacity // length))
                opened += there
            each = gap // length
            taken = min(left, there * each)
            full, rest = divmod(taken, each)
            rules.ranks.append(rank)
            rules.sequences.append(first)
            rules.offsets.append(capacity - gap)
            rules.each.append(each)
            put_back(gap - each * length, first, full)
            put_back(gap - rest * length, first + full, 1 if rest else 0)
            put_back(gap, first + full + bool(rest), there - full - bool(rest))
            rank, left = rank + taken, left - taken
    return rules


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Each document's token ids, then ``end_id``, cut into pieces of at most ``capacity``.

    Replaces ``text`` by ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian 32-bit). A null or empty text has one piece: the end id.
    """
    end = F.lit(end_id.to_bytes(ID_BYTES, "little"))
    ids = token_ids(documents.sparkSession, F.col("text"), tokenizer_path, remembered_words)
    kept = [c for c in documents.columns if c not in ("text", "piece", "start", "length", "ids")]
    encoded = documents.withColumn("_ids", ids).select(*kept, F.concat("_ids", end).alias("_ids"))
    size = (F.octet_length("_ids") / ID_BYTES).cast("long")

    def piece(number):
        part = F.substring(F.col("_ids"), number * (capacity * ID_BYTES) + 1, F.lit(capacity * ID_BYTES))
        return F.struct(
            number.cast("int").alias("piece"),
            (number * F.lit(capacity).cast("long")).alias("start"),
            (F.octet_length(part) / ID_BYTES).cast("long").alias("length"),
            part.alias("ids"),
        )

    numbers = F.sequence(F.lit(0), F.floor((size - 1) / capacity).cast("int"))
    return encoded.select(*kept, F.transform(numbers, piece).alias("_pieces")).select(*kept, F.inline_outer("_pieces"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are filled without holes from offset 0; columns of these names are replaced.
    Every piece is placed, repeated rows too. A length outside the range is an error.
    """
    order = [F.col("length").desc(), *(F.col(c) for c in ("doc_id", "piece") if c in pieces.columns)]
    ranked = with_positions(pieces.drop("sequence_id", "offset", "_rank"), "_rank", *order)
    counts = {row.length: row["count"] for row in ranked.groupBy("length").count().collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    found = match_classes(counts, capacity)
    rules = pieces.sparkSession.sparkContext.broadcast(
        tuple(np.array(x, np.int64) for x in (found.ranks, found.sequences, found.offsets, found.each))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        ranks, sequences, offsets, each = rules.value
        for rank, length in batches:
            rule = np.searchsorted(ranks, rank, "right") - 1
            sequence, slot = np.divmod(rank - ranks[rule], each[rule])
            yield pd.DataFrame({"sequence_id": sequences[rule] + sequence, "offset": offsets[rule] + slot * length})

    placed = ranked.withColumn("_at", place("_rank", "length"))
    return placed.select(*(c for c in ranked.columns if c != "_rank"), "_at.*")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut documents into token pieces and pack them; one row for each piece, with a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer_path, capacity)
    return pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)


def pack_with_ids(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """As ``pack_documents``, but each piece keeps its ``ids``, so that ``sequences`` can join them.

    Pieces are placed without their ids, which then travel once. Tasks remember few words, since
    this is a late step of long runs, whose processes are large already.
    """
    pieces = token_pieces(documents, tokenizer_path, capacity, remembered_words=FEW_REMEMBERED_WORDS).withColumn("_piece", F.monotonically_increasing_id())
    pieces = saved(pieces, "pieces")
    return pack(pieces.drop("ids"), capacity).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")


def sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces that still have their ``ids`` into one row of ids for each sequence."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(placed, F.lit(b""), lambda ids, x: F.concat(ids, x.ids))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
