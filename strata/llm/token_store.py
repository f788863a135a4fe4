"""Compact files of token ids with quick access to single documents.

Each document's ids are compressed on their own with a zstandard dictionary that all of them
share. Blocks of neighbouring documents hold the compressed frames in a row, with the
dictionary's hash and the byte offset of each frame, so reading one short document
decompresses that frame only. A store is a folder with three Parquet tables: ``blocks``,
``parts`` (ids before each range of documents) and ``dictionary``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import encoder, read_definition, token_ids

END_ID = 2
DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCUMENTS = 1_000
DICTIONARY_SAMPLE_IDS = 4_096
BLOCK_BYTES = 256 << 10
LEVEL = 3

BLOCKS = (
    "part long, start long, first_doc_id long, last_doc_id long, dictionary_hash string, id_bytes int, "
    "doc_ids array<long>, lengths array<long>, offsets array<long>, frames binary"
)


def _train_dictionary(documents: DataFrame, tokenizer_path: str, id_type: str) -> bytes:
    """A dictionary from the first ids of a bounded sample of documents; empty if there is too little to learn from."""
    count = documents.count()
    share = DICTIONARY_DOCUMENTS / max(count, 1)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    ids = token_ids(documents.sparkSession, F.col("text"), tokenizer_path)
    sample = documents.where(drawn < share).select(F.substring(ids, 1, 4 * DICTIONARY_SAMPLE_IDS).alias("ids"))
    samples = [np.frombuffer(row.ids, "<u4").astype(id_type).tobytes() for row in sample.collect() if row.ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


@lru_cache(4)
def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def write_token_store(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, add ``end_id`` and write the ids to ``folder`` in ascending order of ``doc_id``.

    Reads the columns ``doc_id`` and ``text``; null texts hold the end id alone, null ids
    come first, and rows with equal ids stay apart. ``folder`` must not exist yet.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    definition = read_definition(tokenizer_path)
    id_type = "<u2" if max(end_id, encoder(definition).largest_id) < 1 << 16 else "<u4"
    trained = _train_dictionary(documents, tokenizer_path, id_type)
    dictionary_hash = hashlib.sha256(trained).hexdigest()
    shipped = spark.sparkContext.broadcast((definition, trained))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shared = shipped.value
        own = encoder(tokenizer)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(shared) if shared else None)
        part, start, held = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        lengths: list[int] = []
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])[:-1]
            known = [x for x in names if x is not None]
            row = {
                "part": part, "start": start, "first_doc_id": min(known, default=None),
                "last_doc_id": max(known, default=None), "dictionary_hash": dictionary_hash,
                "id_bytes": int(id_type[-1]), "doc_ids": names, "lengths": lengths,
                "offsets": offsets.tolist(), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            texts = (text for first in range(0, len(batch), 256) for text in own.encode(batch["text"][first : first + 256].to_pylist()))
            for name, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                array = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(id_type)
                names.append(name)
                lengths.append(len(array))
                frames.append(compressor.compress(array.tobytes()))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    start, held = start + sum(lengths), 0
                    names, lengths, frames = [], [], []
        if names:
            yield block()

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")
    spark.createDataFrame([(dictionary_hash, trained)], "hash string, data binary").write.parquet(f"{folder}/dictionary")
    last = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, x: total + x)
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.max(F.col("start") + last).alias("ids"))
    before, total = [], 0
    for row in sorted(sizes.collect()):
        before.append((row.part, total))
        total += row.ids
    spark.createDataFrame(before, "part long, before long").write.parquet(f"{folder}/parts")


def read_token_store(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit. With ``doc_ids``, only blocks whose range holds one of
    them are read, and only their frames are decompressed.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        near = [(F.col("first_doc_id") <= x) & (F.col("last_doc_id") >= x) for x in sorted(wanted)]
        blocks = blocks.where(F.array_contains(F.array(*near), True) if near else F.lit(False))
    dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    shipped = spark.sparkContext.broadcast((dictionary.hash, bytes(dictionary.data)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data = shipped.value
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(data) if data else None)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row] for c in batch.schema.names}
                if block["dictionary_hash"].as_py() != name:
                    raise ValueError("a block was compressed with another dictionary")
                frames = memoryview(block["frames"].as_buffer())
                offsets = [*block["offsets"].as_py(), len(frames)]
                lengths = block["lengths"].as_py()
                starts = (np.cumsum([0, *lengths])[:-1] + block["before"].as_py() + block["start"].as_py()).tolist()
                found: list[tuple] = []
                for k, doc_id in enumerate(block["doc_ids"].as_py()):
                    if wanted is None or doc_id in wanted:
                        ids = decompressor.decompress(frames[offsets[k] : offsets[k + 1]])
                        ids = np.frombuffer(ids, f"<u{block['id_bytes'].as_py()}").astype("<u4")
                        found.append((doc_id, starts[k], len(ids), ids.tobytes()))
                columns = zip(*found, strict=True) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, DOCUMENT_SCHEMA.types, strict=True)], schema=DOCUMENT_SCHEMA
                )

    placed = blocks.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int64()), ("start", pa.int64()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64()),
        ("dictionary_hash", pa.string()), ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
    ]
)
DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)
