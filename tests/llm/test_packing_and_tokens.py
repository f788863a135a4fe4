from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import packing, tokens
from strata.llm.packing import match_classes, pack, pack_documents, sequences, token_pieces
from strata.llm.ranks import saved, with_positions
from strata.llm.token_store import read_token_store, write_token_store

# Made-up texts with odd white space, special tokens' strings, letters of several scripts and a very long word.
TEXTS = [
    "Plain words, repeated words.", "", None, "  two  spaces\n\n\nlines\ttab nbsp ", " \n ", "a<|endoftext|>b <|startoftext|>",
    "Straße ÉCOLE 数字 ΑΣ é \U0001f600!", "x" * 5000, "word " * 3000, "it's 12345 -- don't",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache
def whole_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def expected_ids(name: str, text: str | None, end: int) -> list[int]:
    return [*whole_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(3 * k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, start string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("part_chars", [1 << 20, 50])
def test_ids_equal_the_tokenizers_own(name, part_chars, monkeypatch):
    monkeypatch.setattr(tokens, "PART_CHARS", part_chars)
    encoder = tokens.WordwiseEncoder(tokens.read_definition(tokenizer_path(name)))
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS)]
        assert found == [expected_ids(name, text, 0)[:-1] for text in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_random_texts_equal_the_tokenizers_own(name):
    rng = random.Random(5)
    encoder = tokens.WordwiseEncoder(tokens.read_definition(tokenizer_path(name)))
    letters = [*map(chr, range(32, 256)), *"  \n\n''sStTrRevVmlLdD12", "<|endoftext|>", "\t", "\r", "\u0130", "\u2019", "\u0301", "\x1c", "中"]
    for k in range(3000):
        text = "".join(rng.choices(letters if k % 2 else letters[:95], k=rng.randint(0, 14)))
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == expected_ids(name, text, 0)[:-1], text


def test_few_remembered_words_give_the_same_ids():
    definition = tokens.read_definition(tokenizer_path("word_bpe_49k.json"))
    texts = [f"word{n} and again word{n % 7}, then more" for n in range(200)]
    few = tokens.WordwiseEncoder(definition, remembered_words=20)
    assert list(few.encode(texts)) == list(tokens.WordwiseEncoder(definition).encode(texts))
    assert len(few._known) < 40


def test_each_text_is_tokenized_once(documents):
    pieces = token_pieces(documents, tokenizer_path("word_bpe_49k.json"))
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_pieces_hold_all_ids_and_fill_sequences(spark, documents):
    name, capacity = "word_bpe_49k.json", 64
    pieces = saved(token_pieces(documents, tokenizer_path(name), capacity), "pieces")
    packed = pack(pieces, capacity)
    rows = packed.collect()
    for doc_id, text, _ in documents.collect():
        own = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.piece)
        ids = expected_ids(name, text, 0)
        assert [row.start for row in own] == list(range(0, len(ids), capacity))
        assert [i for row in own for i in np.frombuffer(row.ids, "<u4").tolist()] == ids
    texts = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences(packed).collect()}
    assert max(map(len, texts.values())) == capacity
    for row in rows:
        assert texts[row.sequence_id][row.offset : row.offset + row.length].tobytes() == bytes(row.ids)
    assert sum(map(len, texts.values())) == sum(row.length for row in rows)


def test_packing_is_best_fit_decreasing():
    rng = random.Random(3)
    lengths = sorted((rng.choice([rng.randint(1, 100), 37, 50]) for _ in range(3000)), reverse=True)
    gaps: list[int] = []
    opened = 0
    for length in lengths:
        at = bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else 100
        opened += at >= len(gaps) and gap == 100
        if gap > length:
            insort(gaps, gap - length)
    found = match_classes(Counter(lengths), 100)
    last = max(range(len(found.ranks)), key=lambda k: found.sequences[k])
    assert opened - 1 <= max(found.sequences) + len(lengths) and found.sequences[last] < opened
    used = Counter()
    for rank, length in enumerate(lengths):
        rule = bisect_left(found.ranks, rank + 1) - 1
        sequence, slot = divmod(rank - found.ranks[rule], found.each[rule])
        used[found.sequences[rule] + sequence] += length
        assert found.offsets[rule] + (slot + 1) * length <= 100
    assert len(used) == opened
    assert max(used.values()) <= 100


def test_repeated_pieces_and_bad_lengths(spark):
    rows = spark.createDataFrame([(1, 0, 5)] * 7 + [(None, None, 10)], "doc_id long, piece int, length long")
    packed = pack(rows, 10)
    assert packed.count() == 8
    assert packed.select("sequence_id").distinct().count() == 5
    assert pack(rows.where("false"), 10).count() == 0
    for length in (0, 11, None):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(1, 0, length)], "doc_id long, piece int, length long"), 10)


def test_pack_documents_of_an_empty_table(spark, documents):
    assert pack_documents(documents.where("false"), tokenizer_path("word_bpe_49k.json")).count() == 0
    assert packing.CAPACITY == 2048


def test_positions_follow_the_order(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    found = with_positions(rows, "at", F.col("k").desc(), F.col("id")).orderBy("at").collect()
    assert [row.at for row in found] == list(range(1000))
    assert [(-row.k, row.id) for row in found] == sorted((-(i % 7), i) for i in range(1000))


@pytest.mark.parametrize("block_bytes", [1 << 18, 10])
def test_stored_ids_come_back(spark, documents, scratch_dir, monkeypatch, block_bytes):
    from strata.llm import token_store

    monkeypatch.setattr(token_store, "BLOCK_BYTES", block_bytes)
    name = "byte_bpe_50k.json"
    folder = f"{scratch_dir}/store"
    write_token_store(documents.orderBy(F.rand(1)), folder, tokenizer_path(name))
    found, start = read_token_store(spark, folder).orderBy("doc_id").collect(), 0
    assert [row.doc_id for row in found] == [3 * k for k in range(len(TEXTS))]
    for row, text in zip(found, TEXTS, strict=True):
        ids = np.array(expected_ids(name, text, 2), "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    some = read_token_store(spark, folder, [3, 27, 1000]).collect()
    assert {row.doc_id: bytes(row.ids) for row in some} == {row.doc_id: bytes(row.ids) for row in found if row.doc_id in (3, 27)}


def test_store_of_many_documents_uses_a_dictionary(spark, scratch_dir):
    rng = random.Random(1)
    words = [f"term{rng.randrange(10**5)}" for _ in range(300)]
    rows = [(k % 450, " ".join(rng.choices(words, k=60))) for k in range(500)] + [(None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_store(documents, f"{scratch_dir}/store", tokenizer_path("byte_bpe_50k.json"))
    assert len(spark.read.parquet(f"{scratch_dir}/store/dictionary").first().data) > 0
    found = read_token_store(spark, f"{scratch_dir}/store")
    assert found.count() == 501
    assert found.where("doc_id is null").first().start == 0


def test_store_of_an_empty_table(spark, documents, scratch_dir):
    write_token_store(documents.where("false"), f"{scratch_dir}/store", tokenizer_path("byte_bpe_50k.json"))
    assert read_token_store(spark, f"{scratch_dir}/store").count() == 0
