from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.window_packing import OpenWindows, pack_windows

NAME = "byte_bpe_50k.json"


def test_open_windows_take_the_best_fit():
    windows = OpenWindows(10, 2)

    def add(doc_id, tokens):
        return [[(name, start, len(ids) // 4) for name, start, _, ids in full] for full in windows.add(doc_id, b"\0" * 4 * tokens)]

    assert add(1, 7) == []
    assert add(2, 5) == []
    # Both windows could be filled up; the smaller gap that takes the whole document does.
    assert add(3, 3) == [[(1, 0, 7), (3, 0, 3)]]
    # None fits: the fullest window gets the first ids and goes.
    assert add(4, 9) == []
    # So does the one here, and what is left fits the other window exactly.
    assert add(5, 6) == [[(4, 0, 9), (5, 0, 1)], [(2, 0, 5), (5, 1, 5)]]
    assert windows.left() == []


@pytest.mark.parametrize("capacity", [64, 100])
@pytest.mark.parametrize("parts", [1, 5])
def test_all_ids_lie_in_full_sequences(spark, capacity, parts):
    rng = random.Random(4)
    # Made-up texts, among them a null, empty ones and one far longer than a sequence.
    texts = [None, "", "", "long text " * 700] + ["word " * rng.randint(0, 90) for _ in range(150)]
    rows = [(None if k == 9 else k, text, "x") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(parts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], NAME)
    tokenizer = Tokenizer.from_file(path)
    found = pack_windows(documents, path, capacity, open_windows=3).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        pieces[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text, _ in rows:
        own = sorted(pieces.pop(doc_id))
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for _, part, _ in own for i in part] == ids
        assert all(tokens == len(ids) for *_, tokens in own)
        assert [start for start, *_ in own] == np.cumsum([0] + [len(part) for _, part, _ in own])[:-1].tolist()
    assert not pieces
    lengths = []
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        lengths.append(end)
    short = [length for length in lengths if length != capacity]
    assert len(set(short)) == len(short) and all(length & (length - 1) == 0 and length < capacity for length in short)


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], NAME)
    assert pack_windows(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
