from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import with_known_language
from strata.llm.packing import sequences


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_letters_stay_whether_or_not_languages_are_named(spark, lang):
    rows = [(1, "some words", lang), (2, "12 !", lang), (3, None, lang), (4, "\u043c\u0438\u0440", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = with_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4]


def test_kept_documents_stand_whole_in_the_sequences(spark, scratch_dir):
    rng = random.Random(9)
    # Made-up texts: plain ones, toxic ones, a copy, one with a benchmark item, one without letters.
    plain = [" ".join(f"word{rng.randrange(3000)}" for _ in range(60)) for _ in range(30)]
    toxic = [" ".join(["awful insult"] * 3 + [f"word{rng.randrange(3000)}" for _ in range(50)]) for _ in range(12)]
    item = " ".join(f"question{k}" for k in range(20))
    texts = [*plain, *toxic, plain[0], f"{plain[1][:200]} {item} end", "123 456"]
    langs = [None if k == 2 else "en" for k in range(len(texts))]
    rows = [(k, text, lang, "made up", len(text)) for k, (text, lang) in enumerate(zip(texts, langs))]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, 1, int(30 <= k < 42)) for k in range(42)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {row.lang for row in packed.select("lang").distinct().collect()} == {"en"}
    joined = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences(packed).collect()}
    found = {row.doc_id: joined[row.sequence_id][row.offset : row.offset + row.length] for row in packed.collect()}
    assert set(found) == set(range(30))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, ids in found.items():
        assert ids == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
