from __future__ import annotations

import random

from strata.llm.decontamination import find_benchmark_items, remove_contaminated


def words(seed: int, count: int) -> list[str]:
    return [f"w{random.Random(seed * 100_003 + k).randrange(10**6)}" for k in range(count)]


def shingles(text: str) -> set:
    found = text.lower().replace(".", " ").split()
    return {tuple(found[k : k + 5]) for k in range(len(found) - 4)}


def test_items_inside_long_documents_match_brute_force(spark):
    items = {k: " ".join(words(k, 6 + 3 * k)) for k in range(1, 12)}
    items |= {20: "four words are few", 21: "", 22: None, 23: items[5]}
    documents = {}
    for k in range(1, 12):
        found = items[k].split()
        changed = found[: len(found) - k % 3] + words(90 + k, k % 3)
        documents[k] = " ".join([*words(200 + k, 3000 if k % 2 else 10), *changed, *words(300 + k, 20)]).upper()
        documents[100 + k] = " ".join(found[: len(found) // 2] + words(400 + k, 50))
    documents |= {50: None, 51: "", 52: ".".join(items[7].split())}
    docs = spark.createDataFrame([(k, t, "x") for k, t in documents.items()], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = set()
    for d, text in documents.items():
        for i, item in items.items():
            if item and text and shingles(item) and len(shingles(item) & shingles(text)) / len(shingles(item)) >= 0.8:
                expected.add((d, i))
    found = {(row.doc_id, row.item_id) for row in find_benchmark_items(docs, benchmark).collect()}
    assert found == expected
    assert len(found) > 10
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(documents) - {d for d, _ in expected}


def test_rows_without_an_id_of_their_own_are_checked(spark):
    item, clean = " ".join(words(1, 30)), " ".join(words(2, 30))
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = [tuple(row) for row in remove_contaminated(docs, benchmark).collect()]
    assert sorted(kept, key=str) == sorted([(None, clean), (1, clean)], key=str)


def test_items_below_five_words_are_found_as_whole_runs(spark):
    texts = {1: "So, who wrote Faust? Nobody knows.", 2: "who then wrote faust", 3: "Entropy", 4: "who wrote", 5: None}
    items = {1: "Who wrote Faust?", 2: "entropy", 3: "who wrote faust nobody", 4: "?", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {tuple(row) for row in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(1, 1, 1.0), (3, 2, 1.0), (1, 3, 1.0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, " ".join(words(1, 30)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words(1, 30)))], "item_id long, text string")
    assert find_benchmark_items(docs, benchmark).count() == 1
    assert find_benchmark_items(docs.where("false"), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.where("false")).count() == 0
