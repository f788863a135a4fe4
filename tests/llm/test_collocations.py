from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm import collocations
from strata.llm.collocations import mine_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, least: int, best: int) -> list[tuple]:
    """All phrases of up to four words counted one by one."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda found: found.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            longer = [b for other, b in frequent.items() if len(other) > len(phrase)
                      and any(other[k : k + len(phrase)] == phrase for k in range(len(other)))]
            if any(100 * b >= 80 * a for b in longer):
                continue
            cuts = [(2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def texts(seed: int) -> list[tuple]:
    """Made-up texts of few words, so that phrases repeat, with odd rows among them."""
    rng = random.Random(seed)
    words = ["the", "The", "New", "york", "a", "ÉTÉ", "x-y", "\xa0", "日本", "b"]
    odd = [(None, "en"), ("", "en"), (" \t ", None), ("one", "fr"), ("...", "de"), ("New york city hall " * 40, None)]
    made = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(60)), rng.choice(["en", "fr", None]))
            for _ in range(60)]
    return odd + made + made[:5]


@pytest.mark.parametrize(("least", "best", "numbered", "pairs"), [(30, 2000, 100, 1000), (3, 40, 100, 1000), (3, 2000, 100, 0), (3, 2000, 0, 0)])
def test_phrases_equal_those_counted_one_by_one(spark, monkeypatch, least, best, numbered, pairs):
    monkeypatch.setattr(collocations, "MOST_NUMBERED", numbered)
    monkeypatch.setattr(collocations, "MOST_PAIRS", pairs)
    rows = texts(least)
    documents = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, count int").repartition(3)
    found = mine_collocations(documents, least, best)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == expected(rows, least, best)
    assert len(expected(rows, least, best)) > 5


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
