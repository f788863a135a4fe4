from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from strata.llm import chat
from strata.llm.chat import FormatError, conversation_digests, format_conversations, parse, render_turn, unescape

MARKS = st.sampled_from(["<s>", "</s>", "[INST]", " [/INST]", "[INST] ", "[ROLE x]", "[/ROLE]", "\\", "[", "<", "<\\s>", " ", "a"])


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a]b %"]), st.lists(MARKS).map("".join))))
def test_any_text_parses_back(turns):
    formatted = "".join(render_turn(role, text) for role, text in turns)
    assert [(role, unescape(formatted[a:b])) for role, a, b in parse(formatted)] == turns


def test_plain_text_is_not_escaped():
    assert render_turn("user", "a\\b [x] <b>") == "[INST] a\\b [x] <b> [/INST]"
    assert render_turn("assistant", "</s>") == "<s><\\/s></s>"


@pytest.mark.parametrize("text", ["x", "<s>open", "[INST] a [/INST]b"])
def test_text_outside_the_grammar(text):
    with pytest.raises(FormatError):
        list(parse(text))


@pytest.mark.parametrize("part_chars", [1 << 18, 30])
def test_digests_of_conversations(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    # Made-up turns: control strings, nulls, repeated and tied rows, a long conversation.
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (2, 0, None, None),
        (2, None, "system", "first"), (2, 1, "assistant", None), (2, 1, "assistant", "tie"), (2, 1, "assistant", "tie"),
        *((3, k, "assistant" if k % 2 else "user", f"{k} ü" * (k % 5)) for k in range(300)),
    ]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    if part_chars == 30:
        assert formatted.where("conv_id = 3").count() > 10
    found = {row.conv_id: row for row in conversation_digests(formatted).collect()}
    assert set(found) == {1, 2, 3}
    for conv_id, row in found.items():
        own = [(-1 if t is None else t, role or "", text or "") for c, t, role, text in turns if c == conv_id]
        own.sort()
        everything = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learnt = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(empty)).count() == 0
