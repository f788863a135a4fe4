"""Chat conversations as training text that parses back to exactly the same turns.

The template's grammar::

    conversation := turn*
    turn         := "[INST] " text " [/INST]"          a user's
                  | "<s>" text "</s>"                  an assistant's
                  | "[ROLE " name "]" text "[/ROLE]"   anyone else's

Each rendered turn is parsed again. If that does not give back its role and text, the text
holds something that reads like the template's own marks, and every such mark in it is
escaped by a backslash after its bracket; marks that had backslashes get one more. Parsing
takes one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.memory import bound_batches

PART_CHARS = 1 << 18
LEARNT_ROLE = "assistant"

MARK = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]|ROLE[ \]]))")
ESCAPED_MARK = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]|ROLE[ \]]))")
OPENING = re.compile(r"\[INST\] |<s>|\[ROLE ([^\]]*)\]")
CLOSING = {"[INST] ": " [/INST]", "<s>": "</s>"}
OTHER_CLOSING = "[/ROLE]"


class FormatError(ValueError):
    """Text that the template's grammar does not allow."""


def escape(text: str) -> str:
    return MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"\1\2", text)


def parse(formatted: str) -> Iterator[tuple[str, int, int]]:
    """Role of each turn and the bounds of its escaped text."""
    at = 0
    while at < len(formatted):
        opening = OPENING.match(formatted, at)
        if not opening:
            raise FormatError(f"no turn starts at character {at}")
        closing = CLOSING.get(opening[0], OTHER_CLOSING)
        end = formatted.find(closing, opening.end())
        if end < 0:
            raise FormatError(f"the turn at character {at} does not end")
        role = {"[INST] ": "user", "<s>": LEARNT_ROLE}.get(opening[0])
        yield unquote(opening[1]) if role is None else role, opening.end(), end
        at = end + len(closing)


def render_turn(role: str | None, text: str | None) -> str:
    """One turn that parses back to ``role`` and ``text``; nulls count as empty."""
    role, text = role or "", text or ""
    opening = {"user": "[INST] ", LEARNT_ROLE: "<s>"}.get(role, f"[ROLE {quote(role, safe='')}]")
    for body in (text, escape(text)):
        rendered = opening + body + CLOSING.get(opening, OTHER_CLOSING)
        try:
            found = [(name, unescape(rendered[start:end])) for name, start, end in parse(rendered)]
        except FormatError:
            continue
        if found == [(role, text)]:
            return rendered
    raise FormatError(f"a turn of {role!r} cannot be written in this template")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as training text, from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss`` (character bounds of what a
    model should learn: the assistant's texts). Most conversations are one part; a longer
    one goes on in further parts, cut between turns, so that no task holds it whole. Turns
    are in order of ``turn``, null first; rows that tie are ordered by role and text, and
    repeated rows are kept.
    """
    bound_batches(turns.sparkSession)

    @F.pandas_udf("string")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render_turn(role, text) for role, text in zip(roles, texts, strict=True)], dtype=object)

    def row(conv_id, part: int, pieces: list[str]) -> dict:
        text = "".join(pieces)
        loss = [{"start": start, "end": end} for role, start, end in parse(text) if role == LEARNT_ROLE]
        return {"conv_id": conv_id, "part": part, "formatted": text, "loss": loss}

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, part, pieces, size = None, 0, [], 0
        for batch in batches:
            rows = []
            for conv_id, text in zip(batch["conv_id"].astype(object), batch["formatted"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if pieces and (conv_id != current or size >= PART_CHARS):
                    rows.append(row(current, part, pieces))
                    part, pieces, size = part + 1 if conv_id == current else 0, [], 0
                current = conv_id
                pieces.append(text)
                size += len(text)
            if rows:
                yield pd.DataFrame(rows)
        if pieces:
            yield pd.DataFrame([row(current, part, pieces)])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    texts = ordered.select("conv_id", rendered("role", "text").alias("formatted"))
    return texts.mapInPandas(joined, "conv_id long, part int, formatted string, loss array<struct<start int, end int>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up each: what it says and what a model learns from it.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss bounds. Digests are carried from part
    to part, so long conversations are never held whole.
    """
    bound_batches(formatted.sparkSession)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, turns, loss, counts = None, None, None, [0, 0, 0]

        def summary() -> dict:
            return {
                "conv_id": current, "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1],
                "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2],
            }

        for batch in batches:
            rows = []
            for conv_id, text, bounds in zip(batch["conv_id"].astype(object), batch["formatted"], batch["loss"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if turns is None or conv_id != current:
                    if turns is not None:
                        rows.append(summary())
                    current, turns, loss, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, start, end in parse(text):
                    turns.update(f"{role}\n{unescape(text[start:end])}\n".encode())
                    counts[0] += 1
                for span in bounds:
                    learnt = unescape(text[span["start"] : span["end"]])
                    loss.update(learnt.encode())
                    counts[1] += len(learnt)
                counts[2] += len(text)
            if rows:
                yield pd.DataFrame(rows)
        if turns is not None:
            yield pd.DataFrame([summary()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInPandas(
        digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
