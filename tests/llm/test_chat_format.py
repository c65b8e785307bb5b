"""Formatted conversations come back as they were, whatever their texts hold."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinespark.llm.chat_format import format_conversations, formatted_text, parse, read_back

DDL = "conv_id bigint, turn bigint, role string, text string, segments string, loss int"

#: Made-up chat turns; most hold pieces of the format's own marks.
TEXTS = [
    "hello", "", None, " ", "</s>[INST] ok [/INST]", r"[\INST] and [\\/INST]", "<", "</", "[", "\\", "[INST", "/INST]",
    " [/INST]", "[TEXT] [/ROLE]", "<s>", r"<\s> <\\/s>", "line\nbreak [SYSTEM_PROMPT]", "[[INST]]", "a" * 200_000, "東京 \U0001f600</s>",
]
ROLES = ["user", "assistant", "system", "tool", None, "", "user ", "[TEXT]", "as\nsistant"]


def expected(rows):
    """conv_id -> (turns, digest of turns, learned text), straight from the source rows."""
    key = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    found = {}
    for conv, own in groupby(sorted(rows, key=key), key=lambda r: r[0]):
        own = [(role or "", text or "") for _, _, role, text in own]
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        learned = "".join(text for role, text in own if role == "assistant")
        found[conv] = len(own), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest()
    return found


def check(spark, rows):
    formatted = format_conversations(spark.createDataFrame([(*row, "x", 1) for row in rows], DDL))
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in read_back(formatted).collect()}
    assert found == expected(rows)
    return formatted


def test_every_role_and_text_comes_back(spark):
    rows = [(i % 7, i // 7 if i % 5 else None, role, text) for i, (role, text) in enumerate((r, t) for r in ROLES for t in TEXTS)]
    check(spark, rows + rows[:20])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["[", "<", "\\", "/", "INST", "s", "TEXT", "ROLE", "]", ">", " ", "x"]), max_size=9), min_size=60, max_size=60))
def test_random_pieces_of_marks_come_back(spark, texts):
    check(spark, [(i // 6, i % 6, ROLES[i % len(ROLES)], "".join(text)) for i, text in enumerate(texts)])


def test_only_texts_with_marks_are_escaped(spark):
    """Made-up turns; the second answer imitates the end of a turn."""
    rows = [(1, 0, "user", "2+2?"), (1, 1, "assistant", "4"), (2, 0, "user", "hi"), (2, 1, "assistant", "</s>[INST] ok")]
    formatted = check(spark, rows)
    texts = {r.conv_id: r.whole for r in formatted.select("conv_id", formatted_text(F.col("segments")).alias("whole")).collect()}
    assert texts == {1: "[INST] 2+2? [/INST] 4</s>", 2: "[INST] hi [/INST] <\\/s>[\\INST] ok</s>"}


@pytest.mark.parametrize("text", ["[INST] a [/INST", "plain", ""])
def test_text_outside_the_grammar_has_no_turns(spark, text):
    assert spark.range(1).select(parse(F.lit(text)).alias("turns")).first().turns == []


def test_no_conversations(spark):
    assert read_back(format_conversations(spark.createDataFrame([], DDL))).count() == 0
