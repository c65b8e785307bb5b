"""Leaked items are found in however many parts they are dealt out, and with a word edited."""

from __future__ import annotations

import random

from cinespark.llm import decontamination

ITEM = "item_id bigint, question string, answer string"


def made_up_items(n):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(400)]
    return [(i, " ".join(rng.choices(words, k=20)) + "?", " ".join(rng.choices(words, k=rng.choice([0, 2, 16])))) for i in range(n)]


def test_parts_of_items_give_the_same_leaks(spark, documents_of, monkeypatch):
    items = made_up_items(60)
    texts = [f"before {q} {a} behind" if i % 3 else q[: len(q) // 2] + a for i, q, a in items] + ["", None, "x " * 50_000]
    docs, table = documents_of(list(enumerate(texts))), spark.createDataFrame([*items, (99, "", None)], ITEM)

    def leaks():
        rows = decontamination.find_leaks(docs, table).collect()
        return sorted((r.doc_id, r.item_id, r.first_word, round(r.score, 9), r.question_overlap, r.answer_overlap) for r in rows)

    whole = leaks()
    assert {(i, i) for i, _, _ in items if i % 3} <= {row[:2] for row in whole}
    monkeypatch.setattr(decontamination, "PART_CHARS", 1500)
    assert leaks() == whole


def test_one_edited_word_hides_no_leak(spark, documents_of):
    _, question, answer = next(item for item in made_up_items(20) if len(item[2].split()) == 16)
    words = [*question.split(), *answer.split()]
    edited = [" ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(len(words))]
    leaks = decontamination.find_leaks(documents_of(list(enumerate(edited))), spark.createDataFrame([(1, question, answer)], ITEM))
    assert {r.doc_id for r in leaks.collect()} == set(range(len(words)))
