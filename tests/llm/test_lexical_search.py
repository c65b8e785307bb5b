"""Ranked search against scores computed document by document with plain regular expressions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cinespark.llm import lexical_search
from cinespark.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def expected(docs, items, top=10):
    """(item_id, rank, doc_id, score) from all documents' term counts."""
    counts = {doc: Counter(TERM.findall((text or "").translate(LOWER))) for doc, text in docs}
    having = Counter(term for own in counts.values() for term in own)
    total, length = sum(map(bool, counts.values())), sum(map(Counter.total, counts.values()))
    terms = defaultdict(set)
    for item, text in items:
        terms[item] |= set(TERM.findall((text or "").translate(LOWER)))
    found = []
    for item, own in terms.items():
        scores = []
        for doc, there in counts.items():
            norm = 10 + 90 * there.total() * total // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1))) * (10**9 * there[t] // (1000 * there[t] + 8 * norm))
                for t in own & there.keys()
            )
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def corpus():
    """Made-up texts with glued, cased and non-ASCII words, copies and odd rows."""
    rng = random.Random(8)
    words = ["the", "The", "cat", "cats", "çat", "Ça", "x1", "a_b", "it's", "東京", "no\x7fbreak", "rare9", "É", "\U0001f600!"]
    texts = [" ".join(rng.choices(words, weights=range(20, 20 - len(words), -1), k=rng.randint(1, 40))) for _ in range(150)]
    docs = list(enumerate([*texts, "", None, "!!! ...", "cat " * 60_000, *["the cat"] * 14], 5))
    items = [(1, "the CAT, it"), (2, "çat Ça 東京 É"), (3, "unseen"), (4, ""), (5, None), (6, "x1 a b s"), (6, "rare9"), (7, "no break break")]
    return docs, items


def test_ranks_equal_direct_scores(spark, documents_of, corpus):
    docs, items = corpus
    found = search_documents(documents_of(docs).repartition(5), spark.createDataFrame(items * 2, "item_id bigint, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == expected(docs, items)


def test_parts_and_small_steps_give_the_same(spark, documents_of, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "PART_CHARS", 20)
    found = search_documents(documents_of(docs), spark.createDataFrame(items, "item_id bigint, text string"), top=3)
    assert rows(found) == expected(docs, items, top=3)


def test_empty_tables(spark, documents_of):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert rows(search_documents(documents_of([(1, "a")]), none)) == []
    item = spark.createDataFrame([(1, "a"), (None, "a")], "item_id bigint, text string")
    assert rows(search_documents(documents_of([(1, "a")]).limit(0), item)) == []
