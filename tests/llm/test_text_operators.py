"""Quality, language, token count and packing operators on small and odd tables."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinespark.llm import languages, packing, quality, token_counts

ODD = ["", None, "   \n", "a", "!?", "word " * 30_000, "same text", "same text", "élan vital 東京 \U0001f600"]


def prose(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled():
    """Made-up prose (good) and made-up symbol spam (bad)."""
    rng = random.Random(3)
    good = [prose(rng, ["the", "an", "er", "ing", "on"], 120) + "." for _ in range(60)]
    bad = [" | ".join(prose(rng, ["the", "an", "er"], 90).upper().split()) + "!!" for _ in range(60)]
    return [(i, text, i % 2) for i, text in enumerate(t for pair in zip(good, bad, strict=True) for t in pair)]


def test_quality_separates_held_out_text(spark, labelled):
    docs = spark.createDataFrame([(i, text) for i, text, _ in labelled], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - bad) for i, _, bad in labelled if i % 5], "doc_id bigint, label int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    wrong = [i for i, _, bad in labelled if i % 5 == 0 and (scores[i] >= 0.5) == bool(bad)]
    assert len(wrong) <= 1


def test_quality_of_odd_rows_and_without_labels(spark, documents_of):
    docs = documents_of(list(enumerate(ODD)))
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    rows = quality.with_quality(docs, model).collect()
    assert [r.score for r in rows] == [0.5] * len(ODD)
    assert quality.with_quality(docs.limit(0), model).count() == 0


def brute_phrases(text, sample):
    """Longest matches by substring search."""
    count = begin = 0
    while begin < len(text):
        end = begin + 1
        while end < len(text) and text[begin : end + 1] in sample:
            end += 1
        begin, count = end, count + 1
    return count


def test_phrase_counts_match_substring_search():
    rng = random.Random(5)
    samples = {"aa": prose(rng, ["ab", "ba", "c"], 80), "bb": prose(rng, ["de", "ea", "c"], 80)}
    model = languages.build_model(samples)
    texts = [prose(rng, ["ab", "ea", "c", "q"], n) for n in (1, 5, 40)]
    counts, lettered = languages.count_phrases(texts, model)
    assert lettered.all()
    assert counts.tolist() == [[brute_phrases(t, samples[lang]) for lang in model.languages] for t in texts]


def test_languages_of_odd_rows(spark, documents_of):
    rng = random.Random(6)
    kinds = [(["the", "ing"], "en"), (["ción", "que"], "es")]
    rows = [(i, prose(rng, kinds[i % 2][0], 60), kinds[i % 2][1]) for i in range(16)]
    model = languages.fit_languages(spark.createDataFrame([*rows, (99, None, "fr"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    assert model.languages == ("en", "es")
    docs = documents_of([*enumerate(ODD), (50, "Thingthe THEING the"), (51, "quequeción que")])
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.with_language(docs, model).collect()}
    assert [found[i] for i in (0, 1, 2, 4)] == [("und", 0.0)] * 4
    assert (found[50][0], found[51][0]) == ("en", "es")
    assert all(0 <= score <= 1 for _, score in found.values())


def brute_tokens(data, costs):
    best = [(0, 0)]
    for end in range(1, len(data) + 1):
        ways = [(best[b][0] + costs[data[b:end]], best[b][1] + 1) for b in range(end) if data[b:end] in costs]
        best.append(min(ways))
    return best[-1][1]


def test_token_counts_match_direct_segmentation(documents_of, tokenizers):
    path = str(Path(tokenizers) / "byte_bpe_50k.tiktoken")
    costs = token_counts.read_costs(path)
    words = ["the", "there", "therefore", " thereafter", "éa", "zzqx", "thereforeandafter"]
    trie = token_counts.PrefixTrie(costs)
    for word in words:
        trie.add(word)
    assert trie.terminal == {word: brute_tokens(word.encode(), costs) for word in words}
    found = {r.doc_id: (r.n_pre_tokens, r.n_tokens) for r in token_counts.with_token_counts(documents_of(list(enumerate(ODD))), path).collect()}
    assert found[0] == found[1] == (0, 0)
    assert found[6] == found[7] == (2, 2)
    assert found[5][0] == 30_001


def test_packing_keeps_every_id_once(spark, documents_of, tokenizers):
    path = Path(tokenizers) / "word_bpe_49k.json"
    plain = Tokenizer.from_file(str(path))
    texts = [*ODD, *[prose(random.Random(i), ["the", "an", "er", "ing"], 40 * i) for i in range(60)]]
    pieces = packing.pack_documents(documents_of(list(enumerate(texts))).repartition(3), str(path)).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert set(own["doc_tokens"]) == {len(ids)}
    unfilled = 0
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].iloc[0] == 0
        assert all(a + n == b for (a, n), (b, _) in pairwise(zip(own["offset"], own["length"], strict=True)))
        assert own["length"].sum() <= own["context"].iloc[0]
        unfilled += own["length"].sum() < own["context"].iloc[0]
    assert pieces["doc_id"].nunique() == len(texts)
    assert unfilled <= 3
    assert pieces.groupby("step_id")["length"].sum().max() <= packing.STEP_TOKENS
