"""Duplicates, fingerprints, model scores, leaks, secrets and archives against direct computations."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinespark.llm import archives, decontamination, fingerprints, language_model, near_duplicates, secrets
from cinespark.llm.links import components
from cinespark.operators.joins import join_by_key


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with exact copies, a large group of near copies, and odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices(["ab", "er", "on", "ti", "ul"], k=rng.randint(1, 4))) for _ in range(400)]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(150)]
    for base in (rows[3], " ".join(rng.choices(words, k=100))):
        for _ in range(70):
            copy = base.split()
            for _ in range(rng.randint(0, 7)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    return [*rows, *rows[:20], "", None, " \t ", "one", "ONE", "one two", "word " * 20_000]


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = zip(*[words[i:] for i in range(size)], strict=False)
        sets.append(frozenset(runs) if len(words) >= size else frozenset([tuple(words)] if words else []))
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(documents_of, texts, size):
    rows = near_duplicates.near_duplicates(documents_of(list(enumerate(texts))), words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts, size, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_nothing(documents_of):
    assert near_duplicates.near_duplicates(documents_of([])).count() == 0
    rows = near_duplicates.near_duplicates(documents_of([(1, None), (2, "")])).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 180)]
    links += [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 if i < 100 else 100 if i < 200 else 200 for link in links for i in link}


def test_join_by_key_with_hot_keys(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.max("id").alias("top"), F.count("*").alias("rows_of_key")).where("k % 2 = 0")
    want = sorted((0 if i < 3000 else i, i, 2999 if i < 3000 else i) for i in range(5000) if i < 3000 or i % 2 == 0)
    assert sorted(map(tuple, join_by_key(rows, per_key, ["k"], 5000).collect())) == want
    assert join_by_key(rows, per_key, ["k"], 5000, "left").count() == 5000


def test_fingerprints_estimate_likeness(documents_of, texts):
    rows = fingerprints.with_fingerprints(documents_of(list(enumerate(texts))))
    near = fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch"))
    found = {r.doc_id: r for r in rows.withColumn("near", near).collect()}
    full = [text or "" for text in texts]

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for i, text in enumerate(full):
        following = full[(i + 1) % len(full)]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (found[i].n_chars, found[i].edited) == (len(text), edited)
        a, b = shingles(text), shingles(edited)
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(found[i].near - want) <= (0.2 if len(a | b) > fingerprints.K else 1e-9)


def test_sketches_merge(spark, documents_of):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    docs = documents_of([(0, " ".join(words[:2000])), (1, " ".join(words[1996:])), (2, " ".join(words))])
    sketches = docs.select("doc_id", (F.col("doc_id") < 2).alias("part"), fingerprints.sketch(F.col("text")).alias("sketch"))
    merged = {r.part: r.sketch for r in fingerprints.merge_sketches(sketches, "part").collect()}
    assert merged[True] == merged[False]
    whole, first = F.col("w.sketch"), F.col("f.sketch")
    both = sketches.where("doc_id = 2").alias("w").crossJoin(sketches.where("doc_id = 0").alias("f"))
    got = both.select(fingerprints.shingle_count(whole), fingerprints.containment(first, whole), fingerprints.containment(whole, first)).first()
    assert abs(got[0] / 2996 - 1) < 0.3
    assert got[1] > 0.8
    assert abs(got[2] - 0.67) < 0.2


@pytest.mark.parametrize("repeated", [0, 900_000])
def test_model_scores_match_direct_counts(documents_of, texts, repeated):
    """With a long text of one repeated word, most other words are rare; each keeps its own count."""
    texts = [*texts, *["again " * repeated] * bool(repeated)]
    words = [(text or "").encode().lower().split() for text in texts]
    one = Counter(w for own in words for w in own)
    two = Counter(p for own in words for p in zip(own, own[1:], strict=False))
    total = sum(one.values())
    kept = {w for w, n in one.items() if n * language_model.VOCABULARY_SHARE >= total}
    assert (kept == set(one)) == (repeated == 0)
    rows = {r.doc_id: r for r in language_model.language_model_scores(documents_of(list(enumerate(texts)))).collect()}
    assert len(rows) == len(texts)
    for i, own in enumerate(words):
        mine, score, seen = Counter(zip(own, own[1:], strict=False)), 0.0, 0
        for k, word in enumerate(own):
            elsewhere = two[own[k - 1], word] - mine[own[k - 1], word] if k else 0
            seen += elsewhere > 0
            score += math.log(elsewhere / one[own[k - 1]] if elsewhere > 0 else language_model.BACKOFF * one[word] / total)
        assert (rows[i].n_words, rows[i].n_seen_pairs) == (len(own), seen)
        assert rows[i].score is None if not own else math.isclose(rows[i].score, score / len(own), rel_tol=1e-9)


def test_model_scores_do_not_depend_on_the_number_of_groups(documents_of, texts, monkeypatch):
    docs = documents_of(list(enumerate([*texts, "again " * 900_000])))
    usual = {r.doc_id: r for r in language_model.language_model_scores(docs).collect()}
    monkeypatch.setattr(language_model, "GROUP_WORDS", 100)
    for row in language_model.language_model_scores(docs).collect():
        assert row[:3] == usual[row.doc_id][:3]
        assert math.isclose(row.score or 0.0, usual[row.doc_id].score or 0.0, rel_tol=1e-12)


def test_a_slice_of_texts_makes_few_packed_rows_in_a_large_corpus():
    """Groups grow in number with the corpus; the rows that a slice of it brings must not."""
    none = np.array([], np.int64)
    words = language_model.Vocabulary(none, none, np.array([0]), 10**12, 0)
    texts = [" ".join(f"w{i}" for i in range(k, k + 20_000)).encode() for k in (0, 10_000)]
    rows = language_model._dealt(np.array([1, 2]), texts, words, (none, none))
    assert len(rows) <= 2 * language_model.PARTS + 1
    pairs = [language_model._unpacked(packed) for number, packed in rows if number % 3 == language_model.SECOND]
    assert sum(table[3].sum() for table in pairs) == 40_000


def test_wand_finds_what_full_scoring_finds():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30))), "") for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(40):
        query = rng.sample(range(len(index.terms)), 80)
        scores = Counter()
        for term in query:
            for item, impact in zip(index.items[term], index.impacts[term], strict=True):
                scores[item] += impact
        for threshold in (0.1, 0.3):
            want = {item for item, score in scores.items() if score >= threshold + 1e-9}
            found = {item for item, _ in index.search(query, threshold)}
            assert want <= found <= {item for item, score in scores.items() if score >= threshold - 1e-9}


def test_leaks_need_question_and_answer(spark, documents_of):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    items = [(i, " ".join(rng.choices(words, k=20)), " ".join(rng.choices(words, k=6))) for i in range(30)]
    filler = [" ".join(rng.choices(words, k=n)) for n in (400, 3)]
    rows = [
        (1, f"{filler[0]} {items[4][1].upper()}? {items[4][2]}! {filler[0]}"),
        (2, f"{filler[1]} {items[5][1]} {filler[1]}"),
        (3, filler[0]),
        (4, None),
        (5, ""),
        (6, f"{items[7][1]} {items[7][2]}"),
    ]
    table = spark.createDataFrame([*items, (99, None, None), (98, "", "?!")], "item_id bigint, question string, answer string")
    leaks = decontamination.find_leaks(documents_of(rows), table)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(1, 4), (6, 7)]
    assert decontamination.find_leaks(documents_of(rows), table.limit(0)).count() == 0


def test_secrets_are_told_from_lookalikes(spark, documents_of):
    """All values are made up for the test."""
    key = hashlib.sha1(b"made up").hexdigest()
    rows = [
        (1, f'config token = "{key}" and again {key}.'),
        (2, f"fixed in commit {key} yesterday"),
        (3, "card 1234567890123456 declined"),
        (4, None),
        (5, ""),
        (6, 'token = "your-example-token-here-1"'),
        (7, "word " * 20_000 + f"\nAPI_KEY={key.upper()}"),
    ]
    model = secrets.fit_secrets(secrets.example_findings(spark))
    docs = documents_of(rows)
    found = {(r.doc_id, r.start): (r.value, r.secret) for r in secrets.find_secrets(docs, model).collect()}
    assert all(rows[i - 1][1][start:].startswith(value) for (i, start), (value, _) in found.items())
    assert {i for (i, _), (_, secret) in found.items() if secret} == {1, 7}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, model).collect()}
    assert clean[1] == f'config token = "{secrets.PLACEHOLDER}" and again {secrets.PLACEHOLDER}.'
    assert [clean[i] for i in range(2, 7)] == [text for _, text in rows[1:6]]


def test_assigned_secrets_of_any_shape(spark, documents_of):
    """All values are made up for the test."""
    hidden = {
        'password = "Summer2024!" in summer': 'password = "[secret]" in summer',
        "DB_PASSWORD=k9#x$Q\nnext": "DB_PASSWORD=[secret]\nnext",
        'secret_key = "qWmZrTkPxLvBnHsDfGjKcYtR"': 'secret_key = "[secret]"',
        "{'api_token': 'ab.cd!7~ef(gh)12'}": "{'api_token': '[secret]'}",
    }
    harmless = ["the key: practice every day", "password = None\n", "connect(password=password, user=name)", "token == 5"]
    model = secrets.fit_secrets(secrets.example_findings(spark))
    clean = secrets.redact_secrets(documents_of(list(enumerate([*hidden, *harmless]))), model)
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [*hidden.values(), *harmless]


def test_archives_round_trip(spark, scratch):
    same = "<p>repeated</p>" * 100
    rows = [
        (1, "http://www.b.example.com/x?q=1", same),
        (2, "https://a.example.com/", same),
        (3, None, None),
        (4, "HTTP://A.example.com", "é"),
        (5, "nonsense", same),
        (6, "http://a.example.com/", ""),
    ]
    pages = archives.with_revisits(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    captures = archives.write_archives(pages, scratch)
    archives.write_index(captures, scratch)
    records = {r.page_id: r for r in archives.read_records(archives.find_captures(captures, scratch), scratch).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record = records[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", 5) if page_id in (1, 2) else ("response", None))
        assert record.payload is None if page_id in (1, 2) else bytes(record.payload) == payload
    keys = {r.page_id: r.url_key for r in captures.collect()}
    assert keys[1] == "com,example,b)/x?q=1"
    assert keys[3] == ""
    wanted = spark.createDataFrame([("com,example,a)/", 2), ("com,example,a)/", 1), ("zz", 1)], "url_key string, page_id bigint")
    assert [r.page_id for r in archives.find_captures(wanted, scratch).collect()] == [2]
    for archive in Path(scratch, "archives").glob("*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize("shared", [0.75, 0.87])
def test_near_copies_among_pages_of_one_template(documents_of, shared):
    """Made-up pages in pairs that are 84 per cent alike; others share up to 77 per cent of their shingles."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(round(400 * shared))]
    rows = []
    for pair in range(400):
        own = [f"p{pair}x{i}" for i in range(400 - len(template))]
        twin = [*own]
        changed = 36 if shared < 0.8 else 35
        twin[:changed] = [f"q{pair}x{i}" for i in range(changed)]
        rows += [" ".join(template + own), " ".join(template + twin)]
    rng.shuffle(rows)
    first = {}
    for i, row in enumerate(rows):
        first.setdefault(row.split()[-1], i)
    found = near_duplicates.near_duplicates(documents_of(list(enumerate(rows))), words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: first[row.split()[-1]] for i, row in enumerate(rows)}
