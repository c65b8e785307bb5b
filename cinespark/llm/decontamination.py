"""Benchmark items that leaked into training text, found with a BM25 index of the items.

The index's terms are pairs of neighbouring words. Every passage of every document is a
query; block-max WAND retrieves the items that score above a share of the item's own score,
and each is verified on the words of its question and its answer.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.batches import HASHED_BYTES, map_batches, mix, slices, utf8_texts, word_hashes

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32
SCORE_SHARE = 0.5
OVERLAP_SHARE = 0.8
RUN_WORDS = 3
PART_CHARS = 20_000_000
LEAKS = "doc_id bigint, item_id bigint, first_word bigint, score double, question_overlap double, answer_overlap double"


def plain_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words without case and ASCII punctuation, and each text's number of them."""
    return word_hashes([text.lower().encode("utf-8", "replace") for text in texts], punctuation=False)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    values = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        values = mix(values * np.uint64(0x2545F4914F6CDD1D) + words[k : k + n])
    return values


class ItemStatistics(NamedTuple):
    """What BM25 weights and passages depend on, over all items, however they are dealt out."""

    items: int
    mean_terms: float
    longest: int
    having: dict[int, int]


def item_terms(question: str, answer: str) -> np.ndarray:
    """The terms of an item: its pairs of neighbouring words, or its only word."""
    words = plain_words([question + " " + answer])[0]
    return runs(words, min(2, len(words)))


class ItemIndex:
    """An inverted index of test items: postings by term in item order, in blocks with their maxima.

    A posting's impact is its BM25 weight as a share of the item's score for its own text,
    so that one threshold suits short and long items.
    """

    def __init__(self, items: list[tuple[int, str, str]], known: ItemStatistics | None = None):
        parts = [[plain_words([text])[0] for text in item[1:]] for item in items]
        kept = [(item[0], *part) for item, part in zip(items, parts, strict=True) if len(part[0]) + len(part[1])]
        self.ids = [item_id for item_id, _, _ in kept]
        self.parts = [(question, answer) for _, question, answer in kept]
        terms = [Counter(self._terms(np.concatenate(part)).tolist()) for part in self.parts]
        if known is None:
            known = ItemStatistics(
                len(terms), sum(map(Counter.total, terms)) / max(1, len(terms)), max([len(q) + len(a) for q, a in self.parts], default=1),
                Counter(term for counts in terms for term in counts))
        self.longest, found = known.longest, known.having
        postings: dict[int, list[tuple[int, float]]] = {term: [] for counts in terms for term in counts}
        for item, counts in enumerate(terms):
            norm = K1 * (1 - B + B * counts.total() / known.mean_terms)
            weights = {
                t: math.log(1 + (known.items - found[t] + 0.5) / (found[t] + 0.5)) * n * (K1 + 1) / (n + norm)
                for t, n in counts.items()
            }
            total = sum(weights.values())
            for term, weight in weights.items():
                postings[term].append((item, weight / total))
        self.terms = np.array(sorted(postings), dtype=np.uint64)
        ordered = [postings[int(term)] for term in self.terms]
        self.items = [[item for item, _ in p] for p in ordered]
        self.impacts = [[impact for _, impact in p] for p in ordered]
        self.block_max = [[max(p[i : i + BLOCK_POSTINGS]) for i in range(0, len(p), BLOCK_POSTINGS)] for p in self.impacts]
        self.term_max = np.array([max(p) for p in self.impacts] + [0.0])

    @staticmethod
    def _terms(words: np.ndarray) -> np.ndarray:
        return runs(words, min(2, len(words)))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The index's number of the term that begins at each word; the number of terms where none does."""
        pairs = runs(words, 2)
        found = [np.full(len(words), len(self.terms))]
        for values in (pairs, runs(words, 1)):
            at = np.minimum(np.searchsorted(self.terms, values), max(0, len(self.terms) - 1))
            known = self.terms[at] == values if len(self.terms) else np.zeros(len(values), bool)
            found.append(np.where(known, at, len(self.terms)))
        found[1] = np.append(found[1], len(self.terms))[: len(words)] if len(words) else found[1]
        return np.minimum(found[1], found[2])

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for distinct terms, by block-max WAND.

        Lists are kept in the order of their next item. The pivot is the first item that the
        lists' maxima allow to reach the threshold; where the maxima of its blocks don't, the
        search goes on behind the nearest block's end.
        """
        places = [[self.items[t][0], 0, t] for t in terms]
        results = []
        while places:
            places.sort()
            bound, pivot = 0.0, None
            for i, (item, _, term) in enumerate(places):
                bound += self.term_max[term]
                if bound >= threshold:
                    pivot = item
                    while i + 1 < len(places) and places[i + 1][0] == item:
                        i += 1
                    break
            if pivot is None:
                break
            ahead = places[: i + 1]
            bound, skip_to = 0.0, places[i + 1][0] if i + 1 < len(places) else math.inf
            for _, at, term in ahead:
                at = bisect_left(self.items[term], pivot, at)
                if at < len(self.items[term]):
                    block = at // BLOCK_POSTINGS
                    bound += self.block_max[term][block]
                    end = min((block + 1) * BLOCK_POSTINGS, len(self.items[term])) - 1
                    skip_to = min(skip_to, self.items[term][end] + 1)
            if bound >= threshold:
                skip_to, score = pivot + 1, 0.0
                for _, at, term in ahead:
                    at = bisect_left(self.items[term], pivot, at)
                    if at < len(self.items[term]) and self.items[term][at] == pivot:
                        score += self.impacts[term][at]
                if score >= threshold:
                    results.append((pivot, score))
            for place in ahead:
                items = self.items[place[2]]
                place[1] = bisect_left(items, max(skip_to, pivot + 1), place[1])
                place[0] = items[place[1]] if place[1] < len(items) else math.inf
            places = [place for place in places if place[0] < math.inf]
        return results

    def leaks(self, words: np.ndarray) -> dict[int, tuple[int, float, float, float]]:
        """Verified items in one text: where the passage begins, its score, and both overlaps.

        Passages are twice as long as the longest item and overlap by half, so that every
        copy of an item lies whole in one of them. A passage whose terms' maxima stay below
        the threshold can't hold an item and is not searched.
        """
        numbers = self.numbers(words)
        sums = np.append(0.0, np.cumsum(self.term_max[numbers]))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        found: dict[int, tuple[int, float, float, float]] = {}
        for i in np.flatnonzero(sums[ends] - sums[starts] >= SCORE_SHARE - 1e-9):
            start, end = int(starts[i]), int(ends[i])
            terms = np.unique(numbers[start:end])
            for item, score in self.search(terms[terms < len(self.terms)].tolist(), SCORE_SHARE):
                overlaps = [self._overlap(part, words[start:end]) for part in self.parts[item]]
                if min(overlaps) >= OVERLAP_SHARE and score > found.get(item, (0, 0.0))[1]:
                    found[item] = (start, score, *overlaps)
        return found

    @staticmethod
    def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
        """The share of a part's words that lie in a run of three words (its whole, if shorter) that the passage has."""
        if not len(part):
            return 1.0
        size = min(RUN_WORDS, len(part))
        there = np.isin(runs(part, size), runs(passage, size))
        covered = np.zeros(len(part), dtype=bool)
        for k in range(size):
            covered[k : k + len(there)] |= there
        return float(covered.mean())


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The test items (item_id, question, answer) that documents contain.

    One row per document and item: doc_id, item_id, first_word (where the passage begins),
    score (share of the item's own BM25 score), and the shares of the question's and the
    answer's words that the passage has in runs of three, at least 0.8 both; so a part of 15 words
    or more is found with any one of them edited. Case and ASCII
    punctuation don't count. Null and empty texts have none; an item without words is passed
    over, and one without an answer is judged by its question. Extra columns are dropped.

    The items go to every task as an index. Where they have more than PART_CHARS characters,
    they are dealt into parts, and the documents are read once for each; the items' statistics are
    those of all parts, so that the result is the same.
    """
    items = items.select("item_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")])
    size = items.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    parts = size // PART_CHARS + 1
    dealt = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) for part in range(parts)]
    if parts == 1:
        return _find_part(docs, items, None)
    terms = map_batches(items, _terms_of, "item_id bigint, words bigint, total bigint, term bigint").persist()
    per_item = terms.where("term IS NULL").agg(F.count("*"), F.avg("total"), F.max("words")).first()
    having = terms.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("n"))
    found = []
    for part, own in enumerate(dealt):
        there = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("term").distinct()
        counts = {term % 2**64: n for term, n in having.join(there, "term").collect()}
        found.append(_find_part(docs, own, ItemStatistics(*per_item, counts)))
    terms.unpersist()
    return reduce(DataFrame.unionByName, found)


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each item with words a row with its numbers of words and terms, and one for each distinct term."""
    for batch in batches:
        rows: list[tuple] = []
        for item_id, question, answer in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            terms = item_terms(question, answer).view(np.int64)
            if len(terms):
                words = len(plain_words([question + " " + answer])[0])
                rows.append((item_id, words, len(terms), None))
                rows += [(item_id, words, len(terms), term) for term in np.unique(terms).tolist()]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        names = ["item_id", "words", "total", "term"]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=names)


def _find_part(docs: DataFrame, items: DataFrame, known: ItemStatistics | None) -> DataFrame:
    rows = sorted(tuple(row) for row in items.collect())
    shared = docs.sparkSession.sparkContext.broadcast((rows, known))
    names = [part.split()[0] for part in LEAKS.split(", ")]
    types = [pa.int64()] * 3 + [pa.float64()] * 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*shared.value)
        for batch in batches:
            ids, texts, leaks = batch.column(0).to_pylist(), utf8_texts(batch.column(1)), []
            for a, b in slices(texts, HASHED_BYTES):
                words, counts = plain_words([text.decode("utf-8", "replace") for text in texts[a:b]])
                for doc_id, own in zip(ids[a:b], np.split(words, np.cumsum(counts)[:-1]), strict=True):
                    leaks += [(doc_id, index.ids[item], *found) for item, found in index.leaks(own).items()]
            columns = list(zip(*leaks, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names)

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), run, LEAKS)
