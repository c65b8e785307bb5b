"""The best documents for each of a set of search items, ranked by the words they share.

The items' terms form one automaton, which every task runs over the documents' texts. A term
stands between two separators there, so that only whole words match. A first scan counts in how
many documents each term occurs, a second one scores the documents and keeps each item's best.
No index of the documents is built or stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.batches import HASHED_BYTES, map_batches, shared_in_stage, slices, utf8_texts

TOP = 10
LENGTH_PERCENT = 90
#: Items go to every task in parts of so many characters; each part scans the documents anew.
PART_CHARS = 2_000_000
SCORED_AT_ONCE = 2_000_000

#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Names of the two totals among the terms' counts.
DOCUMENTS, LENGTH = -1, -2


class TermCounts(NamedTuple):
    """How often terms occur in some texts: one entry per text and term, in the order of texts."""

    lengths: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    occurrences: np.ndarray


class TermScanner:
    """Counts given terms in texts with an automaton that matches them between separators."""

    def __init__(self, terms: list[bytes]):
        self.size = max(1, len(terms))
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, texts: list[bytes]) -> TermCounts:
        """The counts in whole texts, and each text's number of terms of any kind."""
        joined = b" %s " % b" ".join(texts).translate(TERM_BYTES)
        ends = np.cumsum([len(text) + 1 for text in texts])
        space = np.frombuffer(joined, dtype=np.uint8) == 32
        begun = np.append(0, np.cumsum(space[:-1] & ~space[1:]))
        found = np.empty((0, 2), np.int64)
        if len(self.automaton):
            matches = chain.from_iterable(self.automaton.iter(joined.decode("latin-1")))
            found = np.fromiter(matches, np.int64).reshape(-1, 2)
        keys = np.searchsorted(ends, found[:, 0]) * self.size + found[:, 1]
        keys, occurrences = np.unique(keys, return_counts=True)
        return TermCounts(np.diff(begun[ends], prepend=0), keys // self.size, keys % self.size, occurrences)


class Items:
    """Search items by number, with the items that have each term, and the terms' weights."""

    def __init__(self, terms_of: dict[int, set[bytes]]):
        self.ids = np.array(sorted(terms_of), dtype=np.int64)
        self.terms = sorted(set().union(*terms_of.values()))
        number = {term: i for i, term in enumerate(self.terms)}
        pairs = sorted((number[term], item) for item, key in enumerate(self.ids.tolist()) for term in terms_of[key])
        self.having = np.array([item for _, item in pairs], dtype=np.int64)
        self.starts = np.searchsorted([term for term, _ in pairs], np.arange(len(self.terms) + 1))
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.length = 0

    def weigh(self, counts: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents that have each, and both totals."""
        self.documents, self.length = counts.get(DOCUMENTS, 0), max(1, counts.get(LENGTH, 0))
        for term in range(len(self.terms)):
            share = (2 * self.documents + 2) / (2 * counts.get(term, 0) + 1)
            self.weights[term] = math.floor(1000 * math.log(share))

    def scores(self, counts: TermCounts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Texts, items and their scores above 0, for a bounded number of texts at a time."""
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * counts.lengths * self.documents // self.length
        share = 1_000_000_000 * counts.occurrences // (1000 * counts.occurrences + 8 * norm[counts.texts])
        gains = self.weights[counts.terms] * share
        items = self.starts[counts.terms + 1] - self.starts[counts.terms]
        work = np.bincount(counts.texts, items + len(self.ids) / 8, minlength=len(counts.lengths))
        group = (np.cumsum(work) // SCORED_AT_ONCE)[counts.texts]
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            first, own = counts.texts[a], items[a:b]
            steps = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            item = self.having[np.repeat(self.starts[counts.terms[a:b]], own) + steps]
            cells = np.repeat(counts.texts[a:b] - first, own) * len(self.ids) + item
            sums = np.bincount(cells, np.repeat(gains[a:b], own)).astype(np.int64)  # exact: far below 2**53
            cells = np.flatnonzero(sums)
            yield cells // len(self.ids) + first, cells % len(self.ids), sums[cells]


class Best:
    """The best documents of each item so far; equal scores by ascending document."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take new documents and let go of those that are no longer among the best."""
        enter = scores >= self.least[items]
        if not enter.any():
            return
        rows = np.concatenate([self.rows, np.stack([items, docs, scores])[:, enter]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
        self.rows = rows[:, rank < self.top]
        last = rows[:, rank == self.top - 1]
        self.least[last[0]] = last[2]


def _batch(columns, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(c, dtype=np.int64)) for c in columns], names=names)


def _search_part(docs: DataFrame, items: DataFrame, top: int, part: int) -> DataFrame:
    terms_of: dict[int, set[bytes]] = {}
    for item_id, text in items.collect():
        terms_of.setdefault(item_id, set()).update((text or "").encode().translate(TERM_BYTES).split())
    found = Items(terms_of)
    context = docs.sparkSession.sparkContext
    terms = context.broadcast(found.terms)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, TermCounts]]:
        scanner = shared_in_stage(f"terms of part {part}", lambda: TermScanner(terms.value))
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), utf8_texts(batch.column(1))
            for a, b in slices(texts, HASHED_BYTES):
                yield ids[a:b], scanner.count(texts[a:b])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, length = np.zeros(len(terms.value), np.int64), 0, 0
        for _, counts in scanned(batches):
            having += np.bincount(counts.terms, minlength=len(having))
            documents += int((counts.lengths > 0).sum())
            length += int(counts.lengths.sum())
        seen = np.flatnonzero(having)
        yield _batch([np.append(seen, [DOCUMENTS, LENGTH]), np.append(having[seen], [documents, length])], ["term", "n"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    found.weigh(dict(map(tuple, map_batches(texts, tally, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())))
    shared = context.broadcast(found)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(shared.value.ids), top)
        for ids, counts in scanned(batches):
            for rows, items, scores in shared.value.scores(counts):
                best.add(items, ids[rows], scores)
        yield _batch([shared.value.ids[best.rows[0]], *best.rows[1:]], ["item_id", "doc_id", "score"])

    return map_batches(texts, rank, "item_id bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents for each item (item_id, text).

    One row per item and document: item_id, rank (from 1), doc_id, score. A term is a run of
    ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. A document gains
    for each of the item's distinct terms that it has: more for rare terms, for repeated ones
    (less and less) and in short documents. Only scores above 0 count; equal ones are ranked by
    ascending doc_id. Rows with the same item_id are one item, one without an id is passed over.
    Null and empty texts have no terms. Extra columns are dropped.

    The result is the same in however many parts the items are dealt out.
    """
    items = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1
    dealt = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) for part in range(parts)]
    found = reduce(DataFrame.unionByName, [_search_part(docs, own, top, part) for part, own in enumerate(dealt)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
