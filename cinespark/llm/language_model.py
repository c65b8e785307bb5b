"""Stupid-backoff language-model scores of documents, from the word pairs of the whole corpus.

Every word and every pair keeps its own count. Pairs are dealt into groups by their rare word,
where all occurrences of the word and of the pair meet, so that both are counted there; a pair
of two rare words goes to both words' groups. Frequent words are few: their counts, and those of
the pairs of the commonest, are sent to every task instead.

Groups are made in two steps, as a corpus of more texts needs more groups too: each slice of texts
is dealt into a fixed number of parts, and a part too large for one group is cut into several where
its slices meet. So the packed rows grow with the corpus, not with texts times groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.batches import HASHED_BYTES, map_batches, mix, slices, utf8_texts, word_hashes

BACKOFF = 0.4
VOCABULARY_SHARE = 100_000
COMMON_SHARE = 1000
WORD_BITS = 17
GROUP_WORDS = 400_000
PARTS = 512
HELD_BYTES = 8_000_000

#: In place of the word before a text's first or after its last one.
EDGE = 0
#: What a group counts: words as second ones of pairs, as first ones, or nothing (rows of documents).
SECOND, FIRST, DOCUMENTS = range(3)


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words by hash, numbered from 1, commonest first, with their counts.

    A frequent word makes up at least one in VOCABULARY_SHARE of all words, so there are at
    most that many. The first ``common`` of them make up one in COMMON_SHARE each.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    total: int
    common: int

    def number(self, words: np.ndarray) -> np.ndarray:
        """The numbers of words given by hash; a word that isn't frequent keeps its hash, below 0."""
        if not len(self.hashes):
            return words
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.numbers[at], words)

    def are_common(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether both words of each pair are among the commonest."""
        return (first > 0) & (first <= self.common) & (second > 0) & (second <= self.common)

    def share(self) -> float:
        """What turns the logarithm of a word's count into its score after an unseen pair."""
        return float(np.log(BACKOFF / max(1, self.total)))

    def logs(self) -> np.ndarray:
        """The logarithm of each frequent word's count, by number; 0 for number 0."""
        return np.log(np.maximum(self.counts, 1))

    def backoff(self) -> np.ndarray:
        """The score of each frequent word after an unseen pair, by number; 0 for number 0."""
        return np.append(0.0, self.logs()[1:] + self.share())


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words as numbers below 0, and each text's number of words."""
    hashes, counts = word_hashes(texts)
    return (hashes | np.uint64(1 << 63)).view(np.int64), counts


def _counted(docs: DataFrame, keys_of) -> DataFrame:
    """Total occurrences of each key; ``keys_of`` gives the keys of a batch's words and word counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column(0))
            for a, b in slices(texts):
                keys, counts = np.unique(keys_of(*_words(texts[a:b])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int64))], names=["key", "n"])

    counts = map_batches(docs.select("text"), run, "key bigint, n bigint")
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def fit_vocabulary(docs: DataFrame) -> Vocabulary:
    """Count the words of all documents and number the frequent ones."""
    counts = _counted(docs, lambda words, _: words).persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") * VOCABULARY_SHARE >= total).toPandas()
    counts.unpersist()
    found = found.sort_values(["n", "key"], ascending=[False, True])
    hashes, own = found["key"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    common = int((own * COMMON_SHARE >= total).sum())
    return Vocabulary(hashes[order], order + 1, np.append(0, own), int(total), common)


def pairs_of(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring words of each text as two columns, and the index of the pair's text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    same = owner[1:] == owner[:-1]
    return numbers[:-1][same], numbers[1:][same], owner[1:][same]


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Score each whole text with a model of word pairs counted over all documents.

    One row per document: doc_id, n_words, n_seen_pairs and score, the mean over its words of
    the natural logarithm of the stupid-backoff score. A pair that other documents have counts
    as (its occurrences there) / (occurrences of its first word); for any other pair, and for
    a text's first word, the word's share of all words counts, times BACKOFF. So a document
    doesn't vouch for itself. Words are compared in lower case. A null text or one without
    words has 0 words and a null score. Extra columns are dropped.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = fit_vocabulary(docs)
    words = context.broadcast(vocabulary)

    def common_pairs(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        first, second, _ = pairs_of(words.value.number(hashes), counts)
        common = words.value.are_common(first, second)
        return first[common] << WORD_BITS | second[common]

    known = _counted(docs, common_pairs).toPandas().sort_values("key")
    known = context.broadcast((known["key"].to_numpy(np.int64), known["n"].to_numpy(np.int64)))

    groups = vocabulary.total // (GROUP_WORDS * PARTS) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), utf8_texts(batch.column(1))
            for a, b in slices(texts, HASHED_BYTES):
                yield _packed_rows(_dealt(ids[a:b], texts[a:b], words.value, known.value))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for part, packed in _rows_of(batches):
            held[part].append(packed)
            size += len(packed)
            if size >= HELD_BYTES:
                yield from _cut_parts(held, groups)
                held, size = defaultdict(list), 0
        yield from _cut_parts(held, groups)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, own in groupby(_rows_of(batches), key=itemgetter(0)):
            table = np.concatenate([_unpacked(packed) for _, packed in own], axis=1)
            columns = table if group % 3 == DOCUMENTS else _group_sums(table, group % 3, words.value)
            columns = [*columns[:3], columns[3].view(np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "words", "seen", "sum"])

    dealt = map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), deal, "group bigint, pairs binary")
    dealt = dealt.repartition("group")
    if groups > 1:
        dealt = map_batches(dealt, cut, "group bigint, pairs binary")
    sums = map_batches(dealt.sortWithinPartitions("group"), add_up, "doc_id bigint, words bigint, seen bigint, sum double")
    sums = sums.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("words", "seen", "sum")])
    score = F.when(F.col("words") > 0, F.col("sum") / F.col("words"))
    return sums.select("doc_id", F.col("words").alias("n_words"), F.col("seen").alias("n_seen_pairs"), score.alias("score"))


def _packed(table: np.ndarray) -> bytes:
    """Four columns of 64-bit numbers, byte by byte, so that their equal upper bytes compress well."""
    return np.ascontiguousarray(table).view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(4, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Group and packed pairs of each row, copied one at a time, as a batch may be large."""
    return ((group.as_py(), packed.as_py()) for batch in batches for group, packed in zip(*batch.columns, strict=True))


def _packed_rows(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    numbers, packed = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(packed, pa.binary())], names=["group", "pairs"])


def _places(table: np.ndarray, role: int) -> np.ndarray:
    """A number for each pair, the same wherever its rare word has this role (or, without one, for the same pair)."""
    first, second = table[:2]
    key = first if role == FIRST else np.where(second < 0, second, first << WORD_BITS | second)
    return mix(key.view(np.uint64))


def _by_group(table: np.ndarray, group: np.ndarray, role: int) -> list[tuple[int, bytes]]:
    """A packed row for each group, with pairs of like words side by side, as they compress well."""
    order = np.argsort(group * 4 + (table[0] < 0) * 2 + (table[1] < 0), kind="stable")
    group, table = group[order], table[:, order]
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else []
    return [(int(group[a]) * 3 + role, _packed(table[:, a:b])) for a, b in pairwise(edges)]


def _cut_parts(held: dict[int, list[bytes]], groups: int) -> Iterator[pa.RecordBatch]:
    """The rows of each part, put together and cut into its ``groups`` groups."""
    for number, rows in held.items():
        part, role = divmod(number, 3)
        table = np.concatenate([_unpacked(packed) for packed in rows], axis=1)
        if role == DOCUMENTS:
            yield _packed_rows([(part * groups * 3 + role, _packed(table))])
        else:
            group = (_places(table, role) // np.uint64(PARTS) % np.uint64(groups)).astype(np.int64)
            yield _packed_rows(_by_group(table, part * groups + group, role))


def _dealt(ids: np.ndarray, texts: list[bytes], words: Vocabulary, known: tuple) -> list[tuple[int, bytes]]:
    """Each document's distinct pairs by part, as (first, second, doc_id, occurrences), and the documents.

    A document's row (doc_id, words, seen pairs, sum) takes its frequent words as unseen after
    the word before, but for pairs of the commonest words, whose totals are known here.
    """
    hashes, counts = _words(texts)
    numbers = words.number(hashes)
    logs, backoff = words.logs(), words.backoff()
    owner = np.repeat(np.arange(len(texts)), counts)
    frequent = numbers > 0
    sums = np.bincount(owner[frequent], backoff[numbers[frequent]], minlength=len(texts))
    distinct, places = np.unique(numbers, return_inverse=True)
    first, second, of = pairs_of(places, counts)
    size = max(1, len(distinct))
    keys, n = np.unique((of * size + first) * size + second, return_counts=True)
    of, first, second = keys // size // size, distinct[keys // size % size], distinct[keys % size]
    local = words.are_common(first, second)
    at = np.searchsorted(known[0], first[local] << WORD_BITS | second[local])
    elsewhere = known[1][at] - n[local]
    gain = np.log(np.maximum(elsewhere, 1)) - logs[first[local]] - backoff[second[local]]
    seen = elsewhere > 0
    sums += np.bincount(of[local], np.where(seen, n[local] * gain, 0.0), minlength=len(texts))
    known_pairs = np.bincount(of[local], np.where(seen, n[local], 0), minlength=len(texts)).astype(np.int64)

    pairs = np.stack([first, second, ids[of], n])[:, ~local]
    ends = np.cumsum(counts)[counts > 0]
    starts = (np.cumsum(counts) - counts)[counts > 0]
    edge, one = np.full(len(ends), EDGE), np.ones(len(ends), dtype=np.int64)
    opening = np.stack([edge, numbers[starts], ids[owner[starts]], one])
    closing = np.stack([numbers[ends - 1], edge, ids[owner[ends - 1]], one])
    as_second = np.concatenate([pairs[:, (pairs[0] > 0) | (pairs[1] < 0)], opening[:, opening[1] < 0]], axis=1)
    as_first = np.concatenate([pairs[:, pairs[0] < 0], closing[:, closing[0] < 0]], axis=1)
    found = [(int(ids[0]) % PARTS * 3 + DOCUMENTS, _packed(np.stack([ids, counts, known_pairs, sums.view(np.int64)])))]
    for role, table in ((SECOND, as_second), (FIRST, as_first)):
        found += _by_group(table, (_places(table, role) % np.uint64(PARTS)).astype(np.int64), role)
    return found


def _run_sums(fresh: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each row, the sum of ``n`` over its run; ``fresh`` marks the rows that begin one."""
    return np.add.reduceat(n, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]


def _group_sums(table: np.ndarray, role: int, words: Vocabulary) -> list[np.ndarray]:
    """What each of a group's pairs adds to its document: doc_id, words (0), seen pairs and sum (as bits).

    The group has every occurrence of its rare words in their role, and so their counts. Of a
    pair of two rare words, the first one's group adds only what that word's count is needed for.
    """
    key, other = (table[1], table[0]) if role == SECOND else (table[0], table[1])
    order = np.lexsort((other, key))
    key, other, (first, second, docs, n) = key[order], other[order], table[:, order]
    new_key = np.r_[True, key[1:] != key[:-1]]
    own = np.log(_run_sums(new_key, n))
    elsewhere = _run_sums(new_key | np.r_[True, other[1:] != other[:-1]], n) - n
    seen = (elsewhere > 0) & (other != EDGE)
    logs, backoff = words.logs(), words.backoff()
    gain = np.log(np.maximum(elsewhere, 1)) - backoff[np.maximum(second, 0)]
    if role == SECOND:
        gain -= logs[np.maximum(first, 0)]
        unseen = np.where(second < 0, own + words.share(), 0.0)
        counted = seen
    else:
        counted = seen & (second > 0)
        gain = np.where(counted, gain, 0.0) - own
        unseen = np.zeros(len(n))
    adds = seen | (unseen != 0)
    sums = (n * np.where(seen, gain, unseen))[adds]
    return [docs[adds], np.zeros(len(sums), dtype=np.int64), (n * counted)[adds], sums.view(np.int64)]
