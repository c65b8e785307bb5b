"""Near-duplicate documents by an LSH forest over minhash signatures.

Signatures are sorted in several orders. Where two texts are alike, they share a long prefix
in some order and stand close together there. Candidates are the nearest neighbours in each
order and, for regions of any size that share a prefix, the pairs with the region's most
typical member, so that a region of n texts gives about n candidates at each depth. Every
link is confirmed on the full shingle sets.

Where more texts stand close together than neighbours are taken, as pages of one template do, a
link could be pushed out. Such crowded regions are searched exactly: sets that are alike share one
of their rarest shingles, so their texts meet there, while what the template repeats stays out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.batches import HASHED_BYTES, map_batches, mix, shingle_sets, slices, with_text_columns
from cinespark.llm.links import components
from cinespark.operators.joins import join_by_key
from cinespark.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
HASHES = 128
ORDERS = 32
LEVELS = 32
NEIGHBOURS = 3
REGION_DEPTHS = (4, 8, 14)
AGREEING_LEVELS = 16

_KEYS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One byte of each of HASHES minhashes for every shingle set (sets end to end, none empty)."""
    starts = np.cumsum(counts) - counts
    found = np.empty((len(counts), HASHES), dtype=np.uint8)
    for k, key in enumerate(_KEYS):
        least = np.minimum.reduceat((values ^ key) * (key | np.uint64(1)), starts)
        found[:, k] = mix(least) >> np.uint64(56)
    return found


def sort_orders() -> np.ndarray:
    """The signature positions of each order; the first four levels of all orders are disjoint."""
    rng = np.random.default_rng(11)
    first = rng.permutation(HASHES).reshape(ORDERS, -1)
    return np.array([[*f, *rng.permutation(np.setdiff1d(np.arange(HASHES), f))][:LEVELS] for f in first])


def _with_signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the shingle set (set_a, set_b), and the signature."""

    def start():
        def compute(texts: list[bytes]) -> list:
            columns: list[list] = [[], [], [], []]
            for a, b in slices(texts, HASHED_BYTES):
                values, counts = shingle_sets(texts[a:b], words)
                full = counts > 0
                sums = np.zeros((2, b - a), dtype=np.uint64)
                marks: list[bytes | None] = [None] * (b - a)
                if full.any():
                    starts = (np.cumsum(counts) - counts)[full]
                    for row, salt in zip(sums, _KEYS[:2], strict=True):
                        row[full] = np.add.reduceat(mix(values ^ salt), starts)
                    for i, mark in zip(np.flatnonzero(full), signatures(values, counts[full]), strict=True):
                        marks[i] = mark.tobytes()
                for column, more in zip(columns, [counts, *sums.view(np.int64), marks], strict=True):
                    column.extend(more if isinstance(more, list) else more.tolist())
            return columns

        return compute

    return with_text_columns(docs, "n_shingles bigint, set_a bigint, set_b bigint, signature binary", start, ["doc_id"])


def _sorted_keys(classes: DataFrame) -> DataFrame:
    """Every class once in each order: its key (order, then levels) and id, sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = sort_orders()
        for batch in batches:
            n = batch.num_rows
            marks = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(n, HASHES)
            for order, levels in enumerate(orders):
                keys = np.empty((n, LEVELS + 1), dtype=np.uint8)
                keys[:, 0], keys[:, 1:] = order, marks[:, levels]
                ends = np.arange(n + 1, dtype=np.int32) * (LEVELS + 1)
                column = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(keys)])
                yield pa.RecordBatch.from_arrays([column, batch.column(0)], names=["key", "id"])

    keys = map_batches(classes.select("id", "signature"), run, "key binary, id bigint")
    return keys.repartitionByRange("key", "id").sortWithinPartitions("key", "id")


def candidates_in_order(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Candidate pairs among sorted keys, the number of levels on which each pair agrees, and
    whether the pair spans all neighbours taken, so that further ones may be as close."""
    left, right = [], []
    for lag in range(1, NEIGHBOURS + 1):
        left.append(np.arange(len(ids) - lag))
        right.append(np.arange(lag, len(ids)))
    differs = keys[1:] != keys[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), LEVELS + 1)
    for depth in REGION_DEPTHS:
        edges = np.flatnonzero(np.r_[True, common <= depth, True])
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if end - begin > NEIGHBOURS + 1:
                region = keys[begin:end]
                typical = np.partition(region, len(region) // 2, axis=0)[len(region) // 2]
                centre = begin + (region == typical).sum(axis=1).argmax()
                others = np.arange(begin, end)
                left.append(others[others != centre])
                right.append(np.full(len(others) - 1, centre))
    a, b = np.concatenate(left), np.concatenate(right)
    agree = (keys[a] == keys[b])[:, 1:].sum(axis=1) * (keys[a, 0] == keys[b, 0])
    near = agree >= AGREEING_LEVELS
    last = NEIGHBOURS * len(ids) - NEIGHBOURS * (NEIGHBOURS + 1) // 2
    place = np.arange(len(a))
    crowded = (place < last) & (place >= last - len(ids) + NEIGHBOURS)
    return ids[a[near]], ids[b[near]], agree[near], crowded[near]


def _candidates(classes: DataFrame) -> DataFrame:
    """Distinct candidate pairs (a, b) with a weight that grows with their likeness, and ``crowded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = np.empty((0, LEVELS + 1), np.uint8), np.empty(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint8).reshape(-1, LEVELS + 1)
            keys = np.concatenate([keys[-NEIGHBOURS:], new])
            ids = np.concatenate([ids[-NEIGHBOURS:], batch.column(1).to_numpy()])
            a, b, agree, crowded = candidates_in_order(keys, ids)
            columns = [np.minimum(a, b), np.maximum(a, b), agree.astype(np.int64), crowded]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "weight", "crowded"])

    pairs = map_batches(_sorted_keys(classes), run, "a bigint, b bigint, weight bigint, crowded boolean")
    return pairs.where("a < b").groupBy("a", "b").agg(F.sum("weight").alias("weight"), F.max("crowded").alias("crowded"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` per cent alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, type=pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"), F.col("n").alias("n_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"), F.col("n").alias("n_b"))
    sized = pairs.select("a", "b").join(left, "a").join(right, "b")
    sized = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return map_batches(sized.select("a", "b", "of_a", "of_b"), run, "a bigint, b bigint")


def _shingles_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents with these ids: id, shingles (sorted 64-bit hashes), n."""

    def start():
        def compute(texts: list[bytes]) -> list:
            found, sizes = [], []
            for a, b in slices(texts, HASHED_BYTES):
                values, counts = shingle_sets(texts[a:b], words)
                ends = np.cumsum(counts)
                found += [values[end - n : end].tobytes() for end, n in zip(ends, counts, strict=True)]
                sizes += counts.tolist()
            return [found, sizes]

        return compute

    needed = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id")
    return with_text_columns(needed, "shingles binary, n bigint", start, ["id"])


def _each_shingle(members: DataFrame) -> DataFrame:
    """One row per shingle of each member (id, group, n, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column(3).to_pylist()
            for a, b in slices(sets):
                sizes = batch.column(2).to_numpy()[a:b]
                columns = [np.repeat(batch.column(c).to_numpy()[a:b], sizes) for c in range(3)]
                columns.append(np.frombuffer(b"".join(sets[a:b]), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "group", "n", "shingle"])

    return map_batches(members.select("id", "group", "n", "shingles"), run, "id bigint, group bigint, n bigint, shingle bigint")


def _rare_meetings(members: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of members of different groups whose sets can be ``percent`` per cent alike.

    With every set sorted from the rarest shingle to the most frequent, two sets that are alike
    share one among the first of both, up to the place after which too few are left. Shingles of
    a single member count as places only, and those of a single group bring no pairs.
    """
    each = _each_shingle(members)
    holders = each.groupBy("shingle").agg(F.count("*").alias("rows_of_key"), (F.min("group") < F.max("group")).alias("meets"))
    holders = holders.where("rows_of_key > 1").withColumn("holders", F.col("rows_of_key"))
    total = members.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = join_by_key(each, holders, ["shingle"], total).groupBy("id", "group", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle", "meets"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    places = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    first = F.slice("shared", 1, F.greatest(F.lit(0), places - alone).cast("int"))
    found = shared.select("id", "group", "n", alone.alias("alone"), F.posexplode(first).alias("at", "s")).where("s.meets")
    found = cut_lineage(found.select("s.shingle", "id", "group", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("left")))
    a, b = found.alias("a"), found.alias("b")
    enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.n") + F.col("b.n"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") < F.col("b.group")) & enough)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _links_between(groups: DataFrame, pairs: DataFrame, tried: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between different ``groups`` (node, component) of what ``pairs`` holds.

    Groups with a crowded pair between them are searched exactly, the others by their pairs
    that were not ``tried`` before.
    """
    of_a = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    of_b = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    apart = pairs.join(of_a, "a", "left").join(of_b, "b", "left").select(
        "a", "b", "crowded", F.coalesce("group_a", "a").alias("group_a"), F.coalesce("group_b", "b").alias("group_b"))
    apart = cut_lineage(apart.where("group_a <> group_b"))
    crowded = cut_lineage(apart.where("crowded").select(F.explode(F.array("group_a", "group_b")).alias("group")).distinct())
    in_a = crowded.select(F.col("group").alias("group_a"), F.lit(True).alias("in_a"))
    in_b = crowded.select(F.col("group").alias("group_b"), F.lit(True).alias("in_b"))
    loose = apart.join(in_a, "group_a", "left").join(in_b, "group_b", "left").where("in_a is null or in_b is null")
    loose = loose.join(tried, ["a", "b"], "left_anti")
    members = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id"))
    meetings = _rare_meetings(members.join(crowded, "group", "left_semi"), percent)
    return _confirmed(loose.select("a", "b").unionByName(meetings), sets, percent)


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents that are linked by chains of near-equal shingle sets.

    One row per document: doc_id, n_shingles (size of its set of distinct ``words``-word
    shingles), component_id (the least doc_id of its group) and kept (whether it is that
    document). Two documents are linked where the common shingles are at least ``percent``
    per cent of all their shingles. A text with fewer words is one shingle; null texts and
    texts without words are linked with nothing. Extra columns are dropped.

    Documents with equal sets are one class, compared once.
    """
    marked = cut_lineage(_with_signatures(docs, words))
    keys = ["n_shingles", "set_a", "set_b"]
    classes = marked.where("n_shingles > 0").groupBy(keys).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("rows_of_key"), F.first("signature").alias("signature")
    )
    classes = cut_lineage(classes)
    pairs = cut_lineage(_candidates(classes))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = cut_lineage(_shingles_of(docs, ends, words))

    both = pairs.select("a", "b", "weight").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    best = both.groupBy("a").agg(F.max_by("b", F.struct("weight", "b")).alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = cut_lineage(_confirmed(best, sets, percent))
    groups = components(links)
    groups = components(links.unionByName(_links_between(groups, pairs, best, sets, percent)))

    named = classes.drop("signature").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select(*keys, "rows_of_key", F.coalesce("component", "id").alias("component_id"))
    grouped = join_by_key(marked.drop("signature"), named, keys, marked.count(), "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
