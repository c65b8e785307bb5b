"""The trie of conversations that begin with the same turns, and what sharing its prefixes saves.

Conversations are sorted by their turns, so that each task holds a stretch of the trie. It is cut
into shards, and each shard is a sequence of balanced parentheses: a node opens where the first
conversation under it begins and closes behind the last one. Finding a node's closing parenthesis
delimits its subtree, the pairs ``()`` in between are its leaves, and differences of cumulative
sums are what it saves. Only the nodes above a shard's first and last conversation can go on in
the neighbouring shards; these spines are few, and Spark merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.batches import map_batches
from cinespark.session import cut_lineage

TURN_BYTES = 16
BLOCK_BITS = 64

NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
#: A shard's node, and for one that is or hangs on a spine what merging needs.
PARTIAL = f"{NODE}, node binary, parent binary, shard bigint, opened bigint, closed bigint, last_bytes bigint, ends string"
NO_ENDS = hashlib.sha256().hexdigest()


class Parentheses:
    """Balanced parentheses (1 opens, 0 closes) with the least excess of every block of bits."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(bits), BLOCK_BITS))
        self.pairs = np.cumsum((bits == 1) & (np.append(bits[1:], 1) == 0))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place with less excess than before it."""
        target, at = self.excess[opens] - 1, opens + 1
        self._scan(at, target)
        far = np.flatnonzero(self.excess[at] > target)
        block = at[far] // BLOCK_BITS + 1
        searching = np.arange(len(far))
        while len(searching):
            searching = searching[self.least[block[searching]] > target[far[searching]]]
            block[searching] += 1
        start = block * BLOCK_BITS
        self._scan(start, target[far])
        at[far] = start
        return at

    def _scan(self, at: np.ndarray, target: np.ndarray) -> None:
        """Move each place on to where the excess falls to its target, or to the end of its block."""
        moving = np.arange(len(at))
        while len(moving):
            moving = moving[(self.excess[at[moving]] > target[moving]) & ((at[moving] + 1) % BLOCK_BITS > 0)]
            at[moving] += 1

    def leaves(self, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """The number of pairs ``()`` from each opening parenthesis to its closing one."""
        return self.pairs[closes] - self.pairs[opens] + (self.bits[opens + 1] == 0)


def _chain(path: bytes) -> list[bytes]:
    """The identity of each prefix of a path of turns, the empty one included."""
    found = [b""]
    for i in range(0, len(path), TURN_BYTES):
        found.append(hashlib.md5(found[-1] + path[i : i + TURN_BYTES], usedforsecurity=False).digest())
    return found


def shard_nodes(ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, shard: int) -> pa.RecordBatch:
    """The trie of conversations in order of (path, id), as rows of PARTIAL in preorder.

    ``paths`` has TURN_BYTES for each turn, ``sizes`` the bytes of all turns' texts, end to end.
    """
    n = len(ids)
    depth = np.array([len(path) // TURN_BYTES for path in paths])
    first = np.cumsum(depth) - depth
    turns = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, 2)
    owner = np.repeat(np.arange(n), depth)
    place = np.arange(len(owner)) - first[owner]
    before = np.append(0, depth[:-1])[owner]
    as_before = place < before
    earlier = np.where(as_before, np.append(0, first[:-1])[owner] + place, 0)
    as_before &= (turns[earlier] == turns).all(axis=1)
    common = depth.copy()
    full = np.flatnonzero(depth)
    if len(full):
        common[full] = np.minimum.reduceat(np.where(as_before, depth[owner], place), first[full])

    closing = np.append(0, np.append(0, depth)[1:-1] - common[1:]) if n > 1 else np.zeros(1, np.int64)
    runs = np.empty(2 * n + 2, dtype=np.int64)
    runs[0], runs[1:-1:2], runs[2:-1:2], runs[-1] = 1, closing, depth - common, depth[-1] + 1
    tree = Parentheses(np.repeat(np.append(1, np.tile([0, 1], n + 1)[: 2 * n + 1]), runs).astype(np.int8))
    opens = np.flatnonzero(tree.bits)
    closes = tree.find_close(opens)

    new = np.flatnonzero(place >= common[owner])
    level = np.append(0, place[new] + 1)
    begin = np.append(0, owner[new])
    sections = np.append(1, 1 + np.cumsum(closing + depth - common))
    end = np.searchsorted(sections, closes, side="right") - 1
    n_convs = end - begin
    least = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([begin, end], axis=1).ravel())[::2]
    last_bytes = np.append(0, sizes[new])

    by_level = np.lexsort((opens, level))
    ranks = level[by_level] * len(tree.bits) + opens[by_level]
    parent = by_level[np.searchsorted(ranks, (level - 1) * len(tree.bits) + opens) - 1]
    parent[0] = -1
    spine = (begin == 0) | (end == n)
    inner = ~spine
    children = np.bincount(parent[inner], minlength=len(opens)) if inner.any() else np.zeros(len(opens), np.int64)
    behind = np.arange(len(opens)) + (closes - opens + 1) // 2

    def below(own: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(np.where(inner, own, 0)))
        return total[behind] - total[: len(opens)]

    leaves = np.where(inner, tree.leaves(opens, closes), below(closes == opens + 1))
    saved = below((n_convs - 1) * last_bytes)

    last_opened = np.cumsum(depth - common)
    ends: dict[int, str] = {}
    edges = np.flatnonzero(np.diff(last_opened, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        ends[int(last_opened[a])] = ",".join(map(str, ids[a:b].tolist()))
    digests = [hashlib.sha256(ends[k].encode()).hexdigest() if k in ends else NO_ENDS for k in range(len(opens))]

    names: dict[int, bytes] = {}
    for path, side in ((paths[0], begin == 0), (paths[-1], end == n)):
        chain = _chain(path)
        names |= {int(k): chain[level[k]] for k in np.flatnonzero(side)}
    own = [names.get(k) for k in range(len(opens))]
    above = [names.get(k) for k in parent.tolist()]
    known = inner & np.array([name is None for name in above])
    columns = [
        least, level, pa.array(least[parent], mask=~known), n_convs, children, leaves, saved, pa.array(digests),
        pa.array(own, pa.binary()), pa.array(above, pa.binary()), np.full(len(opens), shard), opens, closes, last_bytes,
        pa.array([ends.get(k) if name is not None else None for k, name in enumerate(own)], pa.string()),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[part.split()[0] for part in PARTIAL.split(", ")])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's path of turns and its texts' bytes; texts are not shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("at"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    rows = conversations.select("conv_id").distinct().join(rows, "conv_id", "left")
    path = F.unhex(F.array_join("at.digest", ""))
    return rows.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"), F.coalesce("at.size", F.array().cast("array<bigint>")).alias("sizes"))


def _ends_of(spines: DataFrame) -> DataFrame:
    """The digest of the ids of all conversations that end at a node, read shard by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(node, digest.hexdigest())])

    rows = spines.where("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
    return map_batches(rows, run, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([row[0] for row in rows], pa.binary()), pa.array([row[1] for row in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["node", "ends_sha256"])


def _merged(spines: DataFrame) -> DataFrame:
    """One row per node of the spines: the sums over its shards, and what the spines below it add.

    A subtree's sums are those of the inner nodes, added up shard by shard, and those of its
    spine nodes. The latter are differences of one running sum over all spine nodes in preorder,
    at most two paths of each shard.
    """
    nodes = spines.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("last_bytes").alias("last_bytes"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.min(F.struct("shard", F.col("opened").alias("bit"))).alias("opened"),
        F.max(F.struct("shard", F.col("closed").alias("bit"))).alias("closed"),
    )
    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("on_spine"))
    nodes = nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("on_spine", F.lit(0)))
    own = nodes.select(
        "*", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("last_bytes")).alias("own_saved")
    )
    zero = F.lit(0).cast("bigint")
    events = own.select("node", F.col("opened").alias("at"), "leaf", "own_saved", F.lit(True).alias("opens")).unionByName(
        own.select("node", F.col("closed").alias("at"), zero.alias("leaf"), zero.alias("own_saved"), F.lit(False).alias("opens"))
    )
    running = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def up_to(name: str):
        return F.sum(name).over(running) - F.when(F.col("opens"), F.col(name)).otherwise(zero)

    events = events.select("node", up_to("leaf").alias("leaf"), up_to("own_saved").alias("own_saved"))
    sums = events.groupBy("node").agg(*[(F.max(c) - F.min(c)).alias(f"spine_{c}") for c in ("leaf", "own_saved")])
    return own.join(sums, "node").join(_ends_of(spines), "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("spine_leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("spine_own_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations given as rows of (conv_id, turn, role, text).

    Every distinct sequence of first turns is a node; the root is the empty one. One row per
    node: conv_id, the least id of the conversations that begin with it; depth, its number of
    turns; parent_conv_id, its parent's conv_id (null for the root); n_convs; n_children;
    n_leaves, the nodes without children in its subtree, itself included; saved_tokens, the
    bytes of text that its subtree's nodes save by being stored once; ends_sha256, the digest
    of the ascending, comma-joined ids of the conversations that end there.

    ``conversations`` names conversations (conv_id) that may have no turns. Turns stand in the
    order of ``turn``, nulls first, and equal ones in a fixed order. A null role or text is
    empty. Without conversations there is no root. Extra columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column(2).flatten().to_numpy(zero_copy_only=False)
                yield shard_nodes(batch.column(0).to_numpy(), batch.column(1).to_pylist(), sizes, shard)
                shard += 1

    paths = _paths(turns, turns if conversations is None else conversations)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    partial = cut_lineage(map_batches(ordered.select(F.col("conv_id").cast("bigint"), "path", "sizes"), run, PARTIAL))
    merged = cut_lineage(_merged(partial.where("node IS NOT NULL")))
    names = [part.split()[0] for part in NODE.split(", ")]
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    on_spine = partial.where("node IS NULL AND parent IS NOT NULL").drop("parent_conv_id").join(above, "parent")
    spine = merged.join(above, "parent", "left")
    whole = partial.where("node IS NULL AND parent IS NULL").select(names)
    for rows in (on_spine, spine):
        whole = whole.unionByName(rows.withColumnRenamed("above", "parent_conv_id").select(names))
    return whole
